-- The CRITICO fiscal-risk alerts.
SELECT * FROM (SELECT ministry, month, execution_pct, carryover_to_paid_pct,
       'Execução de ' || CAST(execution_pct AS VARCHAR) || '% com restos a pagar de '
           || CAST(carryover_to_paid_pct AS VARCHAR) || '% do valor pago' AS reason,
       CASE WHEN carryover_to_paid_pct > 100 THEN 'CRITICO' WHEN carryover_to_paid_pct > 50 THEN 'ALTO'
            ELSE 'MEDIO' END AS level
FROM gold_ledger
WHERE (CASE WHEN total_committed IS NULL OR total_committed <= 0 OR execution_pct IS NULL THEN 'SEM_DADOS'
            WHEN execution_pct >= 80 THEN 'ALTA' WHEN execution_pct >= 50 THEN 'MEDIA' ELSE 'BAIXA' END) = 'BAIXA' AND (CASE WHEN total_paid IS NULL OR total_paid <= 0 OR carryover_to_paid_pct IS NULL THEN 'SEM_DADOS'
            WHEN carryover_to_paid_pct > 30 THEN 'CRITICO' ELSE 'NORMAL' END) = 'CRITICO') WHERE level = 'CRITICO'
