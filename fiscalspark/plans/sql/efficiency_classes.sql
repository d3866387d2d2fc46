-- Gold ministry-months classed by execution.
SELECT ministry, month, total_committed, total_settled, total_paid, execution_pct,
       CASE WHEN total_committed IS NULL OR total_committed <= 0 OR execution_pct IS NULL THEN 'SEM_DADOS'
            WHEN execution_pct >= 80 THEN 'ALTA' WHEN execution_pct >= 50 THEN 'MEDIA' ELSE 'BAIXA' END AS efficiency_class
FROM gold_ledger
