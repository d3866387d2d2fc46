-- Gold ministry-months flagged by carryover over paid.
SELECT ministry, month, total_carryover, total_carryover_paid, carryover_to_paid_pct,
       CASE WHEN total_paid IS NULL OR total_paid <= 0 OR carryover_to_paid_pct IS NULL THEN 'SEM_DADOS'
            WHEN carryover_to_paid_pct > 30 THEN 'CRITICO' ELSE 'NORMAL' END AS flag
FROM gold_ledger
