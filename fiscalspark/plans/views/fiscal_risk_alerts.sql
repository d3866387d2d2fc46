-- Ministry-months that paid under half of their commitments while carryover exceeds 30% of the amount paid.
SELECT ministry, month, execution_pct, carryover_to_paid_pct,
       concat('Execução de ', execution_pct, '% com restos a pagar de ', carryover_to_paid_pct, '% do valor pago') AS reason,
       CASE WHEN carryover_to_paid_pct > 100 THEN 'CRITICO' WHEN carryover_to_paid_pct > 50 THEN 'ALTO' ELSE 'MEDIO' END AS level
FROM {gold}
WHERE total_committed > 0 AND execution_pct < 50 AND total_paid > 0 AND carryover_to_paid_pct > 30
