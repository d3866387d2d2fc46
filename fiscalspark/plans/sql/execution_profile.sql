-- Mean, best and worst monthly execution per ministry, graded.
WITH m AS (
    SELECT ministry, month, CAST(sum(committed) AS DECIMAL(30,2)) AS committed, CAST(sum(settled) AS DECIMAL(30,2)) AS settled, CAST(sum(paid) AS DECIMAL(30,2)) AS paid, CAST(sum(carryover) AS DECIMAL(30,2)) AS carryover
    FROM silver_ledger GROUP BY ministry, month
), me AS (
    SELECT *, CAST(CAST((sign((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS execution_pct, CAST(CAST((sign((sign(CAST((settled) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((settled) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((settled) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((settled) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS settlement_pct,
           CAST(CAST((sign((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((settled) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((settled) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((settled) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((settled) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((settled) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((settled) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS payment_pct FROM m
)
SELECT ministry, count(DISTINCT month) AS months, CAST(CAST((sign(CAST(sum(committed) * 100 AS HUGEINT)) * sign(count(committed)) * ((2 * abs(CAST(sum(committed) * 100 AS HUGEINT)) + abs(count(committed))) // nullif(2 * abs(count(committed)), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_committed, CAST(CAST((sign(CAST(sum(paid) * 100 AS HUGEINT)) * sign(count(paid)) * ((2 * abs(CAST(sum(paid) * 100 AS HUGEINT)) + abs(count(paid))) // nullif(2 * abs(count(paid)), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_paid,
       CAST(CAST((sign(CAST(sum(execution_pct) * 100 AS HUGEINT)) * sign(count(execution_pct)) * ((2 * abs(CAST(sum(execution_pct) * 100 AS HUGEINT)) + abs(count(execution_pct))) // nullif(2 * abs(count(execution_pct)), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_execution_pct, CAST(CAST((sign(CAST(sum(payment_pct) * 100 AS HUGEINT)) * sign(count(payment_pct)) * ((2 * abs(CAST(sum(payment_pct) * 100 AS HUGEINT)) + abs(count(payment_pct))) // nullif(2 * abs(count(payment_pct)), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_payment_pct,
       max(execution_pct) AS best_execution_pct, min(execution_pct) AS worst_execution_pct,
       CASE WHEN count(execution_pct) = 0 THEN 'Crítico'
            WHEN sum(execution_pct) >= 80 * count(execution_pct) THEN 'Excelente'
            WHEN sum(execution_pct) >= 60 * count(execution_pct) THEN 'Bom'
            WHEN sum(execution_pct) >= 40 * count(execution_pct) THEN 'Regular'
            WHEN sum(execution_pct) >= 20 * count(execution_pct) THEN 'Ruim' ELSE 'Crítico' END AS grade
FROM me GROUP BY ministry HAVING count(DISTINCT month) >= 6
