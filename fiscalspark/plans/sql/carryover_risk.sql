-- Positive carryover per ministry with band and debt rank.
WITH g AS (
    SELECT ministry, count(DISTINCT agency) AS agency_count, CAST(sum(carryover) AS DECIMAL(30,2)) AS total_carryover,
           CAST(sum(committed) AS DECIMAL(30,2)) AS total_committed, min(month) AS first_month, max(month) AS last_month
    FROM silver_ledger WHERE carryover > 0 GROUP BY ministry
), p AS (SELECT *, CAST(CAST((sign((sign(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS carryover_pct FROM g)
SELECT ministry, agency_count, total_carryover, total_committed, carryover_pct, first_month, last_month,
       CASE WHEN carryover_pct > 50 THEN 'Risco Extremo' WHEN carryover_pct > 30 THEN 'Risco Alto'
            WHEN carryover_pct > 15 THEN 'Risco Médio' ELSE 'Risco Baixo' END AS risk_level,
       CAST(rank() OVER (ORDER BY total_carryover DESC) AS INTEGER) AS debt_rank
FROM p
