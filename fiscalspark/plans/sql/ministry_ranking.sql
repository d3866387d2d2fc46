-- Ministries ranked by paid, with share of positive payments and execution.
WITH g AS (
    SELECT ministry, count(DISTINCT agency) AS agency_count, CAST(sum(committed) AS DECIMAL(30,2)) AS total_committed,
           CAST(sum(settled) AS DECIMAL(30,2)) AS total_settled, CAST(sum(paid) AS DECIMAL(30,2)) AS total_paid, CAST(sum(carryover) AS DECIMAL(30,2)) AS total_carryover
    FROM silver_ledger GROUP BY ministry
), grand AS (SELECT CAST(sum(paid) AS DECIMAL(30,2)) AS grand FROM silver_ledger WHERE paid > 0)
SELECT ministry, agency_count, total_committed, total_settled, total_paid, total_carryover,
       CAST(CAST((sign((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((grand) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((grand) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((grand) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((grand) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((grand) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((grand) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS share_pct,
       CAST(rank() OVER (ORDER BY total_paid DESC) AS INTEGER) AS paid_rank,
       CAST(CAST((sign((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS execution_pct
FROM g, grand WHERE total_paid > 0
