-- Gold rows missing, orphaned or stale against a rollup of Silver.
WITH rollup AS (
    SELECT month, ministry, CAST(sum(committed) AS DECIMAL(30,2)) AS total_committed, CAST(sum(settled) AS DECIMAL(30,2)) AS total_settled,
           CAST(sum(paid) AS DECIMAL(30,2)) AS total_paid, CAST(sum(carryover) AS DECIMAL(30,2)) AS total_carryover, CAST(sum(carryover_paid) AS DECIMAL(30,2)) AS total_carryover_paid,
           count(DISTINCT agency_code) AS agency_count
    FROM silver_ledger WHERE month IS NOT NULL AND ministry IS NOT NULL GROUP BY month, ministry
), rollup_pct AS (
    SELECT month, ministry, total_committed, total_settled, total_paid, total_carryover, total_carryover_paid,
           (CASE WHEN (total_committed) > 0 THEN CAST(CAST((sign((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END) AS execution_pct,
           (CASE WHEN (total_paid) > 0 THEN CAST(CAST((sign((sign(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_paid) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_paid) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_paid) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_paid) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_paid) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_paid) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END) AS carryover_to_paid_pct, agency_count
    FROM rollup
)
SELECT coalesce(r.month, g.month) AS month, coalesce(r.ministry, g.ministry) AS ministry,
       CASE WHEN g.month IS NULL THEN 'missing_in_gold' WHEN r.month IS NULL THEN 'missing_in_silver' ELSE 'different' END AS status
FROM rollup_pct r FULL OUTER JOIN gold_ledger g ON r.month = g.month AND r.ministry = g.ministry
WHERE g.month IS NULL OR r.month IS NULL OR NOT (r.total_committed IS NOT DISTINCT FROM g.total_committed AND r.total_settled IS NOT DISTINCT FROM g.total_settled AND r.total_paid IS NOT DISTINCT FROM g.total_paid AND r.total_carryover IS NOT DISTINCT FROM g.total_carryover AND r.total_carryover_paid IS NOT DISTINCT FROM g.total_carryover_paid AND r.execution_pct IS NOT DISTINCT FROM g.execution_pct AND r.carryover_to_paid_pct IS NOT DISTINCT FROM g.carryover_to_paid_pct AND r.agency_count IS NOT DISTINCT FROM g.agency_count)
