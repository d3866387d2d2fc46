-- Gold after one upsert of the Silver rollup comparing paid and committed, run at 2025-11-15 02:00.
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
), j AS (
    SELECT g.*, r.month IS NOT NULL AND (coalesce(r.total_paid, 0) <> coalesce(g.total_paid, 0) OR coalesce(r.total_committed, 0) <> coalesce(g.total_committed, 0)) AS u, r.total_committed AS r_total_committed, r.total_settled AS r_total_settled, r.total_paid AS r_total_paid, r.total_carryover AS r_total_carryover, r.total_carryover_paid AS r_total_carryover_paid, r.execution_pct AS r_execution_pct, r.carryover_to_paid_pct AS r_carryover_to_paid_pct, r.agency_count AS r_agency_count
    FROM gold_ledger g LEFT JOIN rollup_pct r ON r.month = g.month AND r.ministry = g.ministry
)
SELECT month, ministry, CAST(CASE WHEN u THEN r_total_committed ELSE total_committed END AS DECIMAL(20,2)) AS total_committed, CAST(CASE WHEN u THEN r_total_settled ELSE total_settled END AS DECIMAL(20,2)) AS total_settled, CAST(CASE WHEN u THEN r_total_paid ELSE total_paid END AS DECIMAL(20,2)) AS total_paid, CAST(CASE WHEN u THEN r_total_carryover ELSE total_carryover END AS DECIMAL(20,2)) AS total_carryover, CAST(CASE WHEN u THEN r_total_carryover_paid ELSE total_carryover_paid END AS DECIMAL(20,2)) AS total_carryover_paid, CAST(CASE WHEN u THEN r_execution_pct ELSE execution_pct END AS DECIMAL(20,2)) AS execution_pct, CAST(CASE WHEN u THEN r_carryover_to_paid_pct ELSE carryover_to_paid_pct END AS DECIMAL(20,2)) AS carryover_to_paid_pct,
       CASE WHEN u THEN r_agency_count ELSE agency_count END AS agency_count, loaded_at,
       CASE WHEN u THEN TIMESTAMP '2025-11-15 02:00:00' ELSE updated_at END AS updated_at
FROM j
UNION ALL
SELECT r.month, r.ministry, CAST(r.total_committed AS DECIMAL(20,2)), CAST(r.total_settled AS DECIMAL(20,2)), CAST(r.total_paid AS DECIMAL(20,2)), CAST(r.total_carryover AS DECIMAL(20,2)), CAST(r.total_carryover_paid AS DECIMAL(20,2)), CAST(r.execution_pct AS DECIMAL(20,2)), CAST(r.carryover_to_paid_pct AS DECIMAL(20,2)), r.agency_count,
       TIMESTAMP '2025-11-15 02:00:00', TIMESTAMP '2025-11-15 02:00:00'
FROM rollup_pct r WHERE NOT EXISTS (SELECT 1 FROM gold_ledger g WHERE g.month = r.month AND g.ministry = r.ministry)
