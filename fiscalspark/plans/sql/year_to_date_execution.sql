-- Committed, settled and paid since January per ministry and month, with the share paid, also a year before.
WITH s AS (
    SELECT * FROM silver_ledger WHERE ministry IS NOT NULL AND month IS NOT NULL
), keys AS (
    SELECT DISTINCT month, ministry FROM s
), sums AS (
    SELECT k.month, k.ministry,
           sum(s.committed) FILTER (year(s.month) = year(k.month)) AS committed,
           sum(s.settled) FILTER (year(s.month) = year(k.month)) AS settled,
           sum(s.paid) FILTER (year(s.month) = year(k.month)) AS paid,
           sum(s.committed) FILTER (year(s.month) = year(k.month) - 1) AS prior_committed,
           sum(s.paid) FILTER (year(s.month) = year(k.month) - 1) AS prior_paid
    FROM keys k JOIN s ON s.ministry = k.ministry AND year(s.month) IN (year(k.month), year(k.month) - 1) AND month(s.month) <= month(k.month)
    GROUP BY k.month, k.ministry
)
SELECT month, ministry, CAST(committed AS DECIMAL(30,2)) AS committed_to_date, CAST(settled AS DECIMAL(30,2)) AS settled_to_date, CAST(paid AS DECIMAL(30,2)) AS paid_to_date,
       CAST(CAST((sign((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS execution_pct,
       CAST(CAST((sign((sign(CAST((prior_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((prior_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((prior_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((prior_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((prior_committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((prior_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((prior_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((prior_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((prior_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((prior_committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS prior_execution_pct
FROM sums
