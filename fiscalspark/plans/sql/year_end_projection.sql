-- Committed and paid by the end of 2025, from January to October and each ministry's earlier years.
WITH s AS (
    SELECT *, month(month) <= 10 AS early FROM silver_ledger WHERE ministry IS NOT NULL AND month IS NOT NULL
), sums AS (
    SELECT ministry, count(*) FILTER (year(month) = 2025 AND early) AS n,
           CAST(sum(committed) FILTER (year(month) = 2025 AND early) AS DECIMAL(30,2)) AS committed_to_date,
           CAST(sum(paid) FILTER (year(month) = 2025 AND early) AS DECIMAL(30,2)) AS paid_to_date,
           CAST(sum(committed) FILTER (year(month) < 2025) AS DOUBLE) AS committed_whole,
           CAST(sum(committed) FILTER (year(month) < 2025 AND early) AS DOUBLE) AS committed_part,
           CAST(sum(paid) FILTER (year(month) < 2025) AS DOUBLE) AS paid_whole,
           CAST(sum(paid) FILTER (year(month) < 2025 AND early) AS DOUBLE) AS paid_part
    FROM s GROUP BY ministry
), projected AS (
    SELECT ministry, committed_to_date, paid_to_date,
           CAST(committed_to_date AS DOUBLE) * committed_whole / nullif(committed_part, 0) AS projected_committed,
           CAST(paid_to_date AS DOUBLE) * paid_whole / nullif(paid_part, 0) AS projected_paid
    FROM sums WHERE n > 0
)
SELECT *, 100 * projected_paid / nullif(projected_committed, 0) AS projected_execution_pct FROM projected
