-- Ministries ranked by paid within each Gold month.
SELECT ministry, month, total_paid, total_committed, execution_pct,
       CAST(rank() OVER (PARTITION BY month ORDER BY total_paid DESC NULLS LAST) AS INTEGER) AS paid_rank
FROM gold_ledger
