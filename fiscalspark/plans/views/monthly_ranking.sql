-- Ministries ranked by amount paid within each month.
SELECT ministry, month, total_paid, total_committed, execution_pct,
       rank() OVER (PARTITION BY month ORDER BY total_paid DESC NULLS LAST) AS paid_rank
FROM {gold}
