-- Row count and newest load per layer.
SELECT 'bronze' AS layer, count(*) AS row_count, max(loaded_at) AS last_loaded_at FROM landing_b
UNION ALL SELECT 'silver', count(*), max(loaded_at) FROM silver_ledger
UNION ALL SELECT 'gold', count(*), max(loaded_at) FROM gold_ledger
