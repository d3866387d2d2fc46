-- NULL count per Silver column.
SELECT 'agency_code' AS column_name, count(*) FILTER (WHERE agency_code IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'ministry' AS column_name, count(*) FILTER (WHERE ministry IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'agency' AS column_name, count(*) FILTER (WHERE agency IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'committed' AS column_name, count(*) FILTER (WHERE committed IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'settled' AS column_name, count(*) FILTER (WHERE settled IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'paid' AS column_name, count(*) FILTER (WHERE paid IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'carryover' AS column_name, count(*) FILTER (WHERE carryover IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'carryover_paid' AS column_name, count(*) FILTER (WHERE carryover_paid IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM silver_ledger
UNION ALL SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS null_count FROM silver_ledger
