-- Negative values per Silver amount column.
SELECT 'committed' AS column_name, count(*) FILTER (WHERE committed < 0) AS failures FROM silver_ledger
UNION ALL SELECT 'settled' AS column_name, count(*) FILTER (WHERE settled < 0) AS failures FROM silver_ledger
UNION ALL SELECT 'paid' AS column_name, count(*) FILTER (WHERE paid < 0) AS failures FROM silver_ledger
UNION ALL SELECT 'carryover' AS column_name, count(*) FILTER (WHERE carryover < 0) AS failures FROM silver_ledger
UNION ALL SELECT 'carryover_paid' AS column_name, count(*) FILTER (WHERE carryover_paid < 0) AS failures FROM silver_ledger
