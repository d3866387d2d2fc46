-- Both Bronze layouts as one text table.
SELECT 'b' AS layout, period, agency_code, ministry, agency, committed, settled, paid, carryover, carryover_paid,
       source_file, file_path, file_size, file_modified_at, loaded_at FROM landing_b
UNION ALL
SELECT 'a', period, NULL, ministry, agency, committed, settled, paid, carryover, NULL,
       source_file, file_path, file_size, file_modified_at, loaded_at FROM landing_a
