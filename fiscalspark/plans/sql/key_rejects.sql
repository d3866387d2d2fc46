-- Bronze rows without an agency code or a parseable period.
SELECT file_path, loaded_at, period, agency_code,
       CASE WHEN (CASE WHEN agency_code IS NULL OR agency_code IN ('', 'NULL') THEN NULL ELSE agency_code END) IS NULL THEN 'missing_code' ELSE 'bad_period' END AS reason
FROM landing_b
WHERE (CASE WHEN agency_code IS NULL OR agency_code IN ('', 'NULL') THEN NULL ELSE agency_code END) IS NULL OR coalesce((CASE WHEN regexp_full_match(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '[0-9]{1,2}/[0-9]{2}') AND CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER) BETWEEN 1 AND 12 THEN make_date(2000 + CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 2) AS INTEGER), CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER), 1) END), (CASE WHEN regexp_full_match(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)/[0-9]{2}') THEN make_date(2000 + CAST(split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 2) AS INTEGER), list_position(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'], split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 1)), 1) END)) IS NULL
