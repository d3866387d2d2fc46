-- Agency codes delivered under two or more names.
WITH staged AS (
    SELECT trim((CASE WHEN agency_code IS NULL OR agency_code IN ('', 'NULL') THEN NULL ELSE agency_code END), ' ') AS agency_code,
           coalesce((CASE WHEN regexp_full_match(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '[0-9]{1,2}/[0-9]{2}') AND CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER) BETWEEN 1 AND 12 THEN make_date(2000 + CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 2) AS INTEGER), CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER), 1) END), (CASE WHEN regexp_full_match(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)/[0-9]{2}') THEN make_date(2000 + CAST(split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 2) AS INTEGER), list_position(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'], split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 1)), 1) END)) AS month,
           trim((CASE WHEN ministry IS NULL OR ministry IN ('', 'NULL') THEN NULL ELSE ministry END), ' ') AS ministry,
           trim((CASE WHEN agency IS NULL OR agency IN ('', 'NULL') THEN NULL ELSE agency END), ' ') AS agency,
           (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS committed, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS settled, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS paid, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS carryover, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS carryover_paid,
           source_file, loaded_at
    FROM landing_b
), staged_ok AS (
    SELECT * FROM staged WHERE agency_code IS NOT NULL AND month IS NOT NULL
)
SELECT agency_code, count(*) AS name_count, list_sort(list(agency)) AS names
FROM (SELECT DISTINCT agency_code, agency FROM staged_ok WHERE agency IS NOT NULL)
GROUP BY agency_code HAVING count(*) >= 2
