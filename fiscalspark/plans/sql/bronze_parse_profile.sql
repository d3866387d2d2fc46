-- Per load: rows, key rejects, bad periods, bad and missing amounts.
SELECT file_path, loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN agency_code IS NULL OR agency_code IN ('', 'NULL') THEN NULL ELSE agency_code END) IS NULL OR coalesce((CASE WHEN regexp_full_match(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '[0-9]{1,2}/[0-9]{2}') AND CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER) BETWEEN 1 AND 12 THEN make_date(2000 + CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 2) AS INTEGER), CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER), 1) END), (CASE WHEN regexp_full_match(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)/[0-9]{2}') THEN make_date(2000 + CAST(split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 2) AS INTEGER), list_position(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'], split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 1)), 1) END)) IS NULL) AS rejected,
       count(*) FILTER (WHERE (CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END) IS NOT NULL AND coalesce((CASE WHEN regexp_full_match(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '[0-9]{1,2}/[0-9]{2}') AND CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER) BETWEEN 1 AND 12 THEN make_date(2000 + CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 2) AS INTEGER), CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER), 1) END), (CASE WHEN regexp_full_match(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)/[0-9]{2}') THEN make_date(2000 + CAST(split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 2) AS INTEGER), list_position(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'], split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 1)), 1) END)) IS NULL) AS bad_periods,
       CAST(sum((CASE WHEN (CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END) IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END) IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END) IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END) IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END) IS NOT NULL AND (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS bad_amounts,
       CAST(sum((CASE WHEN (CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN (CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END) IS NULL THEN 1 ELSE 0 END)) AS BIGINT) AS missing_amounts
FROM landing_b GROUP BY file_path, loaded_at
