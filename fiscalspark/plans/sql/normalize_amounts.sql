-- Amounts of every Bronze row parsed from Brazilian format.
SELECT file_path, loaded_at, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN committed IS NULL OR committed IN ('', 'NULL') THEN NULL ELSE committed END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS committed, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN settled IS NULL OR settled IN ('', 'NULL') THEN NULL ELSE settled END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS settled, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN paid IS NULL OR paid IN ('', 'NULL') THEN NULL ELSE paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS paid, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover IS NULL OR carryover IN ('', 'NULL') THEN NULL ELSE carryover END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS carryover, (CASE WHEN regexp_full_match(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10))) < 999999999999999999.995 THEN CAST(round(TRY_CAST(replace(replace(replace(trim((CASE WHEN carryover_paid IS NULL OR carryover_paid IN ('', 'NULL') THEN NULL ELSE carryover_paid END), ' '), '"', ''), '.', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END) AS carryover_paid
FROM landing_b
