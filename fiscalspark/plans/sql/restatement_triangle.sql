-- Monthly totals per ministry as they stood at the start of each later month, up to 15 November 2025.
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
), per_load AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY agency_code, month, loaded_at ORDER BY source_file DESC NULLS LAST,
               paid DESC NULLS LAST, committed DESC NULLS LAST, settled DESC NULLS LAST, carryover DESC NULLS LAST,
               carryover_paid DESC NULLS LAST, agency DESC NULLS LAST, ministry DESC NULLS LAST) AS rn
        FROM staged_ok) WHERE rn = 1
), seq AS (
    SELECT *, row_number() OVER w AS pos,
           coalesce(committed, 0) <> coalesce(lag(committed) OVER w, 0) OR coalesce(settled, 0) <> coalesce(lag(settled) OVER w, 0) OR coalesce(paid, 0) <> coalesce(lag(paid) OVER w, 0) OR coalesce(carryover, 0) <> coalesce(lag(carryover) OVER w, 0) OR coalesce(carryover_paid, 0) <> coalesce(lag(carryover_paid) OVER w, 0) AS changed
    FROM per_load WINDOW w AS (PARTITION BY agency_code, month ORDER BY loaded_at)
), versions AS (
    SELECT agency_code, month, row_number() OVER k AS version, ministry, agency, committed, settled, paid, carryover, carryover_paid, source_file,
           loaded_at AS valid_from, lead(loaded_at) OVER k AS valid_to
    FROM seq WHERE pos = 1 OR changed
    WINDOW k AS (PARTITION BY agency_code, month ORDER BY loaded_at)
), cutoffs AS (
    SELECT DISTINCT month, age, month + to_months(CAST(age + 1 AS INTEGER)) AS cutoff
    FROM versions, range(0, 600) AS ages(age) WHERE month + to_months(CAST(age + 1 AS INTEGER)) <= TIMESTAMP '2025-11-15 00:00:00'
)
SELECT v.month, v.ministry, CAST(c.age AS INTEGER) AS age, count(*) AS agency_count,
       CAST(sum(v.committed) AS DECIMAL(30,2)) AS total_committed, CAST(sum(v.paid) AS DECIMAL(30,2)) AS total_paid
FROM versions v JOIN cutoffs c ON c.month = v.month AND v.valid_from < c.cutoff AND (v.valid_to IS NULL OR v.valid_to >= c.cutoff)
WHERE v.ministry IS NOT NULL
GROUP BY v.month, v.ministry, c.age
