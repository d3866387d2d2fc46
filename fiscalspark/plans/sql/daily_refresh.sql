-- Gold refreshed from the Silver that one refresh of Bronze produces (run 2025-11-15 02:00).
WITH new_silver AS (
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
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY agency_code, month) AS copies,
           row_number() OVER (PARTITION BY agency_code, month ORDER BY loaded_at DESC NULLS LAST,
               source_file DESC NULLS LAST, paid DESC NULLS LAST, committed DESC NULLS LAST,
               settled DESC NULLS LAST, carryover DESC NULLS LAST, carryover_paid DESC NULLS LAST,
               agency DESC NULLS LAST, ministry DESC NULLS LAST) AS rn
    FROM staged_ok
), src AS (
    SELECT agency_code, month, ministry, agency, committed, settled, paid, carryover, carryover_paid,
           source_file, loaded_at, copies FROM ranked WHERE rn = 1
), j AS (
    SELECT t.*, s.agency_code IS NOT NULL AND (coalesce(s.committed, 0) <> coalesce(t.committed, 0) OR coalesce(s.settled, 0) <> coalesce(t.settled, 0) OR coalesce(s.paid, 0) <> coalesce(t.paid, 0) OR coalesce(s.carryover, 0) <> coalesce(t.carryover, 0) OR coalesce(s.carryover_paid, 0) <> coalesce(t.carryover_paid, 0)) AS u,
           s.ministry AS s_ministry, s.agency AS s_agency, s.committed AS s_committed, s.settled AS s_settled, s.paid AS s_paid, s.carryover AS s_carryover, s.carryover_paid AS s_carryover_paid, s.source_file AS s_source_file
    FROM silver_ledger t LEFT JOIN src s ON s.agency_code = t.agency_code AND s.month = t.month
)
SELECT agency_code, month, CASE WHEN u THEN s_ministry ELSE ministry END AS ministry, CASE WHEN u THEN s_agency ELSE agency END AS agency, CASE WHEN u THEN s_committed ELSE committed END AS committed, CASE WHEN u THEN s_settled ELSE settled END AS settled, CASE WHEN u THEN s_paid ELSE paid END AS paid, CASE WHEN u THEN s_carryover ELSE carryover END AS carryover, CASE WHEN u THEN s_carryover_paid ELSE carryover_paid END AS carryover_paid, loaded_at,
       CASE WHEN u THEN TIMESTAMP '2025-11-15 02:00:00' ELSE updated_at END AS updated_at,
       CASE WHEN u THEN s_source_file ELSE source_file END AS source_file
FROM j
UNION ALL
SELECT s.agency_code, s.month, s.ministry, s.agency, s.committed, s.settled, s.paid, s.carryover, s.carryover_paid,
       TIMESTAMP '2025-11-15 02:00:00', TIMESTAMP '2025-11-15 02:00:00', s.source_file
FROM src s WHERE NOT EXISTS (SELECT 1 FROM silver_ledger t WHERE t.agency_code = s.agency_code AND t.month = s.month)
), rollup AS (
    SELECT month, ministry, CAST(sum(committed) AS DECIMAL(30,2)) AS total_committed, CAST(sum(settled) AS DECIMAL(30,2)) AS total_settled,
           CAST(sum(paid) AS DECIMAL(30,2)) AS total_paid, CAST(sum(carryover) AS DECIMAL(30,2)) AS total_carryover, CAST(sum(carryover_paid) AS DECIMAL(30,2)) AS total_carryover_paid,
           count(DISTINCT agency_code) AS agency_count
    FROM new_silver WHERE month IS NOT NULL AND ministry IS NOT NULL GROUP BY month, ministry
), rollup_pct AS (
    SELECT month, ministry, total_committed, total_settled, total_paid, total_carryover, total_carryover_paid,
           (CASE WHEN (total_committed) > 0 THEN CAST(CAST((sign((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((total_paid) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_committed) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_paid) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_committed) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_committed) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END) AS execution_pct,
           (CASE WHEN (total_paid) > 0 THEN CAST(CAST((sign((sign(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_paid) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_paid) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_paid) * 100 AS HUGEINT)), 0)))) * sign(10000) * ((2 * abs((sign(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) * sign(CAST((total_paid) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_carryover) * 100 AS HUGEINT) * 100000000) + abs(CAST((total_paid) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((total_paid) * 100 AS HUGEINT)), 0)))) + abs(10000)) // nullif(2 * abs(10000), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) ELSE CAST(0 AS DECIMAL(38,2)) END) AS carryover_to_paid_pct, agency_count
    FROM rollup
), j AS (
    SELECT g.*, r.month IS NOT NULL AND (coalesce(r.total_paid, 0) <> coalesce(g.total_paid, 0) OR coalesce(r.total_committed, 0) <> coalesce(g.total_committed, 0)) AS u, r.total_committed AS r_total_committed, r.total_settled AS r_total_settled, r.total_paid AS r_total_paid, r.total_carryover AS r_total_carryover, r.total_carryover_paid AS r_total_carryover_paid, r.execution_pct AS r_execution_pct, r.carryover_to_paid_pct AS r_carryover_to_paid_pct, r.agency_count AS r_agency_count
    FROM gold_ledger g LEFT JOIN rollup_pct r ON r.month = g.month AND r.ministry = g.ministry
)
SELECT month, ministry, CAST(CASE WHEN u THEN r_total_committed ELSE total_committed END AS DECIMAL(20,2)) AS total_committed, CAST(CASE WHEN u THEN r_total_settled ELSE total_settled END AS DECIMAL(20,2)) AS total_settled, CAST(CASE WHEN u THEN r_total_paid ELSE total_paid END AS DECIMAL(20,2)) AS total_paid, CAST(CASE WHEN u THEN r_total_carryover ELSE total_carryover END AS DECIMAL(20,2)) AS total_carryover, CAST(CASE WHEN u THEN r_total_carryover_paid ELSE total_carryover_paid END AS DECIMAL(20,2)) AS total_carryover_paid, CAST(CASE WHEN u THEN r_execution_pct ELSE execution_pct END AS DECIMAL(20,2)) AS execution_pct, CAST(CASE WHEN u THEN r_carryover_to_paid_pct ELSE carryover_to_paid_pct END AS DECIMAL(20,2)) AS carryover_to_paid_pct,
       CASE WHEN u THEN r_agency_count ELSE agency_count END AS agency_count, loaded_at,
       CASE WHEN u THEN TIMESTAMP '2025-11-15 02:00:00' ELSE updated_at END AS updated_at
FROM j
UNION ALL
SELECT r.month, r.ministry, CAST(r.total_committed AS DECIMAL(20,2)), CAST(r.total_settled AS DECIMAL(20,2)), CAST(r.total_paid AS DECIMAL(20,2)), CAST(r.total_carryover AS DECIMAL(20,2)), CAST(r.total_carryover_paid AS DECIMAL(20,2)), CAST(r.execution_pct AS DECIMAL(20,2)), CAST(r.carryover_to_paid_pct AS DECIMAL(20,2)), r.agency_count,
       TIMESTAMP '2025-11-15 02:00:00', TIMESTAMP '2025-11-15 02:00:00'
FROM rollup_pct r WHERE NOT EXISTS (SELECT 1 FROM gold_ledger g WHERE g.month = r.month AND g.ministry = r.ministry)
