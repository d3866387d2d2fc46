-- Distinct period texts with their numeric-rule month.
SELECT period, (CASE WHEN regexp_full_match(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '[0-9]{1,2}/[0-9]{2}') AND CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER) BETWEEN 1 AND 12 THEN make_date(2000 + CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 2) AS INTEGER), CAST(split_part(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' '), '/', 1) AS INTEGER), 1) END) AS month
FROM (SELECT DISTINCT period FROM landing_b WHERE period IS NOT NULL)
