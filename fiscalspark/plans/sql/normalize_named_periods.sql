-- Distinct period texts with their month-name-rule month.
SELECT period, (CASE WHEN regexp_full_match(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)/[0-9]{2}') THEN make_date(2000 + CAST(split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 2) AS INTEGER), list_position(['jan','fev','mar','abr','mai','jun','jul','ago','set','out','nov','dez'], split_part(lower(trim((CASE WHEN period IS NULL OR period IN ('', 'NULL') THEN NULL ELSE period END), ' ')), '/', 1)), 1) END) AS month
FROM (SELECT DISTINCT period FROM landing_b WHERE period IS NOT NULL)
