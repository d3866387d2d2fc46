-- Silver keys held by more than one row.
SELECT agency_code, month, count(*) AS rows,
       count(DISTINCT (coalesce(CAST(agency_code AS VARCHAR), '~'), coalesce(CAST(month AS VARCHAR), '~'), coalesce(CAST(ministry AS VARCHAR), '~'), coalesce(CAST(agency AS VARCHAR), '~'), coalesce(CAST(committed AS VARCHAR), '~'), coalesce(CAST(settled AS VARCHAR), '~'), coalesce(CAST(paid AS VARCHAR), '~'), coalesce(CAST(carryover AS VARCHAR), '~'), coalesce(CAST(carryover_paid AS VARCHAR), '~'), coalesce(CAST(loaded_at AS VARCHAR), '~'), coalesce(CAST(updated_at AS VARCHAR), '~'), coalesce(CAST(source_file AS VARCHAR), '~'))) = 1 AS identical
FROM silver_ledger GROUP BY agency_code, month HAVING count(*) > 1
