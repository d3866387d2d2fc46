-- Age grade of the newest Silver load at 2025-11-15 02:00.
SELECT newest_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds <= 90000 THEN 'pass'
            WHEN age_seconds <= 176400 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT max(loaded_at) AS newest_loaded_at,
             CAST(date_diff('second', max(loaded_at), TIMESTAMP '2025-11-15 02:00:00') AS BIGINT) AS age_seconds
      FROM silver_ledger)
