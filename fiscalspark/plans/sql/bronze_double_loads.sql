-- File versions appended under more than one loaded_at.
SELECT file_path, file_size, file_modified_at, count(DISTINCT loaded_at) AS loads, count(*) AS rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM landing_b GROUP BY ALL HAVING count(DISTINCT loaded_at) > 1
