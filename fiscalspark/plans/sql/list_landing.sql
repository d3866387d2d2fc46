-- File versions seen in the listings.
SELECT file_path, file_size, modified_at, min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
       count(*) AS listings
FROM landing_files GROUP BY ALL
