-- Listed .tsv versions not yet in either Bronze layout.
SELECT DISTINCT f.file_path, f.file_size, f.modified_at FROM landing_files f
WHERE f.file_path LIKE '%.tsv'
  AND NOT EXISTS (SELECT 1 FROM landing_b b WHERE b.file_path = f.file_path AND b.file_size = f.file_size
                  AND b.file_modified_at = f.modified_at)
  AND NOT EXISTS (SELECT 1 FROM landing_a a WHERE a.file_path = f.file_path AND a.file_size = f.file_size
                  AND a.file_modified_at = f.modified_at)
