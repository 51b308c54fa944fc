-- The number, size and first five files of each raw folder.
SELECT prefix, count(object_path) AS file_count, coalesce(sum(size_bytes), 0) / 1048576 AS total_mb,
       coalesce(array_to_string(list(label ORDER BY object_path)[:5], ', '), '') AS first_files,
       greatest(file_count - 5, 0) AS more_files
FROM (VALUES ('raw/ckan/'), ('raw/transparency/'), ('raw/pdfs/')) AS prefixes (prefix)
LEFT JOIN (
    SELECT *, split_part(object_path, '/', -1)
              || ' (' || round_even(size_bytes / 1024, 0)::BIGINT || ' KB)' AS label
    FROM lake_objects
    WHERE NOT ends_with(object_path, '/')
) ON starts_with(object_path, prefix)
GROUP BY prefix
