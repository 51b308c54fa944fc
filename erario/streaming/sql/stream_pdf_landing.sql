-- The earliest successful download of each file name that the lake lacks.
SELECT split_part(url, '/', -1) AS file_name, download_id, url,
       coalesce(octet_length(content), 0) AS size_bytes
FROM pdf_downloads
WHERE http_status BETWEEN 200 AND 299
  AND 'raw/pdfs/' || file_name NOT IN (SELECT object_path FROM lake_objects)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, download_id) = 1
