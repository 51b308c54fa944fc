-- The soundness of each downloaded PDF. Bytes are compared as hex pairs, each led by a space.
WITH files AS (
    SELECT download_id, url, coalesce(octet_length(content), 0) AS size_bytes,
           regexp_replace(hex(content), '(..)', ' \1', 'g') AS bytes
    FROM pdf_downloads
    WHERE http_status BETWEEN 200 AND 299
)
SELECT download_id, split_part(url, '/', -1) AS file_name, size_bytes,
       size_bytes / 1048576 AS size_mb,
       CASE WHEN size_bytes = 0 THEN 'empty'
            WHEN NOT starts_with(bytes, ' 25 50 44 46 2D') THEN 'not_pdf'
            WHEN NOT contains(right(bytes, 3 * 1024), ' 25 25 45 4F 46') THEN 'truncated'
            WHEN NOT contains(right(bytes, 3 * 1024), ' 73 74 61 72 74 78 72 65 66') THEN 'no_xref'
            ELSE 'ok' END AS verdict
FROM files
