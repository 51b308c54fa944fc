-- Download outcomes per weekly run, which starts on Monday at 06:00.
SELECT date_trunc('week', fetched_at - INTERVAL 6 HOUR)::DATE AS week_start, kind,
       count(*) AS attempt_count,
       count(*) FILTER (http_status BETWEEN 200 AND 299) AS ok_count,
       attempt_count - ok_count AS skipped_count,
       count(*) FILTER (http_status = 403) AS blocked_count,
       coalesce(sum(octet_length(content)) FILTER (http_status BETWEEN 200 AND 299), 0)::BIGINT
           AS ok_bytes
FROM (SELECT 'csv' AS kind, * FROM csv_downloads UNION ALL SELECT 'pdf', * FROM pdf_downloads)
GROUP BY week_start, kind
