-- How far each PDF in the lake has been read.
WITH pdfs AS (
    SELECT object_path, split_part(object_path, '/', -1) AS file_name, size_bytes
    FROM lake_objects
    WHERE starts_with(object_path, 'raw/pdfs/') AND ends_with(object_path, '.pdf')
),
records AS (
    SELECT regexp_replace(pdf_source_file, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
               AS source_name
    FROM raw_pdf_extractions
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM extraction_checkpoints WHERE pdf_source_file = file_name)
               AS checkpoint_count,
           (SELECT count(*) FROM records WHERE source_name = file_name) AS record_count
    FROM pdfs
)
SELECT *, CASE WHEN checkpoint_count > 0 THEN 'checkpointed'
               WHEN record_count > 0 THEN 'extracted'
               ELSE 'pending' END AS state
FROM counted
