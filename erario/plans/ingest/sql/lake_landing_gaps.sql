-- Expected dataset paths against those in the lake.
WITH expected AS (
    SELECT output_key AS object_path FROM catalog_csv_resources
    UNION
    SELECT 'raw/transparency/' || dataset_name || '.parquet' FROM dataset_manifest
),
present AS (
    SELECT * FROM lake_objects
    WHERE regexp_matches(object_path, '^raw/(ckan|transparency)/') AND object_path NOT LIKE '%/'
)
SELECT object_path,
       CASE WHEN present.object_path IS NULL THEN 'missing'
            WHEN expected.object_path IS NULL THEN 'unlisted'
            ELSE 'landed' END AS state,
       size_bytes
FROM expected FULL JOIN present USING (object_path)
