-- Missing and blank values in every column of the raw tables.
SELECT table_name, column_name,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS blank_count
FROM (
    SELECT 'raw_budget_credits_int' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)),
                         count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '[^\s\v\x{85}\p{Z}]'),
                                      true))]
                 FROM raw_budget_credits_int)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'raw_budget_credits_str' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)),
                         count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '[^\s\v\x{85}\p{Z}]'),
                                      true))]
                 FROM raw_budget_credits_str)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'raw_budget_credits_2021' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)),
                         count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '[^\s\v\x{85}\p{Z}]'),
                                      true))]
                 FROM raw_budget_credits_2021)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
    UNION ALL
    SELECT 'raw_pdf_extractions' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)),
                         count(nullif(regexp_matches(COLUMNS(*)::VARCHAR, '[^\s\v\x{85}\p{Z}]'),
                                      true))]
                 FROM raw_pdf_extractions)
        ON COLUMNS(*) INTO NAME column_name VALUE counts)
)
