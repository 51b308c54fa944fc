-- The credit rows that have a year and an agency, with their amounts read as numbers.
SELECT a_o AS fiscal_year, org_id, org_nombre, ue_id, ue_nombre, ap_nombre AS area_programatica,
       programa_nombre AS programa, tipo_gasto_nombre AS tipo_gasto,
       CASE WHEN regexp_full_match(replace(COLUMNS('^monto'), ',', '.'),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(replace(COLUMNS('^monto'), ',', '.') AS DOUBLE))
            THEN try_cast(replace(COLUMNS('^monto'), ',', '.') AS DOUBLE) END,
       data_source
FROM credit_rows_as_text
WHERE a_o IS NOT NULL AND org_id IS NOT NULL
