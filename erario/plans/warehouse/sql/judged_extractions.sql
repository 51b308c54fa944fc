-- Every raw PDF record with its cleaned values and the first reason, if any, to refuse it.
WITH cleaned AS (
    SELECT *, regexp_replace(COLUMNS('(.*)'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
              AS "clean_\1"
    FROM raw_pdf_extractions
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(clean_inciso, '[+-]?[0-9]+')
                THEN try_cast(clean_inciso AS BIGINT) END AS code,
           CASE WHEN regexp_full_match(clean_fiscal_year, '[+-]?[0-9]+')
                THEN try_cast(clean_fiscal_year AS BIGINT) END AS year_no,
           CASE WHEN regexp_full_match(clean_monto,
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(clean_monto AS DOUBLE))
                THEN try_cast(clean_monto AS DOUBLE) END AS amount
    FROM cleaned
)
SELECT *,
       CASE WHEN inciso IS NULL OR monto IS NULL OR fiscal_year IS NULL
              OR denominacion_inciso IS NULL THEN 'missing_field'
            WHEN code IS NULL OR year_no IS NULL OR amount IS NULL THEN 'unreadable_number'
            WHEN code < 1 OR code > 36 THEN 'inciso_out_of_range'
            WHEN year_no < 2000 OR year_no > 2030 THEN 'year_out_of_range'
            WHEN amount <= 0 THEN 'amount_not_positive'
            WHEN length(clean_denominacion_inciso) <= 3 THEN 'name_too_short'
            -- Starts of equipment descriptions that pose as agency names.
            WHEN list_bool_or([starts_with(lower(clean_denominacion_inciso), prefix) FOR prefix IN
                     ['tic ', 'hardware', 'software', 'notebook', 'pc ', 'unidad ', 'lockers',
                      'cajoneras', 'heladera', 'sill', 'computador', 'reloj ', 'cambio de']])
            THEN 'name_denied'
       END AS reason
FROM typed
