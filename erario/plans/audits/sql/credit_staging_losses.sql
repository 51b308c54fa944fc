-- The rows and text amounts that credit staging loses, per source and year.
WITH staged_texts AS (
    SELECT data_source, a_o, a_o IS NOT NULL AND org_id IS NOT NULL AS is_staged,
           CASE WHEN NOT is_staged OR data_source = 'credits_2011_2019' THEN []
                WHEN data_source = 'credits_2021' THEN [monto_vigente, monto_ejecutado]
                ELSE [monto_aprobado, monto_vigente, monto_ejecutado] END AS texts
    FROM credit_rows_as_text
),
judged AS (
    SELECT *, [t FOR t IN texts IF t <> '' AND NOT (
                   regexp_full_match(replace(t, ',', '.'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND coalesce(isfinite(try_cast(replace(t, ',', '.') AS DOUBLE)), false))]
                  AS unreadable
    FROM staged_texts
)
SELECT data_source, a_o AS fiscal_year, count(*) AS raw_rows,
       count(*) FILTER (NOT is_staged) AS dropped_rows, count(*) FILTER (is_staged) AS staged_rows,
       sum(len([t FOR t IN texts IF t = '']))::BIGINT AS blank_amounts,
       sum(len(unreadable))::BIGINT AS unreadable_amounts,
       sum(len([t FOR t IN unreadable
                IF regexp_full_match(t, '-?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?')]))::BIGINT
           AS thousands_amounts
FROM judged
GROUP BY ALL
