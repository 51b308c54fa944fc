-- Statistics of each amount of each credit source, with quartiles that are values of it.
WITH amounts AS (
    SELECT data_source,
           unnest(['monto_aprobado', 'monto_vigente', 'monto_ejecutado']) AS column_name,
           unnest([monto_aprobado, monto_vigente, monto_ejecutado]) AS amount
    FROM stg_budget_credits
),
described AS (
    SELECT data_source, column_name, count(amount) AS value_count,
           count(*) - count(amount) AS null_count, avg(amount) AS mean, stddev_samp(amount) AS std,
           list(amount ORDER BY amount) FILTER (amount IS NOT NULL) AS ascending
    FROM amounts GROUP BY ALL
)
SELECT * EXCLUDE (ascending),
       ascending[1] AS min_value,
       ascending[floor(0.25 * (value_count - 1) + 0.5)::BIGINT + 1] AS p25,
       ascending[floor(0.50 * (value_count - 1) + 0.5)::BIGINT + 1] AS p50,
       ascending[floor(0.75 * (value_count - 1) + 0.5)::BIGINT + 1] AS p75,
       ascending[value_count] AS max_value
FROM described
