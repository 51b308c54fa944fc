-- Totals and mean line rates by year, agency, agency name and category.
SELECT md5(concat_ws('-', fiscal_year, inciso,
                     coalesce(denominacion_inciso, '_dbt_utils_surrogate_key_null_'),
                     coalesce(categoria, '_dbt_utils_surrogate_key_null_'))) AS execution_id,
       fiscal_year, inciso, denominacion_inciso, categoria,
       sum(credito_vigente) AS total_credito_vigente, sum(ejecucion) AS total_ejecucion,
       avg(execution_rate_pct) AS avg_execution_rate_pct,
       avg(credito_yoy_pct_change) AS avg_credito_yoy_pct_change,
       count(*) AS record_count, count(DISTINCT data_source) AS source_count
FROM int_budget_enriched
GROUP BY ALL
