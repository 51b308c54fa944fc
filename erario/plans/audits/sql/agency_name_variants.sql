-- Every name of the agencies that have several.
SELECT inciso, f.denominacion_inciso, count(*) OVER (PARTITION BY inciso) AS variant_count,
       min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
       sum(record_count)::BIGINT AS record_count, sum(total_credito_vigente) AS credito,
       coalesce(bool_or(f.denominacion_inciso = d.denominacion_inciso), false) AS is_dimension_name
FROM fct_budget_execution f LEFT JOIN dim_incisos d USING (inciso)
GROUP BY inciso, f.denominacion_inciso
QUALIFY variant_count >= 2
