-- The budget lines with their key, counting unreported spending as 0.
SELECT md5(concat_ws('-', inciso, fiscal_year,
                     coalesce(categoria, '_dbt_utils_surrogate_key_null_'), data_source))
           AS budget_id,
       * REPLACE (coalesce(ejecucion, 0) AS ejecucion)
FROM reported_budget_lines
