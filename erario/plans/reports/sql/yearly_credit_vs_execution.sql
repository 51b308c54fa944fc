-- Credit and execution per year.
SELECT fiscal_year, sum(total_credito_vigente) AS credito, sum(total_ejecucion) AS ejecucion,
       credito / 1e9 AS credito_billions, ejecucion / 1e9 AS ejecucion_billions
FROM fct_budget_execution
GROUP BY fiscal_year
