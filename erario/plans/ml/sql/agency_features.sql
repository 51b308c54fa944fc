-- Each agency's means over its fact rows with a known credit; a missing rate counts as 0.
SELECT inciso, avg(total_credito_vigente) AS avg_budget, avg(total_ejecucion) AS avg_execution,
       coalesce(sum(avg_execution_rate_pct), 0) / count(*) AS avg_exec_rate,
       coalesce(sum(avg_credito_yoy_pct_change), 0) / count(*) AS avg_yoy_change,
       count(DISTINCT fiscal_year) AS years_active
FROM fct_budget_execution
WHERE total_credito_vigente IS NOT NULL
GROUP BY ALL
