-- The fact table in one row; its totals are those of the yearly report.
SELECT (SELECT count(*) FROM fct_budget_execution) AS total_rows,
       count(*) AS distinct_years,
       (SELECT count(DISTINCT inciso) FROM int_budget_unified) AS distinct_incisos,
       (SELECT count(*) FROM dim_categories) AS distinct_categorias,
       min(fiscal_year) AS min_year, max(fiscal_year) AS max_year,
       sum(credito) AS total_budget, sum(ejecucion) AS total_ejecucion
FROM yearly_credit_vs_execution
