-- Each agency's yearly execution as a share of its credit.
SELECT inciso, fiscal_year, d.denominacion_inciso,
       sum(total_credito_vigente) AS credito, sum(total_ejecucion) AS ejecucion,
       if(credito > 0, ejecucion / credito * 100, 0) AS execution_rate_pct
FROM fct_budget_execution LEFT JOIN dim_incisos d USING (inciso)
GROUP BY inciso, fiscal_year, d.denominacion_inciso
