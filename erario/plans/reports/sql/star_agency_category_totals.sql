-- Each agency's totals by category, with both dimensions.
SELECT inciso, categoria, denominacion_inciso, category_id, credito, ejecucion,
       if(sum(credito) OVER agency > 0, credito / sum(credito) OVER agency * 100, NULL)
           AS share_of_agency_pct
FROM (SELECT inciso, categoria, sum(total_credito_vigente) AS credito,
             sum(total_ejecucion) AS ejecucion
      FROM fct_budget_execution GROUP BY ALL)
LEFT JOIN dim_incisos USING (inciso)
LEFT JOIN dim_categories USING (categoria)
WINDOW agency AS (PARTITION BY inciso)
