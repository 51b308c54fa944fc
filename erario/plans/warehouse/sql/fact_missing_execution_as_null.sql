-- The facts with execution measured over reported spending only.
SELECT fiscal_year, inciso, denominacion_inciso, categoria,
       sum(credito_vigente) AS total_credito_vigente, sum(ejecucion) AS total_ejecucion,
       avg(round(if(credito_vigente > 0, ejecucion / credito_vigente * 100, 0), 2))
           FILTER (ejecucion IS NOT NULL) AS avg_execution_rate_pct,
       count(*) AS record_count, count(ejecucion) AS known_execution_count
FROM reported_budget_lines
GROUP BY ALL
