-- What each source reports for each year.
SELECT fiscal_year, data_source, count(*) AS row_count, count(DISTINCT inciso) AS agency_count,
       count(credito_vigente) AS credit_rows, count(ejecucion) AS execution_rows,
       CASE execution_rows WHEN 0 THEN 'missing' WHEN row_count THEN 'complete' ELSE 'partial' END
           AS execution_coverage
FROM reported_budget_lines
GROUP BY fiscal_year, data_source
