-- The agency years that several sources report.
SELECT inciso, fiscal_year, count(DISTINCT data_source) AS source_count,
       sum(credito_vigente) FILTER (data_source = 'credits_2011_2019') AS credito_int,
       sum(credito_vigente) FILTER (data_source = 'credits_2020_resumen') AS credito_str,
       sum(credito_vigente) FILTER (data_source = 'credits_2021') AS credito_2021,
       sum(credito_vigente) FILTER (data_source = 'pdf_extraction') AS credito_pdf,
       sum(credito_vigente) AS credito_total
FROM int_budget_unified
GROUP BY ALL
HAVING source_count >= 2
