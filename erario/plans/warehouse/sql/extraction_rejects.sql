-- The refused PDF records, unchanged, with their reason.
SELECT inciso, denominacion_inciso, categoria, monto, fiscal_year, pdf_source_file, reason
FROM judged_extractions
WHERE reason IS NOT NULL
