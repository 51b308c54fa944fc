-- The PDF records that there is no reason to refuse, typed and trimmed.
SELECT code AS inciso, clean_denominacion_inciso AS denominacion_inciso,
       clean_categoria AS categoria, amount AS monto, year_no AS fiscal_year,
       clean_pdf_source_file AS pdf_source_file, 'pdf_extraction' AS data_source
FROM judged_extractions
WHERE reason IS NULL
