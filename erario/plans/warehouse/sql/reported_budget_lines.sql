-- Credits and PDF records as budget lines, with unreported spending left null.
SELECT fiscal_year, org_id AS inciso, org_nombre AS denominacion_inciso, tipo_gasto AS categoria,
       monto_vigente AS credito_vigente, monto_ejecutado AS ejecucion, data_source
FROM stg_budget_credits
UNION ALL
SELECT fiscal_year, inciso, coalesce(canonical_name, denominacion_inciso), categoria,
       monto, NULL, data_source
FROM stg_pdf_extractions LEFT JOIN canonical_agency_names USING (inciso)
