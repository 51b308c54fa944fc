-- The fact rows whose agency is not in the agency dimension.
SELECT execution_id, fiscal_year, inciso, categoria, total_credito_vigente, record_count
FROM fct_budget_execution ANTI JOIN dim_incisos USING (inciso)
WHERE inciso IS NOT NULL
