-- Each model's size and the outcome of its checks.
SELECT model_name, materialization, row_count,
       count(*) AS checks_run, count(*) FILTER (status = 'FAIL') AS checks_failed
FROM (VALUES
    ('stg_budget_credits', 'view', (SELECT count(*) FROM stg_budget_credits)),
    ('stg_pdf_extractions', 'view', (SELECT count(*) FROM stg_pdf_extractions)),
    ('int_budget_unified', 'view', (SELECT count(*) FROM int_budget_unified)),
    ('int_budget_enriched', 'view', (SELECT count(*) FROM int_budget_enriched)),
    ('fct_budget_execution', 'table', (SELECT count(*) FROM fct_budget_execution)),
    ('dim_incisos', 'table', (SELECT count(*) FROM dim_incisos)),
    ('dim_categories', 'table', (SELECT count(*) FROM dim_categories))
) AS models (model_name, materialization, row_count)
JOIN quality_suite USING (model_name)
GROUP BY ALL
