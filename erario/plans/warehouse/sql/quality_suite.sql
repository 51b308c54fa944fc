-- The failures of each declared check.
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status
FROM (VALUES
    ('stg_budget_credits', 'fiscal_year', 'not_null',
     (SELECT count(*) - count(fiscal_year) FROM stg_budget_credits)),
    ('stg_budget_credits', 'org_id', 'not_null',
     (SELECT count(*) - count(org_id) FROM stg_budget_credits)),
    ('stg_pdf_extractions', 'inciso', 'not_null',
     (SELECT count(*) - count(inciso) FROM stg_pdf_extractions)),
    ('stg_pdf_extractions', 'fiscal_year', 'not_null',
     (SELECT count(*) - count(fiscal_year) FROM stg_pdf_extractions)),
    ('int_budget_unified', 'budget_id', 'not_null',
     (SELECT count(*) - count(budget_id) FROM int_budget_unified)),
    ('int_budget_unified', 'fiscal_year', 'not_null',
     (SELECT count(*) - count(fiscal_year) FROM int_budget_unified)),
    ('int_budget_enriched', 'budget_id', 'not_null',
     (SELECT count(*) - count(budget_id) FROM int_budget_enriched)),
    ('fct_budget_execution', 'execution_id', 'not_null',
     (SELECT count(*) - count(execution_id) FROM fct_budget_execution)),
    ('fct_budget_execution', 'execution_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM fct_budget_execution
                            GROUP BY execution_id HAVING count(execution_id) > 1))),
    ('fct_budget_execution', 'fiscal_year', 'not_null',
     (SELECT count(*) - count(fiscal_year) FROM fct_budget_execution)),
    ('fct_budget_execution', 'inciso', 'not_null',
     (SELECT count(*) - count(inciso) FROM fct_budget_execution)),
    ('dim_incisos', 'inciso', 'not_null',
     (SELECT count(*) - count(inciso) FROM dim_incisos)),
    ('dim_incisos', 'inciso', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM dim_incisos
                            GROUP BY inciso HAVING count(inciso) > 1))),
    ('dim_categories', 'categoria', 'not_null',
     (SELECT count(*) - count(categoria) FROM dim_categories)),
    ('dim_categories', 'categoria', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM dim_categories
                            GROUP BY categoria HAVING count(categoria) > 1))),
    ('dim_categories', 'category_id', 'not_null',
     (SELECT count(*) - count(category_id) FROM dim_categories)),
    ('dim_categories', 'category_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM dim_categories
                            GROUP BY category_id HAVING count(category_id) > 1))),
    ('fct_budget_execution', 'inciso', 'relationships',
     (SELECT count(*) FROM orphan_fact_rows))
) AS checks (model_name, column_name, check_name, failures)
