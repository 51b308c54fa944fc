-- Each budget line beside the one before it in its agency and category.
SELECT *,
       lag(credito_vigente) OVER series AS prev_year_credito,
       lag(ejecucion) OVER series AS prev_year_ejecucion,
       round(if(prev_year_credito > 0,
                (credito_vigente - prev_year_credito) / prev_year_credito * 100, 0), 2)
           AS credito_yoy_pct_change,
       round(if(credito_vigente > 0, ejecucion / credito_vigente * 100, 0), 2) AS execution_rate_pct
FROM int_budget_unified
WINDOW series AS (
    PARTITION BY inciso, categoria
    ORDER BY fiscal_year, data_source, credito_vigente NULLS FIRST, ejecucion,
             denominacion_inciso NULLS FIRST
)
