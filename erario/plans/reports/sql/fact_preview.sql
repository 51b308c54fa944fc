-- The 20 largest credits of the latest years.
SELECT row_number() OVER (ORDER BY fiscal_year DESC, total_credito_vigente DESC NULLS LAST, inciso,
                                   denominacion_inciso NULLS FIRST, categoria NULLS FIRST)
           AS rank_no, *
FROM fct_budget_execution
QUALIFY rank_no <= 20
