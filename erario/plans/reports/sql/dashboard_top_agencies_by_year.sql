-- Each year's ten agency names with the most credit.
SELECT fiscal_year,
       row_number() OVER (PARTITION BY fiscal_year
                          ORDER BY credit DESC NULLS LAST, denominacion_inciso NULLS FIRST)
           AS rank_no,
       denominacion_inciso, credit AS total_credito_vigente
FROM (SELECT fiscal_year, denominacion_inciso, sum(total_credito_vigente) AS credit
      FROM fct_budget_execution GROUP BY ALL)
QUALIFY rank_no <= 10
