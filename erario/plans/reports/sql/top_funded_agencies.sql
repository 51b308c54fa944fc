-- The ten agency names with the most credit over all years.
SELECT row_number() OVER (ORDER BY total_budget DESC NULLS LAST, inciso,
                                   denominacion_inciso NULLS FIRST) AS rank_no,
       *, total_budget / 1e9 AS total_budget_billions,
       concat(inciso, ' - ', left(denominacion_inciso, 30)) AS label
FROM (SELECT inciso, denominacion_inciso, sum(total_credito_vigente) AS total_budget
      FROM fct_budget_execution GROUP BY ALL)
QUALIFY rank_no <= 10
