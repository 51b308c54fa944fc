-- Each agency and category's credit against that of exactly the year before.
WITH yearly AS (
    SELECT inciso, categoria, fiscal_year, sum(credito_vigente) AS credito
    FROM int_budget_unified GROUP BY ALL
)
SELECT this.*, earlier.credito AS prev_year_credito,
       if(earlier.credito > 0, (this.credito - earlier.credito) / earlier.credito * 100, NULL)
           AS change_pct
FROM yearly this
LEFT JOIN yearly earlier
  ON earlier.inciso = this.inciso AND earlier.categoria IS NOT DISTINCT FROM this.categoria
 AND earlier.fiscal_year = this.fiscal_year - 1
