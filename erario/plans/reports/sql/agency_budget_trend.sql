-- The least squares line through each agency's yearly credit.
SELECT inciso, count(*) AS year_count,
       if(year_count > 1, regr_slope(credit, fiscal_year), NULL) AS slope,
       avg(credit) - slope * avg(fiscal_year) AS intercept,
       CASE WHEN year_count = 1 THEN NULL
            WHEN min(credit) = max(credit) THEN 1
            ELSE regr_r2(credit, fiscal_year) END AS r2,
       max(fiscal_year) + 1 AS next_year,
       avg(credit) + slope * (next_year - avg(fiscal_year)) AS next_year_credit
FROM (SELECT inciso, fiscal_year, sum(total_credito_vigente) AS credit
      FROM fct_budget_execution GROUP BY ALL)
WHERE credit IS NOT NULL
GROUP BY inciso
