-- What each year of the fact table holds.
SELECT fiscal_year, fiscal_year >= 2005 AND fiscal_year < 2030 AS in_declared_range,
       count(*) AS fact_rows, sum(record_count)::BIGINT AS record_count,
       min(inciso) AS min_inciso, max(inciso) AS max_inciso, sum(total_credito_vigente) AS credito
FROM fct_budget_execution
GROUP BY ALL
