-- The budget keys with several rows.
SELECT budget_id, min(inciso) AS inciso, min(fiscal_year) AS fiscal_year,
       min(data_source) AS data_source, count(*) AS row_count,
       count(DISTINCT line) AS distinct_rows, row_count - distinct_rows AS copy_count
FROM int_budget_unified line
GROUP BY budget_id
HAVING row_count >= 2
