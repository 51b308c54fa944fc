-- The distinct categories, numbered in name order.
SELECT DISTINCT categoria, dense_rank() OVER (ORDER BY categoria) AS category_id
FROM int_budget_unified
WHERE categoria IS NOT NULL
