-- Each agency's least name from a credit file, or else its least name of all.
SELECT inciso,
       coalesce(min(denominacion_inciso) FILTER (starts_with(data_source, 'credits')),
                min(denominacion_inciso)) AS denominacion_inciso
FROM int_budget_unified
GROUP BY inciso
HAVING count(denominacion_inciso) > 0
