-- Each agency's least name of four or more characters in the credit files.
SELECT org_id AS inciso, min(org_nombre) AS canonical_name,
       count(DISTINCT org_nombre) AS candidate_count
FROM stg_budget_credits
WHERE length(org_nombre) >= 4
GROUP BY ALL
