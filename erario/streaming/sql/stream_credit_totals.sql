-- Each agency's yearly totals once all credit files have arrived.
SELECT fiscal_year, org_id AS inciso, count(*) AS record_count, sum(monto_vigente) AS credito,
       coalesce(sum(monto_ejecutado), 0) AS ejecucion,
       if(credito > 0, ejecucion / credito * 100, 0) AS execution_rate_pct
FROM stg_budget_credits
GROUP BY fiscal_year, org_id
