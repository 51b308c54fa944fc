-- Amounts per year, executing unit and programme.
SELECT fiscal_year, org_id, ue_id, area_programatica, programa, count(*) AS line_count,
       sum(monto_aprobado) AS monto_aprobado, sum(monto_vigente) AS monto_vigente,
       sum(monto_ejecutado) AS monto_ejecutado,
       count(*) FILTER (monto_aprobado <> monto_vigente) AS adjusted_lines,
       if(sum(monto_vigente) > 0, sum(monto_ejecutado) / sum(monto_vigente) * 100, NULL)
           AS execution_rate_pct
FROM stg_budget_credits
GROUP BY ALL
