-- All raw credit rows in one layout, with every text trimmed and the amounts still as text.
WITH layouts AS (
    SELECT 'credits_2011_2019' AS data_source, a_o, org_id, ue_id,
           org_nombre, ue_nombre, ap_nombre, programa_nombre, tipo_gasto_nombre,
           monto_aprobado::VARCHAR AS monto_aprobado, monto_vigente::VARCHAR AS monto_vigente,
           monto_ejecutado::VARCHAR AS monto_ejecutado
    FROM raw_budget_credits_int
    UNION ALL
    SELECT 'credits_2020_resumen', a_o, org_id, ue_id,
           org_nombre, ue_nombre, ap_nombre, programa_nombre, tipo_gasto_nombre,
           monto_aprobado, monto_vigente, monto_ejecutado
    FROM raw_budget_credits_str
    UNION ALL
    SELECT 'credits_2021', a_o, organismo_codigo, ue_codigo,
           organismo_nombre, ue_nombre, ap_nombre, programa_nombre, tipo_gasto_nombre,
           credito, credito, ejecutado
    FROM raw_budget_credits_2021
)
SELECT data_source, a_o, org_id, ue_id,
       regexp_replace(COLUMNS('nombre|monto'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
FROM layouts
