-- Each named package as the latest valid reply has it.
WITH replies AS (
    SELECT reply_id, fetched_at,
           json_extract(if(json_valid(body), body, '{}'), '$.result.results[*]') AS packages
    FROM catalog_replies
),
versions AS (
    SELECT reply_id, fetched_at, unnest(packages) AS package,
           generate_subscripts(packages, 1) AS place
    FROM replies
)
SELECT package ->> 'name' AS package_name, reply_id, package ->> 'title' AS title,
       json_extract(package, '$.resources[*]') AS resources
FROM versions
WHERE package_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY package_name
                           ORDER BY fetched_at DESC, reply_id DESC, place DESC) = 1
