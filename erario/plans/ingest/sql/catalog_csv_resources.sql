-- The fetchable CSV resources of the current packages.
SELECT package_name, resource ->> 'id' AS resource_id,
       coalesce(resource ->> 'name', 'unknown') AS resource_name, resource ->> 'url' AS url,
       coalesce((resource ->> 'datastore_active') = 'true', false) AS via_datastore,
       if(via_datastore,
          'https://catalogo.example/datastore/dump/' || resource_id || '?bom=True&format=csv', url)
           AS download_url,
       'raw/ckan/' || package_name || '_' || resource_id || '.parquet' AS output_key
FROM (SELECT package_name, unnest(resources) AS resource, generate_subscripts(resources, 1) AS place
      FROM current_package_versions)
WHERE upper(resource ->> 'format') = 'CSV' AND url <> '' AND resource_id IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY package_name, resource_id)
