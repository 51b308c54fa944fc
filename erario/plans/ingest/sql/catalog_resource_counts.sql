-- The numbers of packages and CSV resources.
SELECT (SELECT count(*) FROM catalog_packages) AS package_count, count(*) AS csv_resource_count,
       count(*) FILTER (via_datastore) AS datastore_count,
       count(*) FILTER (NOT via_datastore) AS direct_count
FROM catalog_csv_resources
