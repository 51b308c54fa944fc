-- The current CSV resources, each with the reply that it is from.
SELECT package_name, resource_id, resource_name, via_datastore, download_url, reply_id
FROM catalog_csv_resources JOIN catalog_packages USING (package_name)
