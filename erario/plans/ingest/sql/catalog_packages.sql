-- The current packages and the formats they offer.
SELECT package_name, reply_id, left(title, 60) AS short_title, len(resources) AS resource_count,
       coalesce(array_to_string([coalesce(r ->> 'format', '?') FOR r IN resources], ', '), '')
           AS formats
FROM current_package_versions
