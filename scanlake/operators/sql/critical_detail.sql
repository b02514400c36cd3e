SELECT *, CAST(row_number() OVER (ORDER BY repository, vulnerability_id, location, description,
                                  package_name) AS BIGINT) AS position
FROM (SELECT coalesce(vulnerability_id, 'N/A') AS vulnerability_id, coalesce(repository, 'N/A') AS repository,
             coalesce(location, 'N/A') AS location, coalesce(description, 'N/A') AS description,
             coalesce(package_name, 'N/A') AS package_name
      FROM (SELECT DISTINCT vulnerability_id, repository, location, description, package_name
            FROM finding_exports WHERE lower(severity) = 'critical'))
