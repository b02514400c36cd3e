SELECT vulnerability_id, type, source_tool, repository, location, severity, description, cwe_id,
       package_name, installed_version, fixed_version,
       min(TRY_CAST(detected_at AS TIMESTAMPTZ)) AS first_detected_at, CAST(count(*) AS BIGINT) AS copies
FROM finding_exports
GROUP BY ALL
