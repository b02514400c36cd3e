SELECT DISTINCT vulnerability_id, type, source_tool, repository, location, severity, description, cwe_id,
       package_name, installed_version, fixed_version
FROM finding_exports
