WITH f AS (
  SELECT * REPLACE (coalesce(
           strftime(timezone('UTC', TRY_CAST(detected_at AS TIMESTAMPTZ)), '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN microsecond(TRY_CAST(detected_at AS TIMESTAMPTZ)) % 1000000 = 0 THEN ''
                   ELSE '.' || lpad(CAST(microsecond(TRY_CAST(detected_at AS TIMESTAMPTZ)) % 1000000 AS VARCHAR), 6, '0') END
           || '+00:00', detected_at) AS detected_at)
  FROM finding_exports
)
SELECT vulnerability_id, type, source_tool, repository, location, severity, description, cwe_id,
       package_name, installed_version, fixed_version, detected_at,
       CAST(row_number() OVER (ORDER BY CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1
                                      WHEN 'medium' THEN 2 WHEN 'low' THEN 3 ELSE 4 END,
                               repository ASC NULLS FIRST, vulnerability_id ASC NULLS FIRST,
                               type ASC NULLS FIRST, source_tool ASC NULLS FIRST, location ASC NULLS FIRST,
                               severity ASC NULLS FIRST, description ASC NULLS FIRST, cwe_id ASC NULLS FIRST,
                               package_name ASC NULLS FIRST, installed_version ASC NULLS FIRST,
                               fixed_version ASC NULLS FIRST, detected_at ASC NULLS FIRST) AS BIGINT) AS position
FROM f
