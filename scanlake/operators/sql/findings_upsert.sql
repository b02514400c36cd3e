WITH r AS (
  SELECT repository, lower(source_tool) AS source_tool, vulnerability_id, location, package_name,
         installed_version, severity, description, cwe_id, fixed_version, dataset_file,
         TRY_CAST(detected_at AS TIMESTAMPTZ) AS ts
  FROM finding_exports
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY repository, source_tool, vulnerability_id, location, package_name, installed_version
      ORDER BY ts DESC NULLS LAST, dataset_file DESC NULLS LAST, severity DESC NULLS LAST,
               description DESC NULLS LAST, cwe_id DESC NULLS LAST, fixed_version DESC NULLS LAST) AS rn,
    min(ts) OVER w AS first_seen, max(ts) OVER w AS last_seen, count(*) OVER w AS sightings
  FROM r
  WINDOW w AS (PARTITION BY repository, source_tool, vulnerability_id, location, package_name, installed_version)
)
SELECT repository, source_tool, vulnerability_id, location, package_name, installed_version,
       severity, description, cwe_id, fixed_version, first_seen, last_seen, CAST(sightings AS BIGINT) AS sightings
FROM ranked WHERE rn = 1
