WITH r AS (
  SELECT path, CAST(body AS JSON) AS doc FROM grype_reports
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), idx AS (
  SELECT path, doc, unnest(range(CAST(json_array_length(doc, '$.matches') AS BIGINT))) AS i
  FROM r WHERE json_type(doc, '$.matches') = 'ARRAY'
), m AS (
  SELECT path, i, json_extract(doc, '$.matches[' || CAST(i AS VARCHAR) || ']') AS m FROM idx
)
SELECT path, CAST(i AS BIGINT) AS finding_seq,
       coalesce(m->>'$.vulnerability.id', 'unknown') AS vulnerability_id,
       'dependency' AS type, 'grype' AS source_tool,
       regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\.[^./]*$', '\1') AS repository,
       coalesce(nullif(m->>'$.artifact.locations[0].path', ''), 'unknown') AS location,
       coalesce(lower(m->>'$.vulnerability.severity'), 'unknown') AS severity,
       coalesce(m->>'$.vulnerability.description', '') AS description,
       m->>'$.vulnerability.cweIds[0]' AS cwe_id,
       coalesce(m->>'$.artifact.name', '') AS package_name,
       coalesce(m->>'$.artifact.version', '') AS installed_version,
       m->>'$.vulnerability.fix.versions[0]' AS fixed_version,
       TIMESTAMPTZ '2026-08-01 00:00:00+00' AS detected_at
FROM m
