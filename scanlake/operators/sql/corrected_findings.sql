SELECT * FROM (
WITH r AS (
  SELECT path, CAST(body AS JSON) AS doc FROM sarif_reports
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), run_idx AS (
  SELECT path, doc, unnest(range(CAST(json_array_length(doc, '$.runs') AS BIGINT))) AS ri
  FROM r WHERE json_type(doc, '$.runs') = 'ARRAY'
), runs AS (
  SELECT path, ri, json_extract(doc, '$.runs[' || CAST(ri AS VARCHAR) || ']') AS run FROM run_idx
), res_idx AS (
  SELECT path, ri, run, unnest(range(CAST(json_array_length(run, '$.results') AS BIGINT))) AS xi
  FROM runs WHERE json_type(run, '$.results') = 'ARRAY'
), res AS (
  SELECT path, ri, xi, json_extract(run, '$.results[' || CAST(xi AS VARCHAR) || ']') AS res FROM res_idx
), rule_idx AS (
  SELECT path, ri, run, unnest(range(CAST(json_array_length(run, '$.tool.driver.rules') AS BIGINT))) AS qi
  FROM runs WHERE json_type(run, '$.tool.driver.rules') = 'ARRAY'
), rules AS (
  SELECT path, ri, qi, json_extract(run, '$.tool.driver.rules[' || CAST(qi AS VARCHAR) || ']') AS rule
  FROM rule_idx
), last_rule AS (
  SELECT path, ri, rule->>'$.id' AS id, arg_max(rule, qi) AS rule
  FROM rules WHERE rule->>'$.id' IS NOT NULL GROUP BY path, ri, rule->>'$.id'
), tagged AS (
  SELECT path, ri, id, rule->>'$.defaultConfiguration.level' AS rule_level,
         list_filter(TRY_CAST(rule->'$.properties.tags' AS VARCHAR[]),
                     lambda t: starts_with(t, 'external/cwe/') OR starts_with(t, 'CWE-'))[1] AS tag
  FROM last_rule
)
SELECT res.path, CAST(res.ri * 4294967296 + res.xi AS BIGINT) AS finding_seq,
       coalesce(res->>'$.ruleId', 'unknown') AS vulnerability_id,
       'codeql' AS type, 'codeql' AS source_tool,
       regexp_replace(regexp_extract(res.path, '[^/]*$'), '(.)\.[^./]*$', '\1') AS repository,
       CASE WHEN json_type(res, '$.locations') IS DISTINCT FROM 'ARRAY'
                 OR json_array_length(res, '$.locations') = 0 THEN 'unknown'
            WHEN TRY_CAST(res->>'$.locations[0].physicalLocation.region.startLine' AS BIGINT) <> 0
              THEN coalesce(res->>'$.locations[0].physicalLocation.artifactLocation.uri', '') || ':'
                   || CAST(TRY_CAST(res->>'$.locations[0].physicalLocation.region.startLine' AS BIGINT) AS VARCHAR)
            ELSE coalesce(res->>'$.locations[0].physicalLocation.artifactLocation.uri', '') END AS location,
       CASE lower(coalesce(res->>'$.level', tagged.rule_level, 'warning'))
            WHEN 'error' THEN 'high' WHEN 'warning' THEN 'medium'
            WHEN 'note' THEN 'low' WHEN 'recommendation' THEN 'low' ELSE 'unknown' END AS severity,
       coalesce(res->>'$.message.text', '') AS description,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace((CASE WHEN starts_with(tagged.tag, 'external/cwe/') THEN 'CWE-' || substr(tagged.tag, 14)
            ELSE tagged.tag END), '^CWE-', ''), '^(?i)cwe-', ''), '[0-9]+') THEN 'CWE-' || CAST(CAST(regexp_replace(regexp_replace((CASE WHEN starts_with(tagged.tag, 'external/cwe/') THEN 'CWE-' || substr(tagged.tag, 14)
            ELSE tagged.tag END), '^CWE-', ''), '^(?i)cwe-', '') AS HUGEINT) AS VARCHAR) ELSE (CASE WHEN starts_with(tagged.tag, 'external/cwe/') THEN 'CWE-' || substr(tagged.tag, 14)
            ELSE tagged.tag END) END AS cwe_id,
       CAST(NULL AS VARCHAR) AS package_name, CAST(NULL AS VARCHAR) AS installed_version,
       CAST(NULL AS VARCHAR) AS fixed_version,
       TIMESTAMPTZ '2026-08-01 00:00:00+00' AS detected_at
FROM res
LEFT JOIN tagged ON tagged.path = res.path AND tagged.ri = res.ri AND tagged.id = res->>'$.ruleId'
)
UNION ALL
SELECT * FROM (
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
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(coalesce(m->>'$.vulnerability.cweIds[0]', m->>'$.vulnerability.cwes[0].cwe'), '^CWE-', ''), '^(?i)cwe-', ''), '[0-9]+') THEN 'CWE-' || CAST(CAST(regexp_replace(regexp_replace(coalesce(m->>'$.vulnerability.cweIds[0]', m->>'$.vulnerability.cwes[0].cwe'), '^CWE-', ''), '^(?i)cwe-', '') AS HUGEINT) AS VARCHAR) ELSE coalesce(m->>'$.vulnerability.cweIds[0]', m->>'$.vulnerability.cwes[0].cwe') END AS cwe_id,
       coalesce(m->>'$.artifact.name', '') AS package_name,
       coalesce(m->>'$.artifact.version', '') AS installed_version,
       m->>'$.vulnerability.fix.versions[0]' AS fixed_version,
       TIMESTAMPTZ '2026-08-01 00:00:00+00' AS detected_at
FROM m
)
