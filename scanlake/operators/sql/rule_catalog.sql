WITH r AS (
  SELECT path, TRY_CAST(body AS JSON) AS doc FROM sarif_reports
  WHERE json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), run_idx AS (
  SELECT path, doc, unnest(range(CAST(json_array_length(doc, '$.runs') AS BIGINT))) AS ri
  FROM r WHERE json_type(doc, '$.runs') = 'ARRAY'
), runs AS (
  SELECT path, json_extract(doc, '$.runs[' || CAST(ri AS VARCHAR) || ']') AS run FROM run_idx
), rule_idx AS (
  SELECT path, run, unnest(range(CAST(json_array_length(run, '$.tool.driver.rules') AS BIGINT))) AS qi
  FROM runs WHERE json_type(run, '$.tool.driver.rules') = 'ARRAY'
), rules AS (
  SELECT path, json_extract(run, '$.tool.driver.rules[' || CAST(qi AS VARCHAR) || ']') AS rule FROM rule_idx
), flat AS (
  SELECT path, rule->>'$.id' AS rule_id, rule->>'$.defaultConfiguration.level' AS level,
         list_filter(TRY_CAST(rule->'$.properties.tags' AS VARCHAR[]),
                     lambda t: starts_with(t, 'external/cwe/') OR starts_with(t, 'CWE-'))[1] AS tag
  FROM rules WHERE rule->>'$.id' IS NOT NULL
)
SELECT rule_id, CAST(count(DISTINCT path) AS BIGINT) AS reports,
       list_sort(list(DISTINCT level) FILTER (WHERE level IS NOT NULL)) AS levels,
       coalesce(list_sort(list(DISTINCT CASE WHEN starts_with(tag, 'external/cwe/') THEN 'CWE-' || substr(tag, 14)
                                    ELSE tag END) FILTER (WHERE tag IS NOT NULL)), []) AS cwes
FROM flat GROUP BY rule_id
