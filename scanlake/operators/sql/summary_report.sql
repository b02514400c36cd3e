WITH f AS (SELECT * FROM finding_exports),
sev AS (
  SELECT s.name, s.o, (SELECT count(*) FROM f WHERE f.severity = s.name) AS n
  FROM (VALUES ('critical', 1), ('high', 2), ('medium', 3), ('low', 4), ('unknown', 5)) s(name, o)
),
repos AS (
  SELECT repository, count(*) AS n,
         min(CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2
                           WHEN 'low' THEN 3 ELSE 4 END) AS w
  FROM f WHERE repository IS NOT NULL GROUP BY repository
)
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS name, CAST(count(*) AS BIGINT) AS n,
       CAST(1 AS BIGINT) AS position FROM f
UNION ALL
SELECT 'severity', name, CAST(n AS BIGINT), CAST(row_number() OVER (ORDER BY o) AS BIGINT)
FROM sev WHERE n > 0
UNION ALL
SELECT 'tool', source_tool, CAST(count(*) AS BIGINT),
       CAST(row_number() OVER (ORDER BY source_tool) AS BIGINT)
FROM f WHERE source_tool IS NOT NULL GROUP BY source_tool
UNION ALL
SELECT 'repository', repository, CAST(n AS BIGINT), CAST(p AS BIGINT) FROM (
  SELECT repository, n, row_number() OVER (ORDER BY n DESC, w, repository) AS p FROM repos)
WHERE p <= 10
