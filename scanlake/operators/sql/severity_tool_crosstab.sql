WITH r AS (
  SELECT coalesce(severity, 'Desconocida') AS severity, source_tool
  FROM finding_exports WHERE source_tool IS NOT NULL
), c AS (
  SELECT severity, source_tool, count(*) AS n FROM r GROUP BY severity, source_tool
), s AS (SELECT DISTINCT severity FROM r), t AS (SELECT DISTINCT source_tool FROM r)
SELECT s.severity, t.source_tool, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM s CROSS JOIN t LEFT JOIN c ON c.severity = s.severity AND c.source_tool = t.source_tool
UNION ALL
SELECT severity, 'Total General', CAST(count(*) AS BIGINT) FROM r GROUP BY severity
UNION ALL
SELECT 'Total General', source_tool, CAST(count(*) AS BIGINT) FROM r GROUP BY source_tool
UNION ALL
SELECT 'Total General', 'Total General', CAST(count(*) AS BIGINT) FROM r HAVING count(*) > 0
