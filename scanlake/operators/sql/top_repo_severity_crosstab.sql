WITH g AS (SELECT * FROM finding_exports WHERE lower(source_tool) = 'grype'),
top AS (
  SELECT repository FROM (SELECT repository, count(*) AS n FROM g WHERE repository IS NOT NULL
                          GROUP BY repository)
  ORDER BY n DESC, repository LIMIT 3
),
k AS (SELECT repository, coalesce(severity, 'Desconocida') AS severity FROM g
      WHERE repository IN (SELECT repository FROM top)),
c AS (SELECT repository, severity, count(*) AS n FROM k GROUP BY repository, severity),
cells AS (
  SELECT r.repository, s.severity, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT repository FROM k) r CROSS JOIN (SELECT DISTINCT severity FROM k) s
  LEFT JOIN c ON c.repository = r.repository AND c.severity = s.severity
  UNION ALL SELECT repository, 'Total General', count(*) FROM k GROUP BY repository
  UNION ALL SELECT 'Total General', severity, count(*) FROM k GROUP BY severity
  UNION ALL SELECT 'Total General', 'Total General', count(*) FROM k HAVING count(*) > 0
),
ranks AS (
  SELECT repository, row_number() OVER (ORDER BY n DESC, repository) AS position
  FROM cells WHERE severity = 'Total General'
)
SELECT cells.repository, cells.severity, CAST(cells.n AS BIGINT) AS n, CAST(ranks.position AS BIGINT) AS position
FROM cells JOIN ranks USING (repository)
