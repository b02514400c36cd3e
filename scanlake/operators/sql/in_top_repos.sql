WITH g AS (SELECT * FROM finding_exports WHERE lower(source_tool) = 'grype'),
top AS (
  SELECT repository FROM (SELECT repository, count(*) AS n FROM g WHERE repository IS NOT NULL
                          GROUP BY repository)
  ORDER BY n DESC, repository LIMIT 3
)
SELECT g.* FROM g WHERE g.repository IN (SELECT repository FROM top)
