SELECT repository, n, CAST(row_number() OVER (ORDER BY n DESC, repository) AS BIGINT) AS position
FROM (SELECT repository, CAST(count(*) AS BIGINT) AS n FROM finding_exports
      WHERE lower(source_tool) = 'grype' AND repository IS NOT NULL GROUP BY repository)
