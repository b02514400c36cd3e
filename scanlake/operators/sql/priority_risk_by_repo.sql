SELECT repository, critical, high, critical + high AS total,
       CAST(row_number() OVER (ORDER BY critical + high DESC, repository) AS BIGINT) AS position
FROM (SELECT repository,
             CAST(count(*) FILTER (WHERE lower(severity) = 'critical') AS BIGINT) AS critical,
             CAST(count(*) FILTER (WHERE lower(severity) = 'high') AS BIGINT) AS high
      FROM finding_exports WHERE repository IS NOT NULL GROUP BY repository)
WHERE critical + high > 0
