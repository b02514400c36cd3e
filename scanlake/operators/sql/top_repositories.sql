SELECT repository, n, worst_rank, CAST(p AS BIGINT) AS position FROM (
  SELECT repository, n, worst_rank, row_number() OVER (ORDER BY n DESC, worst_rank, repository) AS p
  FROM (SELECT repository, CAST(count(*) AS BIGINT) AS n,
               CAST(min(CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2
                                      WHEN 'low' THEN 3 ELSE 4 END) AS BIGINT) AS worst_rank
        FROM finding_exports WHERE repository IS NOT NULL GROUP BY repository))
WHERE p <= 10
