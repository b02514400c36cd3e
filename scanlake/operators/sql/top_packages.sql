SELECT package_name, n, CAST(p AS BIGINT) AS position FROM (
  SELECT package_name, n, row_number() OVER (ORDER BY n DESC, package_name) AS p
  FROM (SELECT package_name, CAST(count(*) AS BIGINT) AS n FROM finding_exports
        WHERE package_name IS NOT NULL GROUP BY package_name))
WHERE p <= 10
