SELECT type,
       CASE type WHEN 'dependency' THEN 'Dependencia' WHEN 'code' THEN 'Código' ELSE type END AS label,
       n, CAST(row_number() OVER (ORDER BY n DESC, type) AS BIGINT) AS position
FROM (SELECT type, CAST(count(*) AS BIGINT) AS n FROM finding_exports
      WHERE type IS NOT NULL GROUP BY type)
