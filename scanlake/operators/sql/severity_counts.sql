SELECT severity,
       CASE severity WHEN 'critical' THEN 'Crítica' WHEN 'high' THEN 'Alta'
                     WHEN 'medium' THEN 'Media' WHEN 'low' THEN 'Baja' END AS label,
       n,
       CAST(row_number() OVER (ORDER BY n DESC, severity ASC) AS BIGINT) AS position
FROM (SELECT severity, CAST(count(*) AS BIGINT) AS n FROM finding_exports
      WHERE severity IS NOT NULL GROUP BY severity)
