SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE severity = 'critical') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE severity = 'high') AS BIGINT) AS high,
       CAST(count(DISTINCT repository) AS BIGINT) AS repositories
FROM finding_exports
