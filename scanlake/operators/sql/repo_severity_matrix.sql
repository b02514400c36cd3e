SELECT repository,
       CAST(count(*) FILTER (WHERE severity = 'critical') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE severity = 'high') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE severity = 'medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE severity = 'low') AS BIGINT) AS low,
       CAST(count(*) FILTER (WHERE severity = 'negligible') AS BIGINT) AS negligible,
       CAST(count(*) FILTER (WHERE severity = 'unknown') AS BIGINT) AS unknown,
       CAST(count(*) FILTER (WHERE severity NOT IN ('critical','high','medium','low','negligible','unknown'))
            AS BIGINT) AS other
FROM finding_exports
WHERE repository IS NOT NULL AND severity IS NOT NULL
GROUP BY repository
