SELECT vulnerability_id, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(DISTINCT repository) AS BIGINT) AS repositories,
       CAST(count(DISTINCT (repository, regexp_replace(location, ':[0-9]+$', ''))) AS BIGINT) AS files
FROM finding_exports WHERE lower(source_tool) = 'codeql' GROUP BY vulnerability_id
