WITH r AS (
  SELECT cwe_id, repository,
         regexp_replace(regexp_replace(cwe_id, '^CWE-', ''), '^(?i)cwe-', '') AS rest
  FROM finding_exports WHERE cwe_id IS NOT NULL
)
SELECT CASE WHEN regexp_full_match(rest, '[0-9]+')
            THEN 'CWE-' || regexp_replace(rest, '^0+([0-9])', '\1') ELSE cwe_id END AS cwe,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT repository) AS BIGINT) AS repositories
FROM r GROUP BY 1
