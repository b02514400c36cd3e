WITH m AS (
  SELECT regexp_extract(regexp_replace(path, '/$', ''), '[^/]*$') AS repository, count(*) AS entries
  FROM repo_manifest WHERE path IS NOT NULL GROUP BY 1
), s AS (SELECT repo_name AS repository, count(DISTINCT run_id) AS runs FROM step_ledger GROUP BY 1)
SELECT coalesce(m.repository, s.repository) AS repository, m.repository IS NOT NULL AS listed,
       CAST(coalesce(m.entries, 0) AS BIGINT) AS entries, CAST(coalesce(s.runs, 0) AS BIGINT) AS runs
FROM m FULL OUTER JOIN s ON m.repository = s.repository
