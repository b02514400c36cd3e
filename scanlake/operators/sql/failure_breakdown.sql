WITH f AS (SELECT DISTINCT * FROM step_ledger WHERE status = 'failed'),
s AS (
  SELECT step_name, repo_name, run_id,
         substr(split_part(regexp_replace(error_message, '^\s+|\s+$', '', 'g'), chr(10), 1), 1, 120) AS sig
  FROM f
)
SELECT step_name, CASE WHEN sig IS NULL OR sig = '' THEN '(none)' ELSE sig END AS signature,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT repo_name) AS BIGINT) AS repositories,
       CAST(count(DISTINCT run_id) AS BIGINT) AS runs
FROM s GROUP BY 1, 2
