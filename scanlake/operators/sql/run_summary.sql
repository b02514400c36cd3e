WITH f AS (
  SELECT run_id, repo_name, bool_or(status = 'success') AS s, bool_or(status = 'failed') AS fl
  FROM step_ledger GROUP BY run_id, repo_name
), p AS (
  SELECT run_id, count(*) FILTER (WHERE s AND NOT fl) AS processed, count(*) FILTER (WHERE fl) AS failed,
         count(*) FILTER (WHERE NOT s AND NOT fl) AS neither
  FROM f GROUP BY run_id
)
SELECT r.run_id, CAST(coalesce(processed, 0) AS BIGINT) AS repos_processed,
       CAST(coalesce(failed, 0) AS BIGINT) AS repos_failed, CAST(coalesce(neither, 0) AS BIGINT) AS repos_neither,
       r.started_at, r.finished_at
FROM scan_runs r LEFT JOIN p USING (run_id)
