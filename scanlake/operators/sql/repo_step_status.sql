WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, repo_name, step_name ORDER BY recorded_at DESC,
             CASE status WHEN 'failed' THEN 2 WHEN 'success' THEN 1 ELSE 0 END DESC,
             output_path DESC NULLS LAST, error_message DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM step_ledger) WHERE rn = 1
), j AS (SELECT cur.*, r.started_at FROM cur JOIN scan_runs r USING (run_id))
SELECT repo_name, step_name, run_id, status, recorded_at, CAST(runs AS BIGINT) AS runs FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_name, step_name ORDER BY started_at DESC, run_id DESC) AS k,
         count(DISTINCT run_id) OVER (PARTITION BY repo_name, step_name) AS runs
  FROM j) WHERE k = 1
