WITH l AS (SELECT l.*, r.finished_at FROM step_ledger l JOIN scan_runs r USING (run_id)),
a AS (
  SELECT run_id, count(*) AS rows, count(DISTINCT repo_name) AS repos, max(recorded_at) AS last_recorded_at,
         count(*) FILTER (WHERE finished_at IS NOT NULL AND recorded_at > finished_at) AS late_rows,
         count(DISTINCT repo_name) FILTER (WHERE step_name = 'grype' AND status = 'success') AS grype_done
  FROM l GROUP BY run_id
), d AS (SELECT run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM step_ledger) GROUP BY run_id)
SELECT r.run_id, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows, CAST(coalesce(d.distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(a.repos, 0) AS BIGINT) AS repos, a.last_recorded_at, r.finished_at IS NULL AS stopped,
       CAST(coalesce(a.late_rows, 0) AS BIGINT) AS late_rows, CAST(coalesce(a.grype_done, 0) AS BIGINT) AS grype_done
FROM scan_runs r LEFT JOIN a USING (run_id) LEFT JOIN d USING (run_id)
