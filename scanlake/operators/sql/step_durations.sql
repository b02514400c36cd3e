WITH r AS (SELECT DISTINCT run_id, repo_name, step_name, status, recorded_at FROM step_ledger),
t AS (
  SELECT run_id, repo_name, step_name,
         epoch(recorded_at) - lag(epoch(recorded_at)) OVER (
           PARTITION BY run_id, repo_name ORDER BY recorded_at, step_name, status) AS seconds
  FROM r
)
SELECT run_id, step_name, CAST(count(DISTINCT repo_name) AS BIGINT) AS repositories,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM t WHERE seconds IS NOT NULL GROUP BY run_id, step_name
