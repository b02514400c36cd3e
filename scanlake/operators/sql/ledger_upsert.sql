SELECT run_id, repo_name, step_name, status, output_path, error_message, recorded_at,
       CAST(received AS BIGINT) AS received
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, repo_name, step_name ORDER BY recorded_at DESC,
           CASE status WHEN 'failed' THEN 2 WHEN 'success' THEN 1 ELSE 0 END DESC,
           output_path DESC NULLS LAST, error_message DESC NULLS LAST, status DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY run_id, repo_name, step_name) AS received
  FROM step_ledger)
WHERE rn = 1
