WITH st AS (
  SELECT run_id, repo_name, step_name,
         CASE WHEN bool_or(status = 'failed') THEN 'failed' ELSE max(status) END AS status,
         bool_or(status IN ('success', 'skipped')) AND NOT bool_or(status = 'failed') AS ok
  FROM step_ledger GROUP BY run_id, repo_name, step_name
), pairs AS (SELECT DISTINCT run_id, repo_name FROM step_ledger),
g AS (
  SELECT p.run_id, p.repo_name, r.skip_codeql, r.skip_syft, r.skip_grype,
         NOT coalesce(r.dry_run, false) AND (r.only_repo IS NULL OR r.only_repo = p.repo_name) AS active,
         coalesce((SELECT ok FROM st WHERE st.run_id = p.run_id AND st.repo_name = p.repo_name
                   AND st.step_name = 'clone'), false) AS ok_clone,
         coalesce((SELECT ok FROM st WHERE st.run_id = p.run_id AND st.repo_name = p.repo_name
                   AND st.step_name = 'codeql_db'), false) AS ok_db,
         coalesce((SELECT ok FROM st WHERE st.run_id = p.run_id AND st.repo_name = p.repo_name
                   AND st.step_name = 'syft'), false) AS ok_syft
  FROM pairs p JOIN scan_runs r USING (run_id)
), e AS (
  SELECT run_id, repo_name, active AS clone,
         active AND NOT coalesce(skip_codeql, false) AND ok_clone AS codeql_db,
         active AND NOT coalesce(skip_codeql, false) AND ok_clone AND ok_db AS codeql_analyze,
         active AND NOT coalesce(skip_syft, false) AND ok_clone AS syft,
         active AND NOT coalesce(skip_grype, false) AND ok_syft AS grype
  FROM g
), u AS (
  UNPIVOT e ON clone, codeql_db, codeql_analyze, syft, grype INTO NAME step_name VALUE eligible
)
SELECT u.run_id, u.repo_name, u.step_name, u.eligible,
       EXISTS (SELECT 1 FROM step_ledger l WHERE l.run_id = u.run_id AND l.repo_name = u.repo_name
               AND l.step_name = u.step_name) AS recorded
FROM u
