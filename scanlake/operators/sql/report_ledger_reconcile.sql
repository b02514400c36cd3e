WITH o AS (
  SELECT DISTINCT run_id, repo_name, step_name, output_path FROM step_ledger
  WHERE status = 'success' AND step_name IN ('codeql_analyze', 'syft', 'grype') AND output_path IS NOT NULL
), r AS (
  SELECT path, 'codeql_analyze' AS step_name FROM sarif_reports
  UNION ALL SELECT path, 'syft' FROM syft_outputs
  UNION ALL SELECT path, 'grype' FROM grype_reports
)
SELECT 'missing_report' AS issue, o.step_name, o.run_id, o.repo_name, o.output_path AS path FROM o
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.step_name = o.step_name
                  AND (o.output_path = r.path OR suffix(o.output_path, '/' || r.path)))
UNION ALL
SELECT 'orphan_report', r.step_name, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), r.path FROM r
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.step_name = r.step_name
                  AND (o.output_path = r.path OR suffix(o.output_path, '/' || r.path)))
