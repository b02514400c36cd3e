WITH m AS (
  SELECT DISTINCT regexp_extract(regexp_replace(path, '/$', ''), '[^/]*$') AS repository
  FROM repo_manifest WHERE path IS NOT NULL
), l AS (
  SELECT repo_name AS repository,
         max(recorded_at) FILTER (WHERE step_name = 'codeql_analyze') AS last_code,
         max(recorded_at) FILTER (WHERE step_name = 'grype') AS last_dependency
  FROM step_ledger WHERE status = 'success' GROUP BY 1
)
SELECT m.repository, l.last_code, l.last_dependency
FROM m LEFT JOIN l USING (repository)
WHERE l.last_code IS NULL OR l.last_dependency IS NULL
   OR l.last_code < TIMESTAMPTZ '2026-08-01 00:00:00+00' - INTERVAL 30 DAY
   OR l.last_dependency < TIMESTAMPTZ '2026-08-01 00:00:00+00' - INTERVAL 30 DAY
