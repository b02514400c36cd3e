WITH m AS (
  SELECT DISTINCT regexp_extract(regexp_replace(path, '/$', ''), '[^/]*$') AS repository
  FROM repo_manifest WHERE path IS NOT NULL
), steps AS (SELECT * FROM (VALUES ('clone'), ('codeql_db'), ('codeql_analyze'), ('syft'), ('grype')) s(step_name))
SELECT m.repository, steps.step_name FROM m CROSS JOIN steps
WHERE NOT CASE steps.step_name
  WHEN 'clone' THEN EXISTS (SELECT 1 FROM checkout_files c WHERE c.root = 'data/repos/' || m.repository
                            AND c.rel_path = '.git')
  WHEN 'codeql_db' THEN EXISTS (SELECT 1 FROM checkout_files c WHERE c.root = 'data/codeql-dbs/' || m.repository
                                AND c.rel_path = 'codeql-database.yml')
  WHEN 'codeql_analyze' THEN EXISTS (SELECT 1 FROM sarif_reports r WHERE suffix(r.path, '/codeql/' || m.repository || '.sarif'))
  WHEN 'syft' THEN EXISTS (SELECT 1 FROM syft_outputs r WHERE suffix(r.path, '/sboms/' || m.repository || '.json'))
  ELSE EXISTS (SELECT 1 FROM grype_reports r WHERE suffix(r.path, '/vulnerabilities/' || m.repository || '.json'))
END
