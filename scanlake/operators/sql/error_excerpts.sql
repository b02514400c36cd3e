SELECT run_id, repo_name, step_name,
       CASE WHEN step_name = 'clone'
              THEN substr(regexp_replace(error_message, '^\s+|\s+$', '', 'g'), 1, 500)
            WHEN step_name IN ('codeql_db', 'codeql_analyze')
              THEN substr(regexp_replace(error_message, '^\s+|\s+$', '', 'g'), 1, 2000)
            ELSE error_message END AS excerpt
FROM step_ledger WHERE status = 'failed' AND error_message IS NOT NULL
