SELECT run_id, repo_name FROM step_ledger GROUP BY run_id, repo_name
HAVING bool_or(status = 'success') AND NOT bool_or(coalesce(status = 'failed', false))
