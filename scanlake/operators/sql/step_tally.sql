SELECT run_id, step_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS succeeded,
       CAST(count(*) - count(*) FILTER (WHERE status = 'success') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS hard_failed
FROM (SELECT DISTINCT * FROM step_ledger) GROUP BY run_id, step_name
