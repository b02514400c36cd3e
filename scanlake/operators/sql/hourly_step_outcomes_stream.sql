SELECT timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at))) AS window_start, step_name, status,
       CAST(count(*) AS BIGINT) AS n
FROM step_ledger GROUP BY 1, 2, 3
