WITH d AS (
  SELECT CAST(timezone('UTC', TRY_CAST(detected_at AS TIMESTAMPTZ)) AS DATE) AS day,
         coalesce(lower(trim(severity, ' ')), 'unknown') AS severity, count(*) AS n
  FROM finding_exports WHERE TRY_CAST(detected_at AS TIMESTAMPTZ) IS NOT NULL GROUP BY 1, 2
)
SELECT day, severity, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (PARTITION BY severity ORDER BY day) AS BIGINT) AS cumulative
FROM d
