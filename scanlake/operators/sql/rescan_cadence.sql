WITH r AS (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\.[^./]*$', '\1') AS repository,
         split_part(path, '/', -2) AS kind, landed_at
  FROM (SELECT path, landed_at FROM sarif_reports UNION ALL SELECT path, landed_at FROM grype_reports
        UNION ALL SELECT path, landed_at FROM syft_outputs)
)
SELECT repository, kind, CAST(count(*) AS BIGINT) AS reports, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 86400000000.0 / (count(*) - 1) END
         AS mean_days_between
FROM r GROUP BY repository, kind
