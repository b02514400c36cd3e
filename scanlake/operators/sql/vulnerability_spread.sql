SELECT vulnerability_id, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(DISTINCT repository) AS BIGINT) AS repositories,
       min(TRY_CAST(detected_at AS TIMESTAMPTZ)) AS first_seen,
       max(TRY_CAST(detected_at AS TIMESTAMPTZ)) AS last_seen,
       CAST(count(DISTINCT lower(source_tool)) AS BIGINT) AS tools
FROM finding_exports GROUP BY vulnerability_id
