SELECT * REPLACE (TRY_CAST(detected_at AS TIMESTAMPTZ) AS detected_at) FROM finding_exports
