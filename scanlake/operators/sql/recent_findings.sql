SELECT repository, package_name, severity, description, detected_at, CAST(p AS BIGINT) AS position FROM (
  SELECT repository, package_name, severity, description, detected_at,
         row_number() OVER (ORDER BY detected_at DESC NULLS LAST, source_tool DESC NULLS LAST,
                            repository DESC NULLS LAST, vulnerability_id DESC NULLS LAST,
                            location DESC NULLS LAST, package_name DESC NULLS LAST,
                            severity DESC NULLS LAST, description DESC NULLS LAST) AS p
  FROM (SELECT * REPLACE (TRY_CAST(detected_at AS TIMESTAMPTZ) AS detected_at) FROM finding_exports))
WHERE p <= 10
