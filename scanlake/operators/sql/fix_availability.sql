SELECT repository, dependency, fixable, dependency - fixable AS unfixable, fixable_critical_high FROM (
  SELECT repository, CAST(count(*) AS BIGINT) AS dependency,
         CAST(count(*) FILTER (WHERE fixed_version IS NOT NULL AND fixed_version <> '') AS BIGINT) AS fixable,
         CAST(count(*) FILTER (WHERE fixed_version IS NOT NULL AND fixed_version <> ''
                               AND lower(severity) IN ('critical', 'high')) AS BIGINT) AS fixable_critical_high
  FROM finding_exports WHERE type = 'dependency' AND repository IS NOT NULL GROUP BY repository)
