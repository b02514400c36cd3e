SELECT *, CAST(row_number() OVER (ORDER BY severity_rank, repository ASC NULLS FIRST,
         vulnerability_id ASC NULLS FIRST, dataset_file ASC NULLS FIRST, type ASC NULLS FIRST,
         source_tool ASC NULLS FIRST, location ASC NULLS FIRST, severity ASC NULLS FIRST,
         description ASC NULLS FIRST, cwe_id ASC NULLS FIRST, package_name ASC NULLS FIRST,
         installed_version ASC NULLS FIRST, fixed_version ASC NULLS FIRST,
         detected_at ASC NULLS FIRST) AS BIGINT) AS position
FROM (SELECT *, CAST(CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2
                                   WHEN 'low' THEN 3 ELSE 4 END AS BIGINT) AS severity_rank
      FROM finding_exports)
