SELECT source_tool, n, CAST(row_number() OVER (ORDER BY source_tool) AS BIGINT) AS position
FROM (SELECT source_tool, CAST(count(*) AS BIGINT) AS n FROM finding_exports
      WHERE source_tool IS NOT NULL GROUP BY source_tool)
