SELECT path, split_part(path, '/', -2) AS kind,
       regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\.[^./]*$', '\1') AS repository,
       body, CAST(length(body) AS BIGINT) AS n_chars, landed_at
FROM (SELECT * FROM sarif_reports UNION ALL SELECT * FROM grype_reports UNION ALL SELECT * FROM syft_outputs)
