SELECT regexp_extract(regexp_replace(path, '/$', ''), '[^/]*$') AS repository, url, path
FROM repo_manifest WHERE path IS NOT NULL
