SELECT g.path, regexp_replace(regexp_extract(g.path, '[^/]*$'), '(.)\.[^./]*$', '\1') AS repository, g.landed_at
FROM grype_reports g
WHERE regexp_replace(regexp_extract(g.path, '[^/]*$'), '(.)\.[^./]*$', '\1') IN (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\.[^./]*$', '\1') FROM syft_outputs)
