WITH p AS (
WITH salvaged AS (SELECT * FROM (
WITH c AS (
  SELECT path, trim(replace(regexp_replace(body, '\x1b\[[0-9;]*[A-Za-z]', '', 'g'), chr(65279), ''),
                    ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
                    || chr(31) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194)
                    || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201)
                    || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS t
  FROM syft_outputs
), k AS (
  SELECT path, t,
         CASE WHEN strpos(t, '{') > 0 AND strpos(t, '}') > 0
                   AND length(t) - strpos(reverse(t), '}') + 1 >= strpos(t, '{')
              THEN substr(t, strpos(t, '{'), length(t) - strpos(reverse(t), '}') + 2 - strpos(t, '{')) END AS obj,
         CASE WHEN strpos(t, '[') > 0 AND strpos(t, ']') > 0
                   AND length(t) - strpos(reverse(t), ']') + 1 >= strpos(t, '[')
              THEN substr(t, strpos(t, '['), length(t) - strpos(reverse(t), ']') + 2 - strpos(t, '[')) END AS arr
  FROM c
)
SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\.[^./]*$', '\1') AS repository,
       CASE WHEN t IS NULL OR t = '' THEN 'empty'
            WHEN json_valid(t) OR coalesce(json_valid(obj), false) OR coalesce(json_valid(arr), false) THEN 'ok'
            ELSE 'unrecoverable' END AS status,
       CASE WHEN t IS NULL OR t = '' THEN NULL
            WHEN json_valid(t) THEN t
            WHEN coalesce(json_valid(obj), false) THEN obj
            WHEN coalesce(json_valid(arr), false) THEN arr END AS json
FROM k
)),
docs AS (
  SELECT path, repository, TRY_CAST(json AS JSON) AS doc FROM salvaged
  WHERE status = 'ok' AND json_type(TRY_CAST(json AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(json AS JSON), '$.artifacts') = 'ARRAY'
), idx AS (
  SELECT path, repository, doc, unnest(range(CAST(json_array_length(doc, '$.artifacts') AS BIGINT))) AS i FROM docs
), a AS (
  SELECT path, repository, i, json_extract(doc, '$.artifacts[' || CAST(i AS VARCHAR) || ']') AS a FROM idx
)
SELECT path, CAST(i AS BIGINT) AS artifact_seq, repository, a->>'$.type' AS ecosystem, a->>'$.name' AS package_name,
       a->>'$.version' AS installed_version,
       coalesce(nullif(a->>'$.locations[0].path', ''), 'unknown') AS location, a->>'$.purl' AS purl
FROM a
), a AS (
  SELECT DISTINCT vulnerability_id, ecosystem, package_name, version_constraint, lower(severity) AS severity,
         fixed_version
  FROM advisories
), ac AS (
  SELECT *, list_transform(
           string_split(regexp_replace(version_constraint, '\s*\([^()]*\)\s*$', ''), ','),
           lambda part: {'op': regexp_extract(part, '^\s*(<=|>=|<|>|=)\s*(\S+)\s*$', 1),
                          'ver': CASE WHEN regexp_matches(part, '^\s*(<=|>=|<|>|=)\s*(\S+)\s*$')
                                      THEN CASE WHEN regexp_full_match(regexp_replace(regexp_extract(part, '^\s*(<=|>=|<|>|=)\s*(\S+)\s*$', 2), '^v', ''), '[0-9]+(\.[0-9]+)*') AND list_bool_and(list_transform(string_split(regexp_replace(regexp_extract(part, '^\s*(<=|>=|<|>|=)\s*(\S+)\s*$', 2), '^v', ''), '.'), lambda s: TRY_CAST(s AS BIGINT) IS NOT NULL)) THEN list_transform(string_split(regexp_replace(regexp_extract(part, '^\s*(<=|>=|<|>|=)\s*(\S+)\s*$', 2), '^v', ''), '.'), lambda s: TRY_CAST(s AS BIGINT)) END END}) AS comps
  FROM a
), pairs AS (
  SELECT p.path, p.artifact_seq, p.repository, p.ecosystem, p.package_name, p.installed_version,
         ac.vulnerability_id, ac.version_constraint, ac.severity, ac.fixed_version, ac.comps,
         CASE WHEN regexp_full_match(regexp_replace(p.installed_version, '^v', ''), '[0-9]+(\.[0-9]+)*') AND list_bool_and(list_transform(string_split(regexp_replace(p.installed_version, '^v', ''), '.'), lambda s: TRY_CAST(s AS BIGINT) IS NOT NULL)) THEN list_transform(string_split(regexp_replace(p.installed_version, '^v', ''), '.'), lambda s: TRY_CAST(s AS BIGINT)) END AS iv
  FROM p JOIN ac ON ac.ecosystem = p.ecosystem AND ac.package_name = p.package_name
), judged AS (
  SELECT *, CASE
      WHEN iv IS NULL OR NOT list_bool_and(list_transform(comps, lambda c: c.ver IS NOT NULL)) THEN 'unevaluated'
      WHEN list_bool_and(list_transform(comps, lambda c:
             CASE c.op
               WHEN '<' THEN list_resize(iv, greatest(len(iv), len(c.ver)), 0) < list_resize(c.ver, greatest(len(iv), len(c.ver)), 0)
               WHEN '<=' THEN list_resize(iv, greatest(len(iv), len(c.ver)), 0) <= list_resize(c.ver, greatest(len(iv), len(c.ver)), 0)
               WHEN '>' THEN list_resize(iv, greatest(len(iv), len(c.ver)), 0) > list_resize(c.ver, greatest(len(iv), len(c.ver)), 0)
               WHEN '>=' THEN list_resize(iv, greatest(len(iv), len(c.ver)), 0) >= list_resize(c.ver, greatest(len(iv), len(c.ver)), 0)
               WHEN '=' THEN list_resize(iv, greatest(len(iv), len(c.ver)), 0) = list_resize(c.ver, greatest(len(iv), len(c.ver)), 0)
               ELSE false END)) THEN 'affected' END AS status
  FROM pairs
)
SELECT path, artifact_seq, repository, ecosystem, package_name, installed_version, vulnerability_id,
       version_constraint, severity, fixed_version, status
FROM judged WHERE status IS NOT NULL
