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
), stats AS (
  SELECT ecosystem, package_name, CAST(count(DISTINCT repository) AS BIGINT) AS repositories,
         CAST(count(DISTINCT installed_version) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS occurrences
  FROM p WHERE ecosystem IS NOT NULL AND package_name IS NOT NULL GROUP BY ecosystem, package_name
), adv AS (
  SELECT ecosystem, package_name, count(DISTINCT vulnerability_id) AS advisories
  FROM advisories GROUP BY ecosystem, package_name
)
SELECT s.ecosystem, s.package_name, s.repositories, s.versions, s.occurrences,
       CAST(coalesce(a.advisories, 0) AS BIGINT) AS advisories
FROM stats s LEFT JOIN adv a ON a.ecosystem = s.ecosystem AND a.package_name = s.package_name
