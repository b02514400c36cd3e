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
