WITH r AS (
  SELECT repository, dataset_file, TRY_CAST(detected_at AS TIMESTAMPTZ) AS ts, lower(source_tool) AS source_tool,
         vulnerability_id, location, package_name, installed_version
  FROM finding_exports WHERE repository IS NOT NULL
), files AS (
  SELECT repository, dataset_file, max(ts) AS t FROM r GROUP BY repository, dataset_file
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repository ORDER BY t DESC NULLS LAST, dataset_file DESC) AS rn
  FROM files
), two AS (
  SELECT * FROM ranked WHERE rn <= 2 AND repository IN (SELECT repository FROM ranked WHERE rn = 2)
), names AS (
  SELECT repository, max(dataset_file) FILTER (WHERE rn = 1) AS latest_file,
         max(dataset_file) FILTER (WHERE rn = 2) AS previous_file
  FROM two GROUP BY repository
), sides AS (
  SELECT r.repository, source_tool, vulnerability_id, location, package_name, installed_version,
         bool_or(two.rn = 1) AS in_last, bool_or(two.rn = 2) AS in_prev
  FROM r JOIN two ON two.repository = r.repository AND two.dataset_file = r.dataset_file
  GROUP BY ALL
)
SELECT s.repository, source_tool, vulnerability_id, location, package_name, installed_version,
       CASE WHEN in_last THEN 'new' ELSE 'resolved' END AS change, latest_file, previous_file
FROM sides s JOIN names n ON n.repository = s.repository
WHERE in_last <> in_prev
