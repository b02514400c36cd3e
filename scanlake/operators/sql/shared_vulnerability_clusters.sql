-- Reference statement for tests: closes reachability over pairs of linked
-- repositories, which suits test-sized tables; the Spark job propagates
-- minimum labels and never lists pairs.
WITH RECURSIVE dep AS (
  SELECT DISTINCT repository, vulnerability_id, package_name FROM finding_exports
  WHERE type = 'dependency' AND repository IS NOT NULL
), nodes AS (
  SELECT DISTINCT repository FROM dep
), keyed AS (
  SELECT * FROM dep WHERE vulnerability_id IS NOT NULL AND package_name IS NOT NULL
), links AS (
  SELECT DISTINCT a.repository AS src, b.repository AS dst
  FROM keyed a JOIN keyed b ON a.vulnerability_id = b.vulnerability_id AND a.package_name = b.package_name
), reach(src, dst) AS (
  SELECT repository, repository FROM nodes
  UNION
  SELECT reach.src, links.dst FROM reach JOIN links ON reach.dst = links.src
), c AS (
  SELECT src AS repository, min(dst) AS cluster FROM reach GROUP BY src
)
SELECT repository, cluster, CAST(count(*) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_size FROM c
