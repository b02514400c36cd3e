"""Clusters of repositories linked through shared vulnerable dependencies.

Repositories and (vulnerability id, package) keys form a bipartite graph.
Each node points at a smaller node of its component. A round lets every node see
the smallest label reachable over its keys, hands that label to the node it points
at as well, and follows pointers two steps at once, so the number of rounds grows
with the logarithm of the longest chain. Every step is a join plus a grouped
minimum: no pairs of repositories are ever listed, and a key shared by a very large
number of repositories is an ordinary (partially aggregated) group. Labels are
written each round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.session import written


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` links a ``node`` to a ``key``.
    Nodes sharing a key are connected; a node without edges is alone.
    """
    edges = written(edges.select("node", "key").distinct())
    labels = written(nodes.select("node").distinct().select("node", F.col("node").alias("label")))
    while True:
        tops = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        pointed = labels.join(tops, "label")
        key_lows = edges.join(pointed, "node").groupBy("key").agg(F.min("top").alias("low"))
        lows = edges.join(key_lows, "key").groupBy("node").agg(F.min("low").alias("low"))
        reached = pointed.join(lows, "node", "left").withColumn("low", F.least("top", "low"))
        no_old = F.lit(None).cast(labels.schema["label"].dataType)
        own = reached.select("node", F.col("low").alias("label"), F.col("label").alias("old"))
        handed = reached.select(F.col("label").alias("node"), F.col("low").alias("label"), no_old.alias("old"))
        # one grouped pass gives each node its new label and whether it dropped
        updated = written(own.unionByName(handed).groupBy("node")
                          .agg(F.min("label").alias("label"), F.max("old").alias("old")))
        labels = updated.select("node", "label")
        if updated.where(F.col("label") < F.col("old")).isEmpty():
            return labels


def shared_vulnerability_clusters(findings: DataFrame) -> DataFrame:
    """Per dependency repository: its cluster (smallest member name) and the cluster's size.

    Two repositories are linked when both have a dependency finding with the
    same vulnerability id and package name (nulls never link).
    """
    dep = findings.where((F.col("type") == "dependency") & F.col("repository").isNotNull())
    nodes = dep.select(F.col("repository").alias("node"))
    edges = dep.where(F.col("vulnerability_id").isNotNull() & F.col("package_name").isNotNull()).select(
        F.col("repository").alias("node"),
        F.struct("vulnerability_id", "package_name").alias("key"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("repository"), F.col("label").alias("cluster"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"))
