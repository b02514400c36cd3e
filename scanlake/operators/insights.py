"""Further reports over the ledger and the advisory scan.

* ``step_durations``: how long each scan stage takes, measured in the ledger
  as the time from a repository's previous recorded step to this one.
* ``ecosystem_exposure``: what the in-house advisory scan finds per package
  ecosystem and severity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def step_durations(ledger: DataFrame) -> DataFrame:
    """Per run and step: repositories timed, mean and longest seconds since the previous step.

    Re-sent identical rows count once. A step's duration is the time from the
    repository's previous ledger row in the same run (by ``recorded_at``, ties
    by step name) to its own; a repository's first row has no duration. The
    window is per (run, repository), which holds only that repository's few
    step rows.
    """
    rows = ledger.select("run_id", "repo_name", "step_name", "status", "recorded_at").distinct()
    w = Window.partitionBy("run_id", "repo_name").orderBy("recorded_at", "step_name", "status")
    timed = rows.withColumn(
        "seconds",
        F.col("recorded_at").cast("double") - F.lag(F.col("recorded_at").cast("double")).over(w))
    return timed.where(F.col("seconds").isNotNull()).groupBy("run_id", "step_name").agg(
        F.countDistinct("repo_name").alias("repositories"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"))


def ecosystem_exposure(scan: DataFrame) -> DataFrame:
    """Per ecosystem and severity of advisory-scan rows marked 'affected'.

    ``occurrences`` = affected (package occurrence, advisory) rows; packages =
    distinct (package, version); repositories = distinct repositories;
    advisories = distinct advisory ids.
    """
    hit = scan.where(F.col("status") == "affected")
    return hit.groupBy("ecosystem", "severity").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("package_name", "installed_version").alias("packages"),
        F.countDistinct("repository").alias("repositories"),
        F.countDistinct("vulnerability_id").alias("advisories"))


def rescan_cadence(*report_tables: DataFrame) -> DataFrame:
    """Per repository and report kind: reports landed, first and last landing, mean days between.

    Only ``path`` and ``landed_at`` are read, so report bodies stay on disk.
    The mean gap is (last - first) / (reports - 1), an aggregation rather
    than an ordered window, so a repository with very many reports is still
    pre-aggregated map-side; null for a single report.
    """
    from scanlake.functions.names import report_kind, report_repository

    meta = None
    for t in report_tables:
        part = t.select(report_repository("path").alias("repository"), report_kind("path").alias("kind"),
                        "landed_at")
        meta = part if meta is None else meta.unionByName(part)
    agg = meta.groupBy("repository", "kind").agg(
        F.count(F.lit(1)).alias("reports"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    span_days = (F.unix_micros("last_landed") - F.unix_micros("first_landed")) / 86_400_000_000
    return agg.withColumn(
        "mean_days_between", F.when(F.col("reports") > 1, span_days / (F.col("reports") - 1)))


EXPORT_IDENTITY = ("source_tool", "vulnerability_id", "location", "package_name", "installed_version")


def export_changes(findings: DataFrame) -> DataFrame:
    """Findings that appeared ('new') or disappeared ('resolved') between each repository's two
    latest export files.

    A repository's files are ordered by the latest detection time of its rows
    in each file, ties by file name. A finding is identified within the
    repository by lower-cased source tool, vulnerability id, location,
    package and installed version; each identity appears once. Repositories
    with fewer than two files are absent. The two files are picked with
    grouped maxima, not a window, so a repository with very many files is
    pre-aggregated map-side.
    """
    from scanlake.operators.findings_reports import detected_instant

    rows = findings.where(F.col("repository").isNotNull()).select(
        "repository", "dataset_file", detected_instant("detected_at").alias("ts"),
        F.lower("source_tool").alias("source_tool"), *EXPORT_IDENTITY[1:])
    files = rows.groupBy("repository", "dataset_file").agg(
        F.max("ts").alias("t")).select("repository", F.struct("t", "dataset_file").alias("k"))
    last = files.groupBy("repository").agg(F.max("k").alias("last"))
    pairs = (files.join(last, "repository").where(F.col("k") < F.col("last"))
             .groupBy("repository").agg(F.max("k").alias("prev"), F.first("last").alias("last")))
    sides = pairs.select("repository", F.col("last.dataset_file").alias("dataset_file"),
                         F.lit(True).alias("is_last"), F.col("last.dataset_file").alias("latest_file"),
                         F.col("prev.dataset_file").alias("previous_file")).unionByName(
        pairs.select("repository", F.col("prev.dataset_file").alias("dataset_file"),
                     F.lit(False).alias("is_last"), F.col("last.dataset_file").alias("latest_file"),
                     F.col("prev.dataset_file").alias("previous_file")))
    keyed = rows.join(sides, ["repository", "dataset_file"])
    keys = ["repository", *EXPORT_IDENTITY]
    flags = keyed.groupBy(*keys).agg(
        F.max("is_last").alias("in_last"), F.min("is_last").alias("only_last"),
        F.first("latest_file").alias("latest_file"), F.first("previous_file").alias("previous_file"))
    # in_last and not in previous -> every row came from the latest file
    return flags.where(F.col("in_last") == F.col("only_last")).select(
        *keys, F.when(F.col("in_last"), F.lit("new")).otherwise(F.lit("resolved")).alias("change"),
        "latest_file", "previous_file")
