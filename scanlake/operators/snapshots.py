"""Latest-report views: current exposure, changes between rescans, the rule catalogue.

A repository is rescanned many times, so its reports pile up. These jobs pick
the latest readable report (or the latest two) per repository and kind with
aggregations over narrow (repository, landed_at, path) rows -- max of a
struct -- rather than with a window partitioned by repository, so a
repository with a large share of the reports is pre-aggregated map-side
instead of landing in one task.

Each report is parsed once: its rows (findings, or one marker row for a
report without findings) carry readability and landing time, are
checkpointed, and both the choice of reports and the findings come from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.names import report_repository
from scanlake.functions.severity import cwe_from_tags
from scanlake.operators.parse import (
    READABLE,
    grype_rows,
    parsed_grype,
    parsed_sarif,
    sarif_rows,
)
from scanlake.session import work_root


def _report_rows(parsed: DataFrame, rows, run_ts) -> DataFrame:
    """Every report's rows from one parse, with readability and landing time, checkpointed."""
    work_root(parsed.sparkSession)
    return rows(parsed, run_ts, keep_reports=True, carry=("landed_at",)).checkpoint(eager=True)


def _found(report_rows: DataFrame) -> DataFrame:
    return report_rows.where(F.col("finding_seq").isNotNull()).drop(READABLE, "landed_at")


def _meta_from_rows(report_rows: DataFrame) -> DataFrame:
    return report_rows.where(F.col(READABLE)).select("path", "repository", "landed_at").distinct()


def _readable_meta(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("doc").isNotNull()).select(
        "path", report_repository("path").alias("repository"), "landed_at")


def latest_reports(parsed: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """(repository, path) of each repository's latest readable report; ties by greatest path."""
    meta = _readable_meta(parsed) if meta is None else meta
    latest = meta.groupBy("repository").agg(
        F.max(F.struct("landed_at", "path")).alias("last"))
    return latest.select("repository", F.col("last.path").alias("path"))


def last_two_reports(parsed: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """(repository, last_path, previous_path) for repositories with two or more readable reports."""
    meta = _readable_meta(parsed) if meta is None else meta
    meta = meta.select("repository", F.struct("landed_at", "path").alias("k"))
    last = meta.groupBy("repository").agg(F.max("k").alias("last"))
    previous = (
        meta.join(last, "repository")
        .where(F.col("k") < F.col("last"))
        .groupBy("repository")
        .agg(F.max("k").alias("prev"), F.first("last").alias("last"))
    )
    return previous.select("repository", F.col("last.path").alias("last_path"),
                           F.col("prev.path").alias("previous_path"))


def current_findings(sarif_reports: DataFrame, grype_reports: DataFrame, run_ts) -> DataFrame:
    """Findings of each repository's latest readable report of each kind.

    An unreadable report never replaces an older readable one; a readable
    report without findings wins and contributes nothing.
    """
    out = []
    for parsed, rows in ((parsed_sarif(sarif_reports), sarif_rows),
                         (parsed_grype(grype_reports), grype_rows)):
        report_rows = _report_rows(parsed, rows, run_ts)
        keep = latest_reports(None, _meta_from_rows(report_rows)).select("path")
        out.append(_found(report_rows).join(keep, "path", "left_semi"))
    return out[0].unionByName(out[1])


def new_and_resolved_findings(sarif_reports: DataFrame, grype_reports: DataFrame,
                              run_ts=None) -> DataFrame:
    """Finding identities that appeared ('new') or disappeared ('resolved') between the last two
    readable reports of each repository and kind.

    Identity: vulnerability id and location, plus package and version for
    dependency matches; each identity once per repository and kind.
    """
    run_ts = run_ts if run_ts is not None else "1970-01-01T00:00:00Z"
    parts = []
    for kind, parsed, rows in (("codeql", parsed_sarif(sarif_reports), sarif_rows),
                               ("grype", parsed_grype(grype_reports), grype_rows)):
        report_rows = _report_rows(parsed, rows, run_ts)
        pairs = last_two_reports(None, _meta_from_rows(report_rows))
        paths = pairs.select(F.col("last_path").alias("path"), F.lit("last").alias("side")).unionByName(
            pairs.select(F.col("previous_path").alias("path"), F.lit("prev").alias("side")))
        found = _found(report_rows).join(paths, "path")
        ident = found.select(
            "repository", F.lit(kind).alias("kind"), "vulnerability_id", "location",
            (F.col("package_name") if kind == "grype" else F.lit(None).cast("string")).alias("package_name"),
            (F.col("installed_version") if kind == "grype" else F.lit(None).cast("string"))
            .alias("installed_version"),
            "side")
        keys = ["repository", "kind", "vulnerability_id", "location", "package_name", "installed_version"]
        flags = ident.groupBy(*keys).agg(
            F.max(F.col("side") == "last").alias("in_last"),
            F.max(F.col("side") == "prev").alias("in_prev"))
        parts.append(flags.where(F.col("in_last") != F.col("in_prev")).select(
            *keys, F.when(F.col("in_last"), F.lit("new")).otherwise(F.lit("resolved")).alias("change")))
    return parts[0].unionByName(parts[1])


def rule_catalog(sarif_reports: DataFrame) -> DataFrame:
    """Rules declared in readable SARIF reports: reports declaring each, levels and weakness ids."""
    rules = parsed_sarif(sarif_reports).where(F.col("doc").isNotNull()).select(
        "path", F.explode(F.col("doc.runs")).alias("run")).select(
        "path", F.explode(F.col("run.tool.driver.rules")).alias("rule")).where(
        F.col("rule.id").isNotNull())
    flat = rules.select(
        F.col("rule.id").alias("rule_id"), "path",
        F.col("rule.defaultConfiguration.level").alias("level"),
        cwe_from_tags(F.col("rule.properties.tags")).alias("cwe"))
    return flat.groupBy("rule_id").agg(
        F.countDistinct("path").alias("reports"),
        F.array_sort(F.collect_set("level")).alias("levels"),
        F.array_sort(F.collect_set("cwe")).alias("cwes"),
    )
