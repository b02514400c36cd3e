"""Reports over a findings dataset: counts, crosstabs, rankings and detail lists.

Every function takes a findings DataFrame with the dataset's text columns
(``vulnerability_id``, ``type``, ``source_tool``, ``repository``, ``location``,
``severity``, ``description``, ``cwe_id``, ``package_name``,
``installed_version``, ``fixed_version``, ``detected_at``) and returns a
DataFrame. Counts are of rows, repeats included, unless a report says
otherwise. Group keys compare exactly; null keys are left out.

Aggregations run as partial (map-side) plus final hash aggregates, so a
repository holding a large share of the rows is pre-aggregated before the
shuffle. Long outputs are numbered with ``with_position``; short top-k
reports with ``top_k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.severity import (
    MISSING_DETAIL,
    TOTAL_LABEL,
    UNKNOWN_SEVERITY_LABEL,
    normalize_cwe,
    severity_label,
    severity_rank,
    type_label,
)
from scanlake.operators.ordering import top_k, with_position
from scanlake.schemas import DATASET_FIELDS, FINDING_IDENTITY
from scanlake.session import work_root
from scanlake.sources.dataset import utc_date


def detected_instant(col: Column | str = "detected_at") -> Column:
    """The instant of an ISO-8601 detection time (offset applied); null if it does not parse.

    Already-typed timestamps pass through unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _grype_rows(findings: DataFrame) -> DataFrame:
    return findings.where(F.lower("source_tool") == "grype")


# ---------------------------------------------------------------------------
# Filters and display projections


def by_tool(findings: DataFrame, tool: str) -> DataFrame:
    """Findings of one source tool, ignoring case."""
    return findings.where(F.lower("source_tool") == tool.lower())


def by_severity(findings: DataFrame, severities, ignore_case: bool = True) -> DataFrame:
    """Findings whose severity is one of ``severities``; null severities drop out.

    The notebook compares lower-cased values; the dashboard compares exactly
    (``ignore_case=False``), which also lets Parquet skip row groups.
    """
    values = [s.lower() for s in severities] if ignore_case else list(severities)
    sev = F.lower("severity") if ignore_case else F.col("severity")
    return findings.where(sev.isin(*values))


# Column selections and display names of the dashboard's detail tables.
RECENT_COLUMNS = {"repository": "Repositorio", "package_name": "Paquete", "severity": "Severidad",
                  "description": "Descripción", "detected_at": "Detectado en"}
STEP_COLUMNS = {"repo_name": "Nombre del Repo", "step_name": "Nombre del Paso", "status": "Estado",
                "output_path": "Ruta de Salida", "error_message": "Mensaje de Error"}


def display_columns(df: DataFrame, columns: dict) -> DataFrame:
    """Select ``columns`` (a name -> display-name mapping) in order and rename them."""
    return df.select(*[F.col(c).alias(label) for c, label in columns.items()])


# ---------------------------------------------------------------------------
# Dashboard headline numbers and distributions


def headline_metrics(findings: DataFrame) -> DataFrame:
    """total, critical, high (exact severity match) and distinct repositories; one row."""
    return findings.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("severity") == "critical").alias("critical"),
        _count_if(F.col("severity") == "high").alias("high"),
        F.countDistinct("repository").alias("repositories"),
    )


def severity_counts(findings: DataFrame) -> DataFrame:
    """Findings per exact severity value, with its display label, most first."""
    counts = (
        findings.where(F.col("severity").isNotNull())
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("label", severity_label("severity"))
    )
    out = with_position(counts, [F.desc("n"), F.asc("severity")])
    return out.select("severity", "label", "n", "position")


def tool_counts(findings: DataFrame) -> DataFrame:
    """Findings per exact source tool, ordered by tool name."""
    counts = (
        findings.where(F.col("source_tool").isNotNull())
        .groupBy("source_tool")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return with_position(counts, [F.asc("source_tool")]).select("source_tool", "n", "position")


def repo_counts(findings: DataFrame) -> DataFrame:
    """Findings per repository, most first, ties by name."""
    counts = (
        findings.where(F.col("repository").isNotNull())
        .groupBy("repository")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return with_position(counts, [F.desc("n"), F.asc("repository")]).select(
        "repository", "n", "position"
    )


def type_counts(findings: DataFrame) -> DataFrame:
    """Findings per finding type with its display label, most first."""
    counts = (
        findings.where(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("label", type_label("type"))
    )
    return with_position(counts, [F.desc("n"), F.asc("type")]).select(
        "type", "label", "n", "position"
    )


MATRIX_SEVERITIES = ("critical", "high", "medium", "low", "negligible", "unknown")


def repo_severity_matrix(findings: DataFrame) -> DataFrame:
    """Repository x severity counts; the six known values plus ``other``; absent cells 0."""
    rows = findings.where(F.col("repository").isNotNull() & F.col("severity").isNotNull())
    cells = [_count_if(F.col("severity") == s).alias(s) for s in MATRIX_SEVERITIES]
    agg = rows.groupBy("repository").agg(F.count(F.lit(1)).alias("_all"), *cells)
    other = F.col("_all") - sum(F.col(s) for s in MATRIX_SEVERITIES)
    return agg.select("repository", *MATRIX_SEVERITIES, other.alias("other"))


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed, for a small table that several branches read."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _long_crosstab(counts: DataFrame, row: str, col: str) -> DataFrame:
    """Every (row value, col value) pair of a small count table, absent pairs 0.

    Each row value is paired with the set of column values, which the result repeats for
    every row anyway; a join with the counts fills the cells.
    """
    values = counts.agg(F.collect_set(col)).scalar()
    pairs = counts.select(row).distinct().withColumn("_values", values).select(row, F.explode("_values").alias(col))
    cells = pairs.join(counts.groupBy(row, col).agg(F.sum("n").alias("n")), [row, col], "left")
    return cells.select(row, col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def severity_tool_crosstab(findings: DataFrame) -> DataFrame:
    """Severity x tool counts in long form, with 'Total General' row, column and grand totals.

    Null severities are shown as 'Desconocida'; rows with a null tool are left
    out everywhere.
    """
    # one row per (severity, tool) pair present, read by every branch below
    counts = _materialized(
        findings.where(F.col("source_tool").isNotNull())
        .select(
            F.coalesce("severity", F.lit(UNKNOWN_SEVERITY_LABEL)).alias("severity"),
            "source_tool",
        )
        .groupBy("severity", "source_tool")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = _long_crosstab(counts, "severity", "source_tool")
    by_sev = counts.groupBy("severity").agg(F.sum("n").alias("n")).select(
        "severity", F.lit(TOTAL_LABEL).alias("source_tool"), "n")
    by_tool = counts.groupBy("source_tool").agg(F.sum("n").alias("n")).select(
        F.lit(TOTAL_LABEL).alias("severity"), "source_tool", "n")
    grand = counts.agg(F.sum("n").alias("n")).where(F.col("n").isNotNull()).select(
        F.lit(TOTAL_LABEL).alias("severity"), F.lit(TOTAL_LABEL).alias("source_tool"), "n")
    return cells.unionByName(by_sev).unionByName(by_tool).unionByName(grand).select(
        "severity", "source_tool", F.col("n").cast("bigint").alias("n"))


# ---------------------------------------------------------------------------
# The notebook's dependency-scanner ranking and top-three reports


def _grype_repo_counts(findings: DataFrame) -> DataFrame:
    return (
        _grype_rows(findings)
        .where(F.col("repository").isNotNull())
        .groupBy("repository")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dependency_repo_ranking(findings: DataFrame) -> DataFrame:
    """Repositories by number of dependency-scanner findings; position 1 is the worst."""
    return with_position(_grype_repo_counts(findings), [F.desc("n"), F.asc("repository")]).select(
        "repository", "n", "position"
    )


def top_dependency_repos(findings: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` repositories with most dependency-scanner findings (k rows at most)."""
    return top_k(_grype_repo_counts(findings), [F.desc("n"), F.asc("repository")], k)


def top_dependency_repo_names(findings: DataFrame, k: int = 3) -> list[str]:
    """Names of the ``k`` worst repositories by dependency findings (at most ``k`` values)."""
    return [r["repository"] for r in top_dependency_repos(findings, k).select("repository").collect()]


def in_top_repos(findings: DataFrame, k: int = 3) -> DataFrame:
    """Dependency-scanner rows of the ``k`` worst repositories, unchanged, repeats kept.

    The top list has at most ``k`` names; it is computed once and applied as a
    literal ``IN`` filter, which also reaches the Parquet scan.
    """
    top = top_dependency_repo_names(findings, k)
    return _grype_rows(findings).where(F.col("repository").isin(*top)).select(*findings.columns)


def top_repo_severity_crosstab(findings: DataFrame, k: int = 3) -> DataFrame:
    """Dependency findings of the ``k`` worst repositories by severity, with totals.

    Long form with 'Total General' rows and columns over those repositories
    only; ``position`` ranks repository values by total (so the totals come
    first), shared by all rows of a repository.
    """
    top = top_dependency_repo_names(findings, k)
    kept = _grype_rows(findings).where(F.col("repository").isin(*top))
    # at most k x (distinct severities) rows, read by every branch below
    counts = _materialized(
        kept.select("repository",
                    F.coalesce("severity", F.lit(UNKNOWN_SEVERITY_LABEL)).alias("severity"))
        .groupBy("repository", "severity")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = _long_crosstab(counts, "repository", "severity")
    repo_totals = counts.groupBy("repository").agg(F.sum("n").alias("n")).select(
        "repository", F.lit(TOTAL_LABEL).alias("severity"), "n")
    sev_totals = counts.groupBy("severity").agg(F.sum("n").alias("n")).select(
        F.lit(TOTAL_LABEL).alias("repository"), "severity", "n")
    grand = counts.agg(F.sum("n").alias("n")).where(F.col("n").isNotNull()).select(
        F.lit(TOTAL_LABEL).alias("repository"), F.lit(TOTAL_LABEL).alias("severity"), "n")
    rows = cells.unionByName(repo_totals).unionByName(sev_totals).unionByName(grand)
    ranks = top_k(
        repo_totals.unionByName(grand).select("repository", F.col("n").alias("_t")),
        [F.desc("_t"), F.asc("repository")],
        k + 1,
    ).select("repository", "position")
    return rows.join(F.broadcast(ranks), "repository").select(
        "repository", "severity", F.col("n").cast("bigint").alias("n"), "position")


def priority_risk_by_repo(findings: DataFrame) -> DataFrame:
    """Critical and high findings per repository (case-insensitive, untrimmed), largest sum first."""
    sev = F.lower("severity")
    agg = (
        findings.where(F.col("repository").isNotNull())
        .groupBy("repository")
        .agg(_count_if(sev == "critical").alias("critical"), _count_if(sev == "high").alias("high"))
        .withColumn("total", F.col("critical") + F.col("high"))
        .where(F.col("total") > 0)
    )
    return with_position(agg, [F.desc("total"), F.asc("repository")]).select(
        "repository", "critical", "high", "total", "position")


def critical_detail(findings: DataFrame) -> DataFrame:
    """Distinct detail rows of critical findings, sorted by repository and id, nulls as 'N/A'.

    Duplicates are removed before the nulls are filled, so a null package and
    a literal 'N/A' package stay two rows.
    """
    cols = ["vulnerability_id", "repository", "location", "description", "package_name"]
    distinct = findings.where(F.lower("severity") == "critical").select(*cols).distinct()
    filled = distinct.select(*[F.coalesce(c, F.lit(MISSING_DETAIL)).alias(c) for c in cols])
    order = [F.asc("repository"), F.asc("vulnerability_id"), F.asc("location"),
             F.asc("description"), F.asc("package_name")]
    return with_position(filled, order).select(*cols, "position")


# ---------------------------------------------------------------------------
# Summary, order and top-k lists


SUMMARY_SEVERITIES = ("critical", "high", "medium", "low", "unknown")


def summary_report(findings: DataFrame, top: int = 10) -> DataFrame:
    """The scan summary as rows (section, name, n, position).

    'total' (one row), 'severity' (critical, high, medium, low, unknown with
    n > 0, in that order), 'tool' (by name) and 'repository' (the ``top``
    repositories with most rows, ties by most severe finding then name). All
    sections come from one pre-aggregation by (severity, tool, repository).
    """
    base = findings.groupBy("severity", "source_tool", "repository").agg(
        F.count(F.lit(1)).alias("n"))
    total = base.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
        F.lit("total").alias("section"), F.lit(None).cast("string").alias("name"), "n",
        F.lit(1).cast("bigint").alias("position"))
    order_map = F.create_map(*[F.lit(x) for i, s in enumerate(SUMMARY_SEVERITIES)
                               for x in (s, i + 1)])
    sev = (
        base.where(F.col("severity").isin(*SUMMARY_SEVERITIES))
        .groupBy("severity").agg(F.sum("n").alias("n"))
        .where(F.col("n") > 0)
        .withColumn("_o", F.element_at(order_map, F.col("severity")))
    )
    sev = top_k(sev, [F.asc("_o")], len(SUMMARY_SEVERITIES)).select(
        F.lit("severity").alias("section"), F.col("severity").alias("name"), "n", "position")
    tools = base.where(F.col("source_tool").isNotNull()).groupBy("source_tool").agg(
        F.sum("n").alias("n"))
    tools = with_position(tools, [F.asc("source_tool")]).select(
        F.lit("tool").alias("section"), F.col("source_tool").alias("name"), "n", "position")
    repos = (
        base.where(F.col("repository").isNotNull())
        .groupBy("repository")
        .agg(F.sum("n").alias("n"), F.min(severity_rank("severity")).alias("_w"))
    )
    repos = top_k(repos, [F.desc("n"), F.asc("_w"), F.asc("repository")], top).select(
        F.lit("repository").alias("section"), F.col("repository").alias("name"), "n", "position")
    return total.unionByName(sev).unionByName(tools).unionByName(repos).select(
        "section", "name", F.col("n").cast("bigint").alias("n"), "position")


def canonical_order(findings: DataFrame, limit: int | None = None) -> DataFrame:
    """Every row with ``severity_rank`` and ``position`` in the dataset's canonical order.

    Most severe first, then repository and vulnerability id (binary order). The
    remaining columns break ties so the numbering is reproducible. ``limit``
    keeps positions 1..limit only.
    """
    ranked = findings.withColumn("severity_rank", severity_rank("severity"))
    order = [F.asc("severity_rank"), F.asc("repository"), F.asc("vulnerability_id")] + [
        F.asc(c) for c in findings.columns if c not in ("repository", "vulnerability_id")
    ]
    if limit is not None:
        return top_k(ranked, order, limit)
    return with_position(ranked, order)


def top_repositories(findings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with most rows, ties by most severe finding, then name."""
    agg = (
        findings.where(F.col("repository").isNotNull())
        .groupBy("repository")
        .agg(F.count(F.lit(1)).alias("n"), F.min(severity_rank("severity")).alias("worst_rank"))
    )
    return top_k(agg, [F.desc("n"), F.asc("worst_rank"), F.asc("repository")], k).select(
        "repository", "n", F.col("worst_rank").cast("bigint").alias("worst_rank"), "position")


def top_packages(findings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent package names ('' counts as a name; nulls do not)."""
    agg = (
        findings.where(F.col("package_name").isNotNull())
        .groupBy("package_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(agg, [F.desc("n"), F.asc("package_name")], k).select("package_name", "n", "position")


def recent_findings(findings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently detected findings (repeats take their own places)."""
    rows = findings.select(
        "repository", "package_name", "severity", "description", "source_tool",
        "vulnerability_id", "location", detected_instant("detected_at").alias("detected_at"))
    order = [F.col(c).desc_nulls_last() for c in (
        "detected_at", "source_tool", "repository", "vulnerability_id", "location",
        "package_name", "severity", "description")]
    return top_k(rows, order, k).select(
        "repository", "package_name", "severity", "description", "detected_at", "position")


# ---------------------------------------------------------------------------
# Deduplication and per-key statistics


def distinct_findings(findings: DataFrame) -> DataFrame:
    """One row per distinct finding (eleven identity fields, nulls equal).

    ``first_detected_at`` is the earliest detection instant of the group and
    ``copies`` its number of input rows.
    """
    return findings.groupBy(*FINDING_IDENTITY).agg(
        F.min(detected_instant("detected_at")).alias("first_detected_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def cwe_counts(findings: DataFrame) -> DataFrame:
    """Rows and distinct repositories per normalised weakness id (null ids left out)."""
    return (
        findings.where(F.col("cwe_id").isNotNull())
        .select(normalize_cwe("cwe_id").alias("cwe"), "repository")
        .groupBy("cwe")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("repository").alias("repositories"))
    )


def daily_severity_trend(findings: DataFrame) -> DataFrame:
    """Rows per UTC day and severity (trimmed, lower-cased, null as 'unknown'), with running totals.

    The running total is a window over the per-day counts of one severity,
    which hold at most one row per day.
    """
    from pyspark.sql import Window

    sev = F.coalesce(F.lower(F.trim("severity")), F.lit("unknown"))
    daily = (
        findings.select(utc_date(detected_instant("detected_at")).alias("day"), sev.alias("severity"))
        .where(F.col("day").isNotNull())
        .groupBy("day", "severity")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("severity").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("n").over(running).cast("bigint"))


def fix_availability(findings: DataFrame) -> DataFrame:
    """Per repository: dependency findings with and without a fixed version."""
    fixable = F.col("fixed_version").isNotNull() & (F.col("fixed_version") != "")
    sev = F.lower("severity")
    agg = (
        findings.where((F.col("type") == "dependency") & F.col("repository").isNotNull())
        .groupBy("repository")
        .agg(
            F.count(F.lit(1)).alias("dependency"),
            _count_if(fixable).alias("fixable"),
            _count_if(fixable & sev.isin("critical", "high")).alias("fixable_critical_high"),
        )
    )
    return agg.select("repository", "dependency", "fixable",
                      (F.col("dependency") - F.col("fixable")).alias("unfixable"),
                      "fixable_critical_high")


def vulnerability_spread(findings: DataFrame) -> DataFrame:
    """Per vulnerability or rule id: rows, repositories, first and last seen, tools."""
    return findings.groupBy("vulnerability_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("repository").alias("repositories"),
        F.min(detected_instant("detected_at")).alias("first_seen"),
        F.max(detected_instant("detected_at")).alias("last_seen"),
        F.countDistinct(F.lower("source_tool")).alias("tools"),
    )


def rule_counts(findings: DataFrame) -> DataFrame:
    """Per static-analysis rule: rows, repositories and distinct (repository, file) pairs."""
    rows = findings.where(F.lower("source_tool") == "codeql").select(
        "vulnerability_id", "repository",
        F.regexp_replace("location", r":[0-9]+$", "").alias("file"))
    return rows.groupBy("vulnerability_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("repository").alias("repositories"),
        F.countDistinct("repository", "file").alias("files"),
    )


# ---------------------------------------------------------------------------
# Approximate statistics for very large volumes

# Size of the distinct-count sketch (DataSketches HLL, 2^14 buckets): about
# 0.8% relative standard error for large counts, and exact-list mode for small
# ones, so a handful of repositories is counted without collisions.
HLL_LG_CONFIG_K = 14
# Accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_repos_per_vulnerability(findings: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct repositories (HLL sketch) and exact rows per vulnerability id.

    Sketches are built map-side and merged, so a very common id costs one
    fixed-size sketch, not a list of its repositories.
    """
    return findings.groupBy("vulnerability_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("repository", lg_config_k)).cast("double")
        .alias("repositories"),
        F.count(F.lit(1)).alias("findings"),
    )


def approx_findings_quantiles(findings: DataFrame, quantiles=QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of the number of rows per repository."""
    per_repo = (
        findings.where(F.col("repository").isNotNull())
        .groupBy("repository").agg(F.count(F.lit(1)).alias("n"))
    )
    qs = list(quantiles)
    sketch = per_repo.agg(F.percentile_approx("n", qs, accuracy).alias("values"))
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    return (
        sketch.select(F.posexplode("values").alias("i", "value"))
        .select(F.element_at(q_array, F.col("i") + 1).alias("quantile"),
                F.col("value").cast("bigint").alias("value"))
        .where(F.col("value").isNotNull())
    )


__all__ = [name for name in dir() if not name.startswith("_")] + ["DATASET_FIELDS"]
