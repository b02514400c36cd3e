"""In-house dependency matching against an advisory list, and package statistics.

``advisory_scan`` joins catalogued packages to advisories on (ecosystem,
package name) and evaluates each advisory's version range on the joined rows.
Spark broadcasts the advisories if their size in bytes allows it, else it
shuffles both sides (adaptive execution splits a skewed package key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.severity import severity_rank
from scanlake.functions.versions import parse_constraint, parse_version, range_status, version_order
from scanlake.operators.inventories import inventories, latest_inventories

PACKAGE = ("ecosystem", "package_name")


def prepared_advisories(advisories: DataFrame, *more: str) -> DataFrame:
    """Distinct advisory ranges with their comparators parsed once; ``more`` columns to keep."""
    adv = advisories.select(
        "vulnerability_id", "ecosystem", "package_name", "version_constraint",
        F.lower("severity").alias("severity"), "fixed_version", *more).distinct()
    return adv.withColumn("_range", parse_constraint(F.col("version_constraint")))


def _status() -> Column:
    return range_status(F.col("_v"), F.col("_range"))


def advisory_scan(packages: DataFrame, advisories: DataFrame) -> DataFrame:
    """Package occurrences inside an advisory's version range ('affected') or not decidable
    ('unevaluated'); pairs outside the range are absent.

    ``packages`` has the columns of ``sbom_packages``. Ranges are comparators
    joined by ',' (all must hold) with an optional trailing ' (...)' note;
    versions compare as dotted numbers after removing one leading 'v'.
    """
    pkgs = packages.select("path", "artifact_seq", "repository", "ecosystem", "package_name",
                           "installed_version",
                           parse_version(F.col("installed_version")).alias("_v"))
    pairs = pkgs.join(prepared_advisories(advisories), [*PACKAGE])
    return pairs.select(
        "path", "artifact_seq", "repository", "ecosystem", "package_name", "installed_version",
        "vulnerability_id", "version_constraint", "severity", "fixed_version",
        _status().alias("status"),
    ).where(F.col("status").isNotNull())


def upgrade_targets(advisories: DataFrame) -> DataFrame:
    """Per package: fixed versions that none of its advisories covers, lowest first.

    Only the advisories of one package are compared with each other.
    """
    known = prepared_advisories(advisories).groupBy(*PACKAGE).agg(
        F.collect_set("_range").alias("ranges"), F.collect_set("fixed_version").alias("versions"))
    versions = F.transform("versions", lambda v: F.struct(version_order(v).alias("order"), v.alias("version")))

    def safe(v: Column) -> Column:
        return v["order"].isNotNull() & ~F.exists("ranges", lambda r: F.coalesce(range_status(v["order"], r) == "affected", F.lit(False)))

    return known.select(*PACKAGE, F.array_sort(F.filter(versions, safe)).alias("targets"))


def upgrade_plan(packages: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per affected package version of a repository: its advisories and the version to upgrade to.

    ``target_version`` is the lowest fixed version above the installed one that no advisory
    of the package covers, null if there is none.
    """
    affected = advisory_scan(packages, advisories).where("status = 'affected'").groupBy("repository", *PACKAGE, "installed_version").agg(
        F.count_distinct("vulnerability_id").alias("advisories"))
    installed = affected.withColumn("_order", version_order("installed_version"))
    higher = F.filter("targets", lambda t: t["order"] > F.col("_order"))
    return installed.join(upgrade_targets(advisories), [*PACKAGE], "left").select(
        "repository", *PACKAGE, "installed_version", "advisories", F.get(higher, 0)["version"].alias("target_version"))


def late_advisory_alerts(outputs: DataFrame, advisories: DataFrame) -> DataFrame:
    """Packages hit by advisories published after their repository's latest bill of materials.

    ``outputs`` are raw tool outputs (path, body, landed_at). Only the latest usable output of
    a repository counts. An alert has the most severe of its advisories and the earliest
    publication.
    """
    latest = latest_inventories(inventories(outputs))
    packages = latest.select("repository", F.col("landed_at").alias("scanned_at"), F.inline("packages")).distinct()
    pairs = packages.withColumn("_v", parse_version("installed_version")).join(prepared_advisories(advisories, "published_at"), [*PACKAGE])
    hits = pairs.where((F.col("published_at") > F.col("scanned_at")) & (_status() == "affected"))
    worst = F.min(F.struct(severity_rank("severity").alias("rank"), "severity"))["severity"]
    return hits.groupBy("repository", *PACKAGE, "installed_version", "vulnerability_id", "scanned_at").agg(
        worst.alias("severity"), F.min("published_at").alias("published_at")).select(
        "repository", *PACKAGE, "installed_version", "vulnerability_id", "severity", "published_at", "scanned_at")


def exposure_windows(outputs: DataFrame, advisories: DataFrame) -> DataFrame:
    """Periods in which a repository's bills of materials held a version that an advisory covers.

    ``outputs`` are raw tool outputs (path, body, landed_at). A window is a longest series of
    successive usable outputs that all have such a version, which may change within it. It ends
    when the next output lands, and is open (null) without one. Each distinct package version is
    compared with the advisories once, however many outputs hold it.
    """
    listed = inventories(outputs).where("packages is not null")
    order = Window.partitionBy("repository").orderBy("landed_at", "path")
    steps = listed.select("path", "repository", F.struct(F.row_number().over(order).alias("step"), "path", "landed_at").alias("at"),
                          F.lead("landed_at").over(order).alias("next"))
    held = listed.select("path", F.inline("packages")).distinct()
    version = [*PACKAGE, "installed_version"]
    pairs = held.select(*version).distinct().withColumn("_v", parse_version("installed_version")).join(prepared_advisories(advisories, "published_at"), [*PACKAGE])
    hits = pairs.where(_status() == "affected").groupBy(*version, "vulnerability_id").agg(F.min("published_at").alias("published_at"))
    key = ["repository", *PACKAGE, "vulnerability_id"]
    exposed = held.join(hits, version).join(steps, "path").drop("path")
    # steps of one window differ from their rank among the exposed steps by the same number
    window = F.col("at.step") - F.dense_rank().over(Window.partitionBy(*key).orderBy("at.step"))
    found = exposed.withColumn("window", window).groupBy(*key, "window").agg(
        F.min("at").alias("first"), F.max(F.struct("at.step", "next"))["next"].alias("exposed_until"),
        F.array_sort(F.collect_set("installed_version")).alias("versions"), F.min("published_at").alias("published_at"))
    return found.select("first.path", "repository", *PACKAGE, "vulnerability_id", "versions",
                        F.col("first.landed_at").alias("exposed_from"), "exposed_until", "published_at")


def advisory_scan_agreement(matcher_findings: DataFrame, scan: DataFrame) -> DataFrame:
    """Per repository: identities found by both the external matcher and the advisory scan,
    by only one of them, and those the scan could not evaluate.

    Identity: (repository, vulnerability_id, package_name, installed_version).
    """
    ident = ["repository", "vulnerability_id", "package_name", "installed_version"]
    a = matcher_findings.select(*ident).distinct().withColumn("in_a", F.lit(True))
    b = scan.where(F.col("status") == "affected").select(*ident).distinct().withColumn("in_b", F.lit(True))
    both = a.join(b, ident, "full_outer")
    per_repo = both.groupBy("repository").agg(
        F.count(F.when(F.col("in_a") & F.col("in_b"), 1)).alias("both"),
        F.count(F.when(F.col("in_a") & F.col("in_b").isNull(), 1)).alias("only_matcher"),
        F.count(F.when(F.col("in_b") & F.col("in_a").isNull(), 1)).alias("only_scan"))
    unevaluated = scan.where(F.col("status") == "unevaluated").select(*ident).distinct().groupBy(
        "repository").agg(F.count(F.lit(1)).alias("unevaluated"))
    out = per_repo.join(unevaluated, "repository", "left")
    return out.select("repository", "both", "only_matcher", "only_scan",
                      F.coalesce("unevaluated", F.lit(0)).cast("bigint").alias("unevaluated"))


def package_exposure(packages: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per (ecosystem, package): repositories, versions, occurrences and advisories naming it."""
    stats = packages.where(F.col("ecosystem").isNotNull() & F.col("package_name").isNotNull()).groupBy(
        "ecosystem", "package_name").agg(
        F.countDistinct("repository").alias("repositories"),
        F.countDistinct("installed_version").alias("versions"),
        F.count(F.lit(1)).alias("occurrences"))
    adv = advisories.groupBy("ecosystem", "package_name").agg(
        F.countDistinct("vulnerability_id").alias("advisories"))
    return stats.join(adv, ["ecosystem", "package_name"], "left").select(
        "ecosystem", "package_name", "repositories", "versions", "occurrences",
        F.coalesce("advisories", F.lit(0)).cast("bigint").alias("advisories"))


def version_drift(packages: DataFrame) -> DataFrame:
    """Packages seen in two or more versions, with the sorted versions and repository count.

    Distinct (package, version) pairs are formed first, so the collected list
    per package holds distinct versions only.
    """
    known = packages.where(F.col("ecosystem").isNotNull() & F.col("package_name").isNotNull()
                           & F.col("installed_version").isNotNull())
    versions = known.select("ecosystem", "package_name", "installed_version").distinct().groupBy(
        "ecosystem", "package_name").agg(
        F.array_sort(F.collect_list("installed_version")).alias("versions"))
    repos = known.groupBy("ecosystem", "package_name").agg(
        F.countDistinct("repository").alias("repositories"))
    return versions.where(F.size("versions") >= 2).join(repos, ["ecosystem", "package_name"]).select(
        "ecosystem", "package_name", F.size("versions").cast("bigint").alias("n_versions"),
        "versions", "repositories")
