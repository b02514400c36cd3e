"""Findings over time: how long they stay open, and how many are open each day.

Input are exported dataset documents (``path``, ``body``, ``written_at``). A document covers
a repository if its steps hold a success and no failure for it; only then does a missing
finding mean that it is gone. Documents follow each other by ``written_at``, then ``path``.

Each document is parsed once. Windows run over one narrow row per repository and document,
or over the documents of one finding, never over all findings of a repository.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from scanlake.operators.upsert import FINDING_KEY, KeyedTable
from scanlake.session import written
from scanlake.sources.dataset import parsed_datasets, utc_date

#: Rows of the stored periods; ``revision`` is the batch that wrote them.
PERIODS = StructType([*(StructField(c, StringType()) for c in FINDING_KEY), StructField("period", LongType()), StructField("severity", StringType()),
                      StructField("opened_at", TimestampType()), StructField("closed_at", TimestampType()), StructField("documents", LongType()),
                      StructField("revision", LongType())])


def plain_severity(severity: Column) -> Column:
    """Severity without surrounding spaces, in lower case; null counts as 'unknown'."""
    return F.coalesce(F.lower(F.trim(severity)), F.lit("unknown"))


def document_facts(files: DataFrame) -> DataFrame:
    """Per readable document: its place ``at``, the repositories it covers and its findings.

    ``at`` orders documents. ``findings`` hold the identity fields, with the tool in lower
    case, and the severity. The result is written, since every report reads it twice.
    """
    docs = parsed_datasets(files, "written_at").where("vulnerabilities is not null")

    def with_status(status: str) -> Column:
        return F.transform(F.filter("summary.step_results", lambda s: s["status"] == status), lambda s: s["repo_name"])

    def fact(v: Column) -> Column:
        key = [F.lower(v[c]).alias(c) if c == "source_tool" else v[c].alias(c) for c in FINDING_KEY]
        return F.struct(*key, plain_severity(v["severity"]).alias("severity"))

    named = F.filter("vulnerabilities", lambda v: v["repository"].isNotNull())
    covers = F.array_except(F.filter(with_status("success"), lambda r: r.isNotNull()), with_status("failed"))
    return written(docs.select(F.struct("written_at", "path").alias("at"), F.coalesce(covers, F.array().cast("array<string>")).alias("covers"),
                               F.transform(named, fact).alias("findings")))


def _next_covering(docs: DataFrame) -> DataFrame:
    """For each repository and document that covers it or has findings of it: the next covering document."""
    repositories = F.array_union("covers", F.transform("findings", lambda f: f["repository"]))
    seen = docs.select("at", "covers", F.explode(repositories).alias("repository"))
    covering = F.when(F.array_contains("covers", F.col("repository")), F.col("at"))
    later = Window.partitionBy("repository").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    return seen.select("repository", "at", F.last(covering, ignorenulls=True).over(later).alias("next"))


def _days(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 86_400_000_000


def remediation_lead_time(files: DataFrame) -> DataFrame:
    """Per repository and severity: findings, those resolved, and the days until they were gone.

    A finding is gone with the first later document that covers its repository and lacks it;
    returning later changes nothing. Its severity is that of its first document.
    """
    docs = document_facts(files)
    sightings = docs.select("at", F.inline("findings")).join(_next_covering(docs), ["repository", "at"])
    again = F.lead("at").over(Window.partitionBy(*FINDING_KEY).orderBy("at"))
    missed = F.when(F.coalesce(F.col("again") > F.col("next"), F.col("again").isNull()), F.col("next.written_at"))
    findings = sightings.withColumn("again", again).groupBy(*FINDING_KEY).agg(
        F.min(F.struct("at", "severity")).alias("first"), F.min(missed).alias("gone_at"))
    days = _days(F.col("first.at.written_at"), F.col("gone_at"))
    return findings.groupBy("repository", F.col("first.severity").alias("severity")).agg(
        F.count("*").alias("findings"), F.count("gone_at").alias("resolved"), F.avg(days).alias("mean_days"), F.max(days).alias("longest_days"))


def open_findings_trend(files: DataFrame) -> DataFrame:
    """Findings open at the end of each UTC day per severity, and the repositories that have them.

    A repository's open findings are those in the last document that covers it. Each such
    document adds its counts on its day and takes them back on the day of the next one, so
    the work grows with the documents, not with the days that findings stay open. Days run
    from the first to the last covering document, those without documents included.
    """
    docs = document_facts(files)
    covering = docs.select("at", F.explode("covers").alias("repository"))
    daily = covering.groupBy("repository", utc_date(F.col("at.written_at")).alias("day")).agg(F.max("at").alias("at"))
    until = F.lead("day").over(Window.partitionBy("repository").orderBy("day"))
    valid = daily.withColumn("until", until)
    open_then = docs.select("at", F.inline("findings")).groupBy("at", *FINDING_KEY).agg(F.min("severity").alias("severity"))
    counts = open_then.groupBy("repository", "at", "severity").agg(F.count("*").alias("n")).join(valid, ["repository", "at"])
    change = F.array(F.struct("day", "n", F.lit(1).alias("r")), F.struct(F.col("until").alias("day"), (-F.col("n")).alias("n"), F.lit(-1).alias("r")))
    changes = counts.select("severity", F.inline(change)).where("day is not null").groupBy("severity", "day").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    last_day = covering.agg(F.max(utc_date(F.col("at.written_at")))).first()[0]
    days = Window.partitionBy("severity").orderBy("day")
    levels = changes.select("severity", "day", F.sum("n").over(days).alias("open_findings"), F.sum("r").over(days).alias("repositories"),
                            F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last_day).cast("date")).alias("last"))
    return levels.where("open_findings > 0").select(F.explode(F.sequence("day", "last")).alias("day"), "severity", "open_findings", "repositories")


def covered_findings(files: DataFrame) -> DataFrame:
    """One row for each document and repository it covers, with the repository's findings there."""
    covering = document_facts(files).select(F.explode("covers").alias("repository"), "at", "findings")
    return covering.withColumn("findings", F.expr("filter(findings, f -> f.repository = repository)"))


def _one_per_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("repository", "at").agg(F.min("findings").alias("findings"))


def finding_periods(covered: DataFrame) -> DataFrame:
    """Every period in which a finding was open, from the rows of :func:`covered_findings`.

    A period is a longest series of successive documents covering the repository that all hold
    the finding. It closes with the next such document, and is open (null) without one. Its
    severity is that of its last document.
    """
    order = Window.partitionBy("repository").orderBy("at")
    steps = _one_per_document(covered).select(
        F.row_number().over(order).alias("step"), F.col("at.written_at").alias("at"), F.lead("at.written_at").over(order).alias("next"), "findings")
    seen = steps.select("step", "at", "next", F.inline("findings")).groupBy(*FINDING_KEY, "step", "at", "next").agg(F.min("severity").alias("severity"))
    # steps of one period differ from their rank among the finding's steps by the same number
    series = F.col("step") - F.row_number().over(Window.partitionBy(*FINDING_KEY).orderBy("step"))
    periods = seen.withColumn("series", series).groupBy(*FINDING_KEY, "series").agg(
        F.min("at").alias("opened_at"), F.max(F.struct("step", "next", "severity")).alias("last"), F.count("*").alias("documents"))
    number = F.row_number().over(Window.partitionBy(*FINDING_KEY).orderBy("series")).cast("long")
    return periods.select(*FINDING_KEY, number.alias("period"), "last.severity", "opened_at", F.col("last.next").alias("closed_at"), "documents")


def _newest_revision(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("repository").agg(F.max("revision").alias("revision"))
    return rows.join(newest, ["repository", "revision"], "left_semi").distinct().select(rows.columns)


class FindingHistory:
    """A stored table of finding periods, kept up to date as documents arrive in any order.

    Beside the periods lie the findings of each document, so that a late one corrects earlier
    periods. A batch rewrites only the parts of both tables that hold its repositories, whose
    periods are then replaced as a whole. Adding a batch again changes nothing.
    """

    def __init__(self, folder: str, parts: int = 64):
        self._documents = KeyedTable(f"{folder}/documents", ("repository",), _one_per_document, parts)
        self._periods = KeyedTable(f"{folder}/periods", ("repository",), _newest_revision, parts)

    def add(self, files: DataFrame, revision: int) -> None:
        """Merge documents (path, body, written_at); revisions must not fall from one batch to the next."""
        batch = written(covered_findings(files))
        if batch.isEmpty():
            return
        self._documents.merge(batch)
        stored = self._documents.read(batch.sparkSession, batch.schema, self._documents.parts_of(batch))
        concerned = stored.join(batch.select("repository").distinct(), "repository", "left_semi")
        self._periods.merge(finding_periods(concerned).withColumn("revision", F.lit(revision).cast("long")))

    def read(self, spark: SparkSession) -> DataFrame:
        """The periods as they are now."""
        return self._periods.read(spark, PERIODS).drop("revision")
