"""Findings datasets: load with a column check, and write for hand-over.

The hand-over format is three tables (findings, steps, a one-row summary) plus
one JSON envelope ``{"vulnerabilities": [...], "summary": {"step_results":
[...], ...}}`` with explicit nulls. The envelope is written in parallel as ordered
part files whose concatenation, in part order, is the document: every row is
one line of JSON, and the header, separators and footer are lines of their
own. ``read_envelope`` reads the folder back in parallel; ``read_envelope_text``
joins the parts for a consumer that needs a single file.
"""

from __future__ import annotations

import glob
import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from scanlake.functions.jsondoc import parse_array, parse_object
from scanlake.schemas import DATASET_FIELDS, STEP_FIELDS

REQUIRED_COLUMNS = tuple(DATASET_FIELDS)


class MissingColumnsError(ValueError):
    """A findings dataset lacks required columns."""

    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__("findings dataset is missing required columns: " + ", ".join(self.missing))


def check_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Raise :class:`MissingColumnsError` naming every required column ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def dataset_load(findings: DataFrame) -> DataFrame:
    """Check the required columns, then type ``detected_at`` as a UTC instant.

    Text columns are copied unchanged; a detection time that does not parse
    becomes null. Fails before planning any work if columns are missing.
    """
    check_columns(findings)
    return findings.withColumn("detected_at", F.col("detected_at").try_cast("timestamp"))


_FINDING_STRUCT = StructType([StructField(c, StringType()) for c in DATASET_FIELDS])
_STEP_STRUCT = StructType([StructField(c, StringType()) for c in STEP_FIELDS])
_SUMMARY_STRUCT = StructType([
    StructField("step_results", ArrayType(_STEP_STRUCT)),
    StructField("repos_processed", LongType()), StructField("repos_failed", LongType()),
    StructField("total_vulnerabilities", LongType()),
    StructField("started_at", StringType()), StructField("finished_at", StringType())])
# One schema for both file shapes: an envelope gives one row with
# ``vulnerabilities``; a bare array of findings gives one row per finding.
_FILE_SCHEMA = StructType(
    [StructField("vulnerabilities", ArrayType(_FINDING_STRUCT)), StructField("summary", _SUMMARY_STRUCT)]
    + list(_FINDING_STRUCT.fields))


def read_dataset_json(spark: SparkSession, path: str) -> DataFrame:
    """Findings from dataset JSON files, envelope or bare array, with the file name."""
    raw = spark.read.schema(_FILE_SCHEMA).option("multiLine", True).json(path).withColumn(
        "dataset_file", F.col("_metadata.file_path"))
    from_env = raw.where(F.col("vulnerabilities").isNotNull()).select(
        "dataset_file", F.inline("vulnerabilities"))
    bare = raw.where(F.col("vulnerabilities").isNull() & F.col("summary").isNull()).select(
        "dataset_file", *DATASET_FIELDS)
    return from_env.unionByName(bare)


class Dataset(NamedTuple):
    """A findings dataset: its findings, scan steps and run summary."""

    findings: DataFrame
    steps: DataFrame
    summary: DataFrame


_DOCUMENT = StructType([StructField("vulnerabilities", ArrayType(_FINDING_STRUCT)), StructField("summary", _SUMMARY_STRUCT)])


def parsed_datasets(files: DataFrame, *carry: str) -> DataFrame:
    """``path`` and the parsed ``vulnerabilities`` and ``summary`` of each document in ``body``.

    A document is one JSON object with a list of vulnerabilities, or a bare array of
    findings. For any other text ``vulnerabilities`` is null. ``carry`` names further columns
    of ``files`` to keep.
    """
    doc = files.select("path", *carry, parse_object("body", _DOCUMENT).alias("doc"), parse_array("body", _FINDING_STRUCT).alias("bare"))
    listed = F.col("doc.vulnerabilities")
    return doc.select("path", *carry, F.coalesce(listed, "bare").alias("vulnerabilities"),
                      F.when(listed.isNotNull(), F.col("doc.summary")).alias("summary"))


def utc_date(ts_col) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / 86_400_000_000).cast("int"))


def iso_text(ts_col) -> F.Column:
    """ISO-8601 UTC text ending in '+00:00', microseconds only when non-zero.

    Built from the epoch microseconds, so the session time zone does not
    change the text.
    """
    micros = F.unix_micros(ts_col)
    day_micros = F.pmod(micros, F.lit(86_400_000_000))
    secs = F.floor(day_micros / 1_000_000)
    frac = F.pmod(micros, F.lit(1_000_000))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                        two(F.pmod(secs, F.lit(60))))
    return F.when(ts_col.isNull(), F.lit(None)).otherwise(F.concat(
        F.date_format(utc_date(ts_col), "yyyy-MM-dd"), F.lit("T"), clock,
        F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))),
        F.lit("+00:00")))


def _json_lines(rows: DataFrame, section: int, cols: list[str]) -> DataFrame:
    """JSON text of each row, comma-prefixed except the first (by ``position``)."""
    js = F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timeZone": "UTC"})
    return rows.select(F.lit(section).alias("section"), F.col("position").alias("pos"),
                       F.when(F.col("position") == 1, js).otherwise(F.concat(F.lit(","), js))
                       .alias("value"))


def write_envelope(findings: DataFrame, steps: DataFrame, summary: DataFrame, out_dir: str) -> None:
    """Write the JSON envelope as ordered part files (UTF-8, explicit nulls).

    ``findings`` and ``steps`` carry a 1-based ``position``; ``summary`` is one
    row. Lines are range-sorted by (section, position), so part files follow
    document order.
    """
    spark = findings.sparkSession
    fixed = spark.createDataFrame(
        [(0, 0, '{"vulnerabilities":['), (2, 0, '],"summary":{"step_results":['), (4, 0, "],"), (6, 0, "}}")],
        "section int, pos long, value string")
    totals = F.to_json(F.struct(*summary.columns), {"ignoreNullFields": "false", "timeZone": "UTC"})
    members = summary.select(F.lit(5).alias("section"), F.lit(0).cast("long").alias("pos"),
                             F.regexp_replace(totals, r"^\{|\}$", "").alias("value"))
    lines = (fixed.unionByName(_json_lines(findings, 1, DATASET_FIELDS))
             .unionByName(_json_lines(steps, 3, STEP_FIELDS))
             .unionByName(members))
    lines.orderBy("section", "pos").select("value").write.mode("errorifexists").option(
        "encoding", "UTF-8").text(out_dir)


def read_envelope(spark: SparkSession, out_dir: str) -> Dataset:
    """Findings, steps and summary of a folder written by :func:`write_envelope`.

    Every row is a line of its own, told by its first field, so parts are read in parallel.
    """
    lines = spark.read.text(out_dir)

    def rows(first_field: str, text: Column, schema: StructType) -> DataFrame:
        own = lines.where(F.col("value").rlike(rf'^,?\{{?"{first_field}":'))
        return own.select(F.from_json(text, schema).alias("row")).select("row.*")

    element = F.regexp_replace("value", "^,", "")
    totals = StructType([f for f in _SUMMARY_STRUCT if f.name != "step_results"])
    return Dataset(rows(DATASET_FIELDS[0], element, _FINDING_STRUCT), rows(STEP_FIELDS[0], element, _STEP_STRUCT),
                   rows("repos_processed", F.concat(F.lit("{"), "value", F.lit("}")), totals))


def read_envelope_text(out_dir: str) -> str:
    """The envelope document written by :func:`write_envelope` (part files in order)."""
    parts = sorted(glob.glob(os.path.join(out_dir, "part-*")), key=lambda p: int(os.path.basename(p).split("-")[1]))
    chunks = []
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            chunks.append(fh.read())
    return "".join(chunks)
