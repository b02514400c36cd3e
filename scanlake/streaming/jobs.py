"""Streaming versions of the ingest and counting jobs.

Sinks are folders of Parquet files:

* append sinks use Spark's file sink, whose commit log makes each batch
  appear exactly once;
* ``foreachBatch`` sinks write each attempt of a micro-batch to a new folder
  ``batch=<id>/attempt=<unique>`` and never delete anything; a batch
  replayed after a failure has the same input (its files are fixed in the
  offset log), so readers keep one committed attempt per batch
  (:func:`read_batches`) and a half-written attempt, which Spark leaves
  uncommitted, is never read;
* running aggregates use update mode and write the changed rows of each
  batch; the current value of a key is its row from the latest batch
  (:func:`latest_values`).

Checkpoint and sink folders must be on shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanlake.operators.history import FindingHistory
from scanlake.operators.parse import (
    grype_ledger,
    grype_rows,
    parsed_grype,
    parsed_sarif,
    sarif_ledger,
    sarif_rows,
)
from scanlake.schemas import FINDING_IDENTITY, REPORT_TABLE

BATCH_COLUMN = "batch"
ATTEMPT_COLUMN = "attempt"


def source_location(path: str) -> tuple[str, str]:
    """(folder, file-name pattern) for a streaming file source.

    A folder is read whole ('*'); a single file is read as its folder filtered
    to that file name.
    """
    if os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, "*"


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    folder, pattern = source_location(path)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def _run(writer, available_now: bool = True, timeout: float | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(
        os.path.join(path, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={attempt}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by a ``foreachBatch`` sink: one committed attempt per batch, with ``batch``."""
    log = spark.read.parquet(path)
    first = log.groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return log.join(first, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(ATTEMPT_COLUMN)


def latest_values(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """Current rows of an update-mode changelog: each key's row from its latest batch."""
    log = read_batches(spark, path)
    value_cols = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def _report_stream(spark, sarif_path, grype_path, max_files):
    sarif = _source(spark, sarif_path, REPORT_TABLE, max_files).withColumn("_kind", F.lit("sarif"))
    grype = _source(spark, grype_path, REPORT_TABLE, max_files).withColumn("_kind", F.lit("grype"))
    return sarif.unionByName(grype)


def _report_findings(reports: DataFrame, run_ts) -> DataFrame:
    s = reports.where(F.col("_kind") == "sarif").drop("_kind")
    g = reports.where(F.col("_kind") == "grype").drop("_kind")
    return sarif_rows(parsed_sarif(s), run_ts).unionByName(grype_rows(parsed_grype(g), run_ts))


def incremental_report_ingest(spark: SparkSession, sarif_path: str, grype_path: str, run_ts,
                              sink_dir: str, checkpoint_dir: str, max_files: int | None = None,
                              available_now: bool = True):
    """Append the findings of newly landed reports to ``sink_dir/findings``.

    Unreadable reports add a 'failed' row to ``sink_dir/ledger`` and no
    findings. The checkpoint records processed files, so a restart resumes
    with the reports not yet processed; the end state equals one batch
    build over all reports.
    """
    findings_dir = os.path.join(sink_dir, "findings")
    ledger_dir = os.path.join(sink_dir, "ledger")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            s = parsed_sarif(batch.where(F.col("_kind") == "sarif"))
            g = parsed_grype(batch.where(F.col("_kind") == "grype"))
            _write_batch(sarif_rows(s, run_ts).unionByName(grype_rows(g, run_ts)), findings_dir, batch_id)
            ledger = sarif_ledger(s).unionByName(grype_ledger(g))
            _write_batch(ledger.where(F.col("status") == "failed"), ledger_dir, batch_id)
        finally:
            batch.unpersist()

    stream = _report_stream(spark, sarif_path, grype_path, max_files)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def ingested_findings(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The findings appended so far by :func:`incremental_report_ingest`."""
    return read_batches(spark, os.path.join(sink_dir, "findings")).drop(BATCH_COLUMN)


def streaming_severity_counts(spark: SparkSession, sarif_path: str, grype_path: str, sink_dir: str,
                              checkpoint_dir: str, max_files: int | None = None,
                              available_now: bool = True, run_ts="1970-01-01T00:00:00Z"):
    """Keep running finding counts per (source tool, severity) while reports land.

    The aggregate's state lives in the checkpoint, so a restart neither
    loses nor double-counts a report. Changed counts are written per batch.
    """
    findings = _report_findings(_report_stream(spark, sarif_path, grype_path, max_files), run_ts)
    counts = findings.groupBy("source_tool", "severity").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _write_batch(df, sink_dir, bid))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def severity_count_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_values(sink_dir, spark, ["source_tool", "severity"])


def hourly_step_outcomes_stream(spark: SparkSession, ledger_path: str, ledger_schema: StructType,
                                sink_dir: str, checkpoint_dir: str, max_files: int | None = None,
                                available_now: bool = True):
    """Count step outcomes per UTC hour of recording, step and status as ledger rows stream in.

    There is no watermark: a row arriving any time later still updates its
    hour, so no row is dropped as too late. Hour windows are few per key,
    and their state is kept in the checkpoint.
    """
    rows = _source(spark, ledger_path, ledger_schema, max_files)
    counts = rows.groupBy(F.window("recorded_at", "1 hour").start.alias("window_start"),
                          "step_name", "status").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _write_batch(df, sink_dir, bid))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def hourly_outcome_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_values(sink_dir, spark, ["window_start", "step_name", "status"])


def export_stream_dedup(spark: SparkSession, exports_path: str, exports_schema: StructType,
                        sink_dir: str, checkpoint_dir: str, max_files: int | None = None,
                        available_now: bool = True):
    """Emit each distinct exported finding once to an append-only sink.

    The eleven identity fields (nulls equal) are the deduplication key; the
    set of keys seen is kept in the state store across batches and restarts,
    so later copies are dropped whatever batch they arrive in.
    """
    rows = _source(spark, exports_path, exports_schema, max_files)
    distinct = rows.select(*FINDING_IDENTITY).dropDuplicates(list(FINDING_IDENTITY))
    writer = (distinct.writeStream.outputMode("append").format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)


def finding_history_stream(spark: SparkSession, files_path: str, files_schema: StructType, table_dir: str,
                           checkpoint_dir: str, max_files: int | None = None, available_now: bool = True):
    """Keep the table of finding periods in ``table_dir`` up to date as exported documents land.

    Batches may come late or out of order. One that a stop interrupts is added again on restart,
    which changes nothing that it had already written.
    """
    history = FindingHistory(table_dir)
    writer = (_source(spark, files_path, files_schema, max_files).writeStream
              .foreachBatch(lambda df, batch_id: history.add(df, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, available_now)
