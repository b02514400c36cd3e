"""Streaming jobs: files land in two waves with a restart between; the end state equals batch."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scanlake.operators import parse
from scanlake.schemas import FINDING_IDENTITY
from scanlake.sources.tables import read_table
from scanlake.streaming import jobs as stream
from tests.compare import normalize_rows
from tests.conftest import data_root

RUN_TS = "2026-08-01 00:00:00"
SIZE = "sf0.01"


def _tables():
    return os.path.join(data_root(), SIZE)


def _land(table: str, folder: str, parts: int, order: str) -> list[list[str]]:
    """Write ``table`` as ``parts`` files in ``order``; return the files in two waves."""
    df = pd.read_parquet(os.path.join(_tables(), f"{table}.parquet")).sort_values(order)
    os.makedirs(folder, exist_ok=True)
    staged = os.path.join(folder, "..", f"staged-{table}")
    os.makedirs(staged, exist_ok=True)
    files = []
    size = -(-len(df) // parts)
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        df.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(staged, name), index=False)
        files.append(name)
    half = parts // 2
    return [[os.path.join(staged, f) for f in files[:half]], [os.path.join(staged, f) for f in files[half:]]]


def _move(files, folder):
    for f in files:
        os.replace(f, os.path.join(folder, os.path.basename(f)))


def _rows(df):
    return normalize_rows(tuple(r) for r in df.collect())


def test_incremental_ingest_restarts_without_loss_or_repeats(spark, tmp_dir):
    land_s, land_g = os.path.join(tmp_dir, "sarif"), os.path.join(tmp_dir, "grype")
    ws = _land("sarif_reports", land_s, 6, "landed_at")
    wg = _land("grype_reports", land_g, 6, "landed_at")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    _move(ws[0], land_s)
    _move(wg[0], land_g)
    stream.incremental_report_ingest(spark, land_s, land_g, RUN_TS, sink, ckpt, max_files=1)
    first = stream.ingested_findings(spark, sink).count()
    _move(ws[1], land_s)
    _move(wg[1], land_g)
    for _ in range(2):  # a second restart with nothing new adds nothing
        stream.incremental_report_ingest(spark, land_s, land_g, RUN_TS, sink, ckpt, max_files=2)
    got = stream.ingested_findings(spark, sink)
    batch = parse.report_findings(read_table(spark, _tables(), "sarif_reports"),
                                  read_table(spark, _tables(), "grype_reports"), RUN_TS)
    assert 0 < first < got.count()
    assert _rows(got.select(*batch.columns)) == _rows(batch)
    failed = stream.read_batches(spark, os.path.join(sink, "ledger"))
    want_failed = parse.ingest_ledger(read_table(spark, _tables(), "sarif_reports"),
                                      read_table(spark, _tables(), "grype_reports"),
                                      read_table(spark, _tables(), "syft_outputs")).where(
        (F.col("status") == "failed") & (F.col("step_name") != "syft"))
    assert failed.count() == want_failed.count()


def test_streaming_severity_counts_end_equal_to_batch(spark, tmp_dir):
    land_s, land_g = os.path.join(tmp_dir, "sarif"), os.path.join(tmp_dir, "grype")
    ws = _land("sarif_reports", land_s, 4, "landed_at")
    wg = _land("grype_reports", land_g, 4, "landed_at")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    _move(ws[0], land_s)
    _move(wg[0], land_g)
    stream.streaming_severity_counts(spark, land_s, land_g, sink, ckpt, max_files=1)
    _move(ws[1], land_s)
    _move(wg[1], land_g)
    stream.streaming_severity_counts(spark, land_s, land_g, sink, ckpt, max_files=1)
    stream.streaming_severity_counts(spark, land_s, land_g, sink, ckpt, max_files=1)
    got = stream.severity_count_view(spark, sink)
    batch = parse.report_findings(read_table(spark, _tables(), "sarif_reports"),
                                  read_table(spark, _tables(), "grype_reports"), RUN_TS).groupBy(
        "source_tool", "severity").agg(F.count("*").alias("n"))
    assert _rows(got) == _rows(batch)


def test_hourly_step_outcomes_count_late_rows(spark, tmp_dir):
    land = os.path.join(tmp_dir, "ledger")
    # arrival order is not recording order: late rows land after later hours
    waves = _land("step_ledger", land, 6, "run_id")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    schema = read_table(spark, _tables(), "step_ledger").schema
    for w in waves:
        _move(w, land)
        stream.hourly_step_outcomes_stream(spark, land, schema, sink, ckpt, max_files=1)
    got = stream.hourly_outcome_view(spark, sink)
    batch = read_table(spark, _tables(), "step_ledger").groupBy(
        F.date_trunc("hour", "recorded_at").alias("window_start"), "step_name", "status").agg(
        F.count("*").alias("n"))
    assert _rows(got) == _rows(batch)


def test_export_stream_emits_each_finding_once(spark, tmp_dir):
    land = os.path.join(tmp_dir, "exports")
    waves = _land("finding_exports", land, 6, "dataset_file")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    schema = read_table(spark, _tables(), "finding_exports").schema
    for w in reversed(waves):  # files in any order
        _move(w, land)
        stream.export_stream_dedup(spark, land, schema, sink, ckpt, max_files=1)
    got = spark.read.parquet(sink)
    batch = read_table(spark, _tables(), "finding_exports").select(*FINDING_IDENTITY).distinct()
    assert got.count() == batch.count()
    assert _rows(got) == _rows(batch)


def test_a_replayed_batch_is_read_once(spark, tmp_dir):
    from scanlake.streaming.jobs import _write_batch

    sink = os.path.join(tmp_dir, "sink")
    # made-up rows standing for one micro-batch written twice, as after a crash before the commit
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    _write_batch(rows, sink, 0)
    _write_batch(rows, sink, 0)
    _write_batch(rows.limit(1), sink, 1)
    got = sorted(tuple(r) for r in stream.read_batches(spark, sink).select("k", "n", "batch").collect())
    assert got == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)]
