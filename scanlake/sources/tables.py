"""Read the project's Parquet tables from a folder holding ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "repo_manifest",
    "checkout_files",
    "scan_runs",
    "step_ledger",
    "sarif_reports",
    "grype_reports",
    "syft_outputs",
    "finding_exports",
    "sbom_history",
    "dataset_files",
    "advisories",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Tables whose rows carry whole report files: parsing them is CPU-heavy.
REPORT_TABLES = ("sarif_reports", "grype_reports", "syft_outputs")


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when it has fewer partitions.

    A few large report files can arrive as one or two input splits; parsing
    them is CPU-bound, so spreading the rows first keeps every core busy. A
    table that already has enough splits is left as it is.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input splits
        return df
    return df.repartition(target) if current < target else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame. Column pruning and filters reach the Parquet scan.

    Report tables are spread over the available cores before parsing.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread_partitions(df) if name in REPORT_TABLES else df
