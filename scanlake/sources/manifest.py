"""Read the repository list from a JSON manifest file.

The manifest is one JSON document ``{"repositories": [{"url": ..., "path": ...}, ...]}``.
A document without the ``repositories`` key gives no rows; a missing file is
an error (Spark's ``PATH_NOT_FOUND``). The rows have the ``repo_manifest``
table's shape, so ``operators.ledger.manifest_load`` and the resume and
coverage reports run on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType([
    StructField("repositories", ArrayType(StructType([
        StructField("url", StringType()), StructField("path", StringType())]))),
])


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """(url, path) rows of the manifest file(s) at ``path``, one per listed entry."""
    doc = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.inline_outer("repositories")).where(
        F.col("url").isNotNull() | F.col("path").isNotNull())
