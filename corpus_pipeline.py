"""Prepare documents for training a language model, in five stages.

Texts without a recognised language and texts of low quality go, one document of each
group of near copies stays, documents that repeat benchmark items go, and what is left is
packed into training sequences. Each stage works on the written result of the one before
it, so a stopped run loses one stage at most.

``run(spark, tables_dir)`` applies them to ``documents``; ``labels`` and ``benchmark`` lie
in the same folder. All stages but the last return the columns of their input. Each row
stays or goes by its own text, also if others share its doc_id or it has none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm import decontamination, jaccard_join, language_id, packing, quality
from scanlake.llm.queries import GOOD_QUALITY, with_contamination
from scanlake.session import new_work_dir
from scanlake.sources.tables import table_path

#: Likeness to the likeliest language below which a text counts as being in none. Paragraphs in
#: languages of the table have -1.9 and more, those in others -2.1 and less, random letters about -4.
LEAST_LIKENESS = -2.1


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is recognisably in one of the languages of the table."""
    model = language_id.fit(docs)
    return docs.where(language_id.likeness(model, F.col("text")) >= LEAST_LIKENESS)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    model = quality.fit(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality.quality(model, F.col("text")) >= GOOD_QUALITY)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Number the rows; the same rows get the same numbers again if docs is a written table."""
    return docs.withColumn("row_key", F.monotonically_increasing_id())


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, "row_key", "left_anti").drop("row_key")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of exact and near copies, the document with the smallest id."""
    rows = _with_row_key(docs)
    groups = jaccard_join.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "doc_id"), "row_key")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = members.groupBy("component_id").agg(smallest.alias("kept")).select("kept.row_key")
    return _without(rows, members.select("row_key").join(kept, "row_key", "left_anti")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark passages don't make up a twentieth of."""
    rows = _with_row_key(docs)
    found = decontamination.find_passages(rows.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(table_path(tables_dir, "benchmark")))
    contaminated = with_contamination(found).where("contaminated").select(F.col("doc_id").alias("row_key"))
    return _without(rows, contaminated).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", recognised_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages; results of the first ones are written to the shared work folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
