"""The operators applied to the tables of a folder, one function per query.

Each function takes the session and a folder with ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm import (
    alignment,
    decontamination,
    fill_in_middle,
    jaccard_join,
    language_id,
    language_model,
    licenses,
    neighbours,
    packing,
    quality,
    token_counts,
    url_filter,
    warc,
)
from scanlake.session import new_work_dir, written
from scanlake.sources.tables import table_path

#: Rules for page urls: host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Documents of at least this quality score are worth keeping.
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the held-out fold, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(5, 0)
    model = quality.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the url rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that state a known license or are its text."""
    return licenses.find_notices(_table(spark, tables_dir, "documents"), licenses.notice_templates(spark))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model that a seventh of them did not train."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(7, 2)
    return language_model.score(docs, language_model.fit(docs.where(~held_out)), held_out)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact and near copies that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken")))


def with_contamination(found: DataFrame) -> DataFrame:
    """Add n_hit and contaminated: whether benchmark passages make up a twentieth of the words."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return with_contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3, 1)
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document as rearranged for filling in its middle, and as put together again."""
    found = fill_in_middle.rearrange(_table(spark, tables_dir, "documents"))
    found = found.withColumn("parts", fill_in_middle.parts(F.col("form"), F.col("arranged")))
    restored = F.coalesce(F.concat("parts.prefix", "parts.middle", "parts.suffix"), "arranged")
    return found.select(
        "doc_id",
        "n",
        "form",
        F.char_length("parts.prefix").cast("long").alias("prefix_chars"),
        F.char_length("parts.middle").cast("long").alias("middle_chars"),
        F.sha2("arranged", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What WARC archives of all pages hold, repeated payloads stored once."""
    folder = new_work_dir(spark, "warc")
    warc.write_pages(warc.with_revisits(_table(spark, tables_dir, "pages")), folder)
    page = warc.page_of("warc_record_id").try_cast("long").alias("page_id")
    response = warc.read_archives(spark, folder, "warc_record_id string, warc_type string, payload binary", {"warc_type": "response"})
    header = "warc_record_id string, warc_type string, warc_refers_to string, warc_payload_digest string, http_headers string"
    revisit = warc.read_archives(spark, folder, header, {"warc_type": "revisit"})
    return response.select(
        page,
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"),
    ).unionByName(
        revisit.select(
            page,
            F.regexp_extract("http_headers", r"(?i)\nContent-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
            F.substring_index("warc_payload_digest", ":", -1).alias("payload_digest"),
            F.col("warc_type").alias("record_type"),
            warc.page_of("warc_refers_to").try_cast("long").alias("refers_to"),
        )
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall into groups in every document, and how usual their links are."""
    ranks_file, model_file = _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model")
    found = alignment.align(_table(spark, tables_dir, "documents"), lambda: (alignment.ByteLevel(ranks_file), alignment.Pieces(model_file)))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = written(found.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), groups, "links"))
    rated = alignment.rate_links(aligned, len(alignment.Pieces(model_file).tokens))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
