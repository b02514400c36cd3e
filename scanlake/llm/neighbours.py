"""Nearest neighbours of a set of query vectors by inner product.

Queries go out in blocks of a bounded size. Each task multiplies a block with its own
vectors, a few at a time, and keeps the best per query; the tasks' winners meet in a
ranked window. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
VECTOR_BLOCK = 1024


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and rows of the usable vectors, one matrix per length."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        chosen = pa.array(np.flatnonzero(sizes == size))
        rows = vectors.take(chosen).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        usable = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
        yield ids.take(chosen).to_numpy()[usable], rows[usable]


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k first (query, score, id) of each query: highest score, then smallest id."""
    query, score, other = found
    order = np.lexsort((other, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = order[place < k]
    return [query_or_other[kept] for query_or_other in found]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k nearest other vectors.

    Both tables have vec_id and embedding. Nearness is the inner product in double
    precision, ties go to the smaller vec_id, and rows with the query's own id are not
    candidates. Vectors that are null, zero or hold null or non-finite components take no
    part, and only vectors of one length are compared. Of queries that repeat an id, the
    smallest vector counts.
    """
    columns = ["vec_id", F.col("embedding").cast("array<double>").alias("embedding")]
    candidates = vectors.select(columns).dropna()
    asked = queries.select(columns).dropna().groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    names = ["query_id", "score", "vec_id"]

    def search(block: pa.Table):
        whole = block.combine_chunks()
        by_size = {rows.shape[1]: (ids, rows) for ids, rows in _matrices(*(c.combine_chunks() for c in whole.columns))}

        def of_task(batches):
            found = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
            for batch in batches:
                for begin in range(0, batch.num_rows, VECTOR_BLOCK):
                    part = batch.slice(begin, VECTOR_BLOCK)
                    for ids, rows in _matrices(part.column(0), part.column(1)):
                        if not len(ids) or rows.shape[1] not in by_size:
                            continue
                        asked_ids, asked_rows = by_size[rows.shape[1]]
                        scores = asked_rows @ rows.T
                        scores[asked_ids[:, None] == ids] = -np.inf
                        last = max(0, len(ids) - k)
                        floor = np.partition(scores, last, axis=1)[:, last]
                        query, other = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
                        new = [asked_ids[query], scores[query, other], ids[other]]
                        found = _best([np.concatenate(pair) for pair in zip(found, new, strict=True)], k)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names)

        return candidates.mapInArrow(of_task, "query_id long, score double, vec_id long")

    parts = [search(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()) for b in range(blocks)]
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
