"""Quality classifier: labelled neighbours in a latent-semantic space vote.

A text becomes a weighted vector of hashed character n-grams and of the characters in
words that repeat the word before them, projected on the leading singular directions of
the labelled sample. Cosines between a block of texts and all
labelled vectors are one exact matrix product; the nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.ngrams import code_points, gram_buckets

LONGEST_GRAM = 3
BUCKET_BITS = 11
DIMENSIONS = 64
BLOCK = 512


def _features(text: str | None) -> np.ndarray:
    """Counts per bucket of n-grams; the last place counts those in repeated words."""
    counts = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    for buckets in gram_buckets(code_points(text or ""), LONGEST_GRAM, BUCKET_BITS):
        counts[:-1] += np.bincount(buckets, minlength=len(counts) - 1)
    words = (text or "").split()
    counts[-1] = LONGEST_GRAM * sum(len(a) for a, b in pairwise(words) if a == b)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted roots of each row's shares, made in one array: the labelled sample's is large."""
    rows = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    np.sqrt(rows, out=rows)
    rows *= weights
    return rows


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # inverse document frequency of each bucket
    directions: np.ndarray  # (buckets, dimensions)
    neighbours: np.ndarray  # (labelled rows, dimensions), unit length
    labels: np.ndarray  # 0 or 1
    voters: int

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        vectors = self.vectors(counts)
        cosines = vectors @ self.neighbours.T
        voters = min(self.voters, len(self.labels))
        nearest = np.argpartition(-cosines, voters - 1, axis=1)[:, :voters]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0.0).astype(np.float64) ** 8 + 1e-9
        votes = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(vectors.any(axis=1), votes, self.labels.mean())


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = 4096, voters: int = 25) -> QualityModel:
    """Fit on documents (doc_id, text) with labels (doc_id, quality).

    At most ``labelled_rows`` labels are used, drawn by a hash of their id, so what is
    broadcast has a fixed bound. Null labels and ids are left out. Without any labelled
    document every score is 0.5.
    """
    drawn = (
        labels.select("doc_id", F.col("quality").cast("double").alias("quality"))
        .where("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(labelled_rows)
    )

    def featurize(batches):
        for batch in batches:
            packed = [_features(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["counts", "quality"])

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    rows = sample.mapInArrow(featurize, "counts binary, quality double").toArrow().combine_chunks()
    counts = np.frombuffer(b"".join(part.as_buffer() for part in rows["counts"]), np.float32).reshape(-1, (1 << BUCKET_BITS) + 1)
    labels = (rows["quality"].to_numpy() > 0).astype(float)
    del rows
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _weighted(counts, weights)
    del counts
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    directions = directions[:, : -DIMENSIONS - 1 : -1].astype(np.float32)
    return QualityModel(weights, directions, _unit(weighted @ directions), labels, voters)


def quality(model: QualityModel, text: Column) -> Column:
    """Score of a text column from 0 to 1, higher where label 1 is likelier.

    Null texts count as empty; the whole text counts, however long. Empty texts have no
    nearest neighbour and get the share of label 1 among all labelled documents.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts.iloc[i : i + BLOCK] for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([model.score(np.stack([_features(t) for t in b])) for b in blocks] or [[]]))

    return score.asNondeterministic()(text)
