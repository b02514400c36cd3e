"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark; the matrix of log-probabilities
(languages x buckets) goes to every executor, where numpy sums its rows over the
n-grams of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.ngrams import code_points, gram_buckets

UNDETERMINED = "und"
LONGEST_GRAM = 3
BUCKET_BITS = 15

#: ASCII code points as they count for a language: letters in lower case, all else a space.
_LETTERS = np.array([ord(c.lower()) if c.isalpha() else 32 for c in map(chr, range(128))], np.uint32)


def _letter_codes(text: str) -> np.ndarray:
    """The text in lower case, with runs of ASCII non-letters as one space."""
    codes = code_points(text.lower())
    codes = np.where(codes < 128, _LETTERS[np.minimum(codes, 127)], codes)
    blank = codes == 32
    return codes[~(blank & np.concatenate([[True], blank[:-1]]))]


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # (buckets, languages), float32
    typical: np.ndarray  # mean log-probability of an n-gram in the training texts of each language

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        total = self._totals(text)[0]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())

    def likeness(self, text: str | None) -> float:
        """Mean log-probability of the text's n-grams less what is typical of its likeliest language."""
        if not self.languages or not _has_letter(text):
            return -np.inf
        total, grams = self._totals(text)
        best = int(total.argmax())
        return float(total[best] / grams - self.typical[best])

    def _totals(self, text: str) -> tuple[np.ndarray, int]:
        """Log-probability of the text in each language, and its number of n-grams."""
        total, grams = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(_letter_codes(text), LONGEST_GRAM, BUCKET_BITS):
            total += self.log_probability.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            grams += len(buckets)
        return total, grams


def fit(training: DataFrame, rows_per_language: int = 20_000) -> LanguageModel:
    """Fit on rows of (text, lang); rows with a null in either are left out.

    Of a language with more than ``rows_per_language`` rows, a sample of about that
    many is used, chosen by a hash of the text. No usable rows give a model that
    answers ``und`` to everything.
    """
    rows = training.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    large = {lang: rows_per_language / n for lang, n in sizes.items() if n > rows_per_language}
    if large:
        share = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
        rows = rows.where(drawn < F.coalesce(share[F.col("lang")], F.lit(1.0)))

    def count_grams(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                own = counts.setdefault(lang.as_py(), np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in gram_buckets(_letter_codes(text.as_py()), LONGEST_GRAM, BUCKET_BITS):
                    own += np.bincount(buckets, minlength=len(own))
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], ["lang", "bucket", "n"]
            )

    counted = rows.mapInArrow(count_grams, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(sizes)
    counts = np.ones((1 << BUCKET_BITS, len(languages)))
    counts[table["bucket"], table["lang"].map(languages.index)] += table["n"]
    share = counts / counts.sum(axis=0)
    seen = (counts - 1) / np.maximum((counts - 1).sum(axis=0), 1)
    return LanguageModel(languages, np.log(share).astype(np.float32), (seen * np.log(share)).sum(axis=0))


def language(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of a text column: the likeliest language and its posterior.

    Null texts and texts without a letter give ``und`` with score 0. Whole texts count,
    however long.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()(text)


def likeness(model: LanguageModel, text: Column) -> Column:
    """How well a text column fits its likeliest language: about 0 for texts like the training's, less for others.

    Unlike the posterior, it doesn't depend on the length. Null texts and texts without a
    letter give minus infinity.
    """

    @F.pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([model.likeness(t) for t in texts], dtype="float64")

    return measure.asNondeterministic()(text)
