"""Score texts with a word bigram model smoothed by deleted interpolation.

Every word and every pair of neighbouring words of the training texts is counted, under a
64-bit key. Maximum-likelihood bigram, unigram and uniform estimates are mixed with
weights that depend on how frequent the context is; expectation-maximisation learns them
from a part of the texts left out of those estimates.

The counts lie in slices of the range of keys, sorted. Groups of documents ask each slice for
the counts of the words and pairs that they hold, each once, however often it occurs. Pairs
of frequent words have keys from a small range, which take less room when sorted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.session import written

DELETED_SHARE = 10
ROUNDS = 50
GROUP_BYTES = 8_000_000
COUNTED_TOGETHER = 4_000_000
STEPS_PER_OCTAVE = 8
OFTEN = 8
FREQUENT_BITS = 17

#: Ends every text. It can't be a word, as words hold no white space.
END = b"\n"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(1)
_FREQUENT = np.uint64(1 << 63)
_FREQUENT_PAIRS = 1 << 2 * FREQUENT_BITS


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end."""
    return [*(text or "").encode().lower().split(), END]


def _word_keys(text: str | None) -> np.ndarray:
    """Even hashes below 2**63, one for each word."""
    words = words_of(text)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)  # Spark gives all workers one hash seed
    return hashes >> np.uint64(1) & ~_PAIR


def _keys(texts: pa.ChunkedArray | list, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, keys of all words, and keys of each with the word before it.

    A text starts as if another had just ended. A pair has an odd hash below 2**63, or if
    both words are in the sorted keys ``frequent``, 2**63 and a number made of their places.
    """
    parts = [_word_keys(text.as_py()) for text in texts]
    lengths = np.array(list(map(len, parts)), np.int64)
    own = np.concatenate([np.empty(0, np.uint64), *parts])
    pairs = (_before(own, lengths) * _FACTOR + own) & ~_FREQUENT | _PAIR
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1).astype(np.uint64)
        known = frequent[place] == own
        both = np.flatnonzero(known & _before(known, lengths))
        number = _before(place, lengths)[both] << np.uint64(FREQUENT_BITS) | place[both]
        # an odd factor spreads the numbers evenly and keeps them distinct
        pairs[both] = number * _FACTOR & np.uint64(_FREQUENT_PAIRS - 1) | _FREQUENT
    return lengths, own, pairs


def _before(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The value before each one; before the first of a text stands its last, that of the end."""
    ends = np.cumsum(lengths)
    before = np.roll(values, 1)
    before[ends - lengths] = values[ends - 1]
    return before


def _packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes of the numbers, then all second ones, as far as they go: this compresses well."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: np.ndarray) -> np.ndarray:
    parts = data[1:].reshape(data[0], -1)
    whole = np.zeros((parts.shape[1], 8), np.uint8)
    whole[:, : data[0]] = parts.T
    return whole.view("<u8").ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys: the first one, then the gaps."""
    return keys[:1].astype("<u8").tobytes() + _packed(np.diff(keys)) if len(keys) else b""


def _unpacked_keys(data: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([data[:8].view("<u8"), _unpacked(data[8:])]), dtype=np.uint64) if len(data) else np.empty(0, np.uint64)


def _bytes(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint8) for value in column]


def _sliced(keys: np.ndarray, values: np.ndarray, slices: int) -> list[np.ndarray]:
    """``values`` of sorted keys, cut where each slice begins: half of the slices are for pairs of frequent words."""
    half = slices // 2
    edges = [(i << 63) // half for i in range(1, half)] + [(1 << 63) + i * _FREQUENT_PAIRS // half for i in range(half)]
    return np.split(values, np.searchsorted(keys, np.array(edges, np.uint64)))


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Sorted keys of the most frequent words. They decide how much room counts take, not what is counted."""

    def count(batches):
        held, size = [], 0

        def rows():
            keys, times = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys[times >= OFTEN].view(np.int64)), pa.array(times[times >= OFTEN])], ["key", "times"])

        for batch in batches:
            for text in batch.column(0):
                held.append(_word_keys(text.as_py()))
                size += len(held[-1])
                if size > COUNTED_TOGETHER:
                    yield rows()
                    held, size = [], 0
        yield rows()

    counted = texts.select("text").mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    top = counted.orderBy(F.desc("times"), "key").limit(1 << FREQUENT_BITS).select("key").toArrow()
    return np.sort(top["key"].to_numpy()).view(np.uint64)


def _groups(texts: DataFrame) -> int:
    return (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1


def _count(texts: DataFrame, slices: int, frequent: np.ndarray) -> DataFrame:
    """Counts of all words and pairs of ``texts`` (text, deleted), two rows for each slice.

    One has every key with its count. The other, ``kept``, has the keys of deleted texts
    with their counts in the rest. tokens and words are sums over the whole slice.
    """

    def count(batches):
        held, size = {False: [], True: []}, 0

        def rows():
            for deleted, parts in held.items():
                keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *parts]), return_counts=True)
                columns = [map(_packed_keys, _sliced(keys, keys, slices)), map(_packed, _sliced(keys, counts, slices))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(slices), pa.int32()), pa.array([deleted] * slices), *(pa.array(c, pa.binary()) for c in columns)],
                    ["slice", "deleted", "keys", "counts"],
                )
                parts.clear()

        for batch in batches:
            for text, deleted in zip(batch.column(0), batch.column(1), strict=True):
                _, own, pairs = _keys([text], frequent)
                held[deleted.as_py()] += [own, pairs]
                size += 2 * len(own)
                if size > COUNTED_TOGETHER:
                    yield from rows()
                    size = 0
        yield from rows()

    def merge(table: pa.Table) -> pa.Table:
        parts = list(map(_unpacked_keys, _bytes(table["keys"])))
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.concatenate(list(map(_unpacked, _bytes(table["counts"]))))
        deleted = np.repeat(table["deleted"].to_numpy(), list(map(len, parts)))
        every = np.bincount(place, counts, len(keys)).astype(np.int64)
        left_out = np.bincount(place[deleted], counts[deleted], len(keys)).astype(np.int64)
        asked, is_word = left_out > 0, (keys & _PAIR == 0) & (keys < _FREQUENT)
        kept = every - left_out
        return pa.table(
            {
                "slice": pa.array([table["slice"][0].as_py()] * 2, pa.int32()),
                "kept": [False, True],
                "keys": [_packed_keys(keys), _packed_keys(keys[asked])],
                "counts": [_packed(every), _packed(kept[asked])],
                "tokens": [every[is_word].sum(), kept[is_word].sum()],
                "words": [np.count_nonzero(is_word), np.count_nonzero(kept[is_word])],
            }
        )

    parts = texts.mapInArrow(count, "slice int, deleted boolean, keys binary, counts binary")
    return parts.groupBy("slice").applyInArrow(merge, "slice int, kept boolean, keys binary, counts binary, tokens long, words long")


def _with_counts(
    docs: DataFrame, known: DataFrame, slices: int, frequent: np.ndarray, use: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """``use(rows, lengths, context, word, pair)`` for groups of the rows of ``docs``, which have a text.

    The arrays hold, for each word of all texts one after the other, how often ``known``
    has the word before it, the word itself and the two together; lengths are those of the texts.
    """
    grouped = docs.withColumn("part", F.pmod(F.xxhash64(*docs.columns), F.lit(_groups(docs))))

    def ask(rows: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate(_keys(rows["text"], frequent)[1:]), return_counts=True)[0]  # sorts, which is faster than hashing
        wanted = list(map(_packed_keys, _sliced(keys, keys, slices)))
        return pa.table({"slice": pa.array(range(slices), pa.int32()), "part": [rows["part"][0].as_py()] * slices, "wanted": wanted})

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.empty(0, np.uint64), *map(_unpacked_keys, _bytes(table["keys"]))])
        counts = np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, _bytes(table["counts"]))])
        found = []
        for wanted in map(_unpacked_keys, _bytes(asked["wanted"])):
            place = np.searchsorted(keys, wanted)
            place[place == len(keys)] = 0
            found.append(_packed(np.where(keys[place] == wanted, counts[place], 0) if len(keys) else np.zeros(len(wanted))))
        return pa.table({"slice": asked["slice"], "part": asked["part"], "found": pa.array(found, pa.binary())})

    def apply(rows: pa.Table, answers: pa.Table) -> pa.Table:
        lengths, *keys = _keys(rows["text"], frequent)
        place = np.unique(np.concatenate(keys), return_inverse=True)[1]
        counts = np.concatenate(list(map(_unpacked, _bytes(answers.sort_by("slice")["found"])))).astype(np.int64)
        word, pair = np.split(counts[place], 2)
        return use(rows, lengths, _before(word, lengths), word, pair)

    asked = grouped.groupBy("part").applyInArrow(ask, "slice int, part long, wanted binary")
    table = known.select("slice", "keys", "counts")
    answers = asked.groupBy("slice").cogroup(table.groupBy("slice")).applyInArrow(answer, "slice int, part long, found binary")
    return grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(apply, schema)


def _estimates(context: np.ndarray, word: np.ndarray, pair: np.ndarray, tokens: int, words: int) -> np.ndarray:
    """Bigram, unigram and uniform probabilities, with one more word for the unseen.

    What has no counts falls back on the uniform.
    """
    uniform = np.full(len(word), 1 / (words + 1))
    return np.stack([np.where(context > 0, pair / np.maximum(context, 1), uniform), word / tokens if tokens else uniform, uniform])


def _buckets(context: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(context + 1)).astype(np.int64)


def mixture_weights(buckets: np.ndarray, estimates: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of (bigram, unigram, uniform) for each bucket of log2 context frequency.

    They maximise the likelihood of words that have these estimates (a row for each kind)
    and occur so many times.
    """
    weights = np.full((64, 3), 1 / 3)
    for bucket in np.unique(buckets).tolist():
        parts, counts = estimates[:, buckets == bucket], times[buckets == bucket]
        for _ in range(ROUNDS):
            share = weights[bucket, :, None] * parts
            weights[bucket] = (share / share.sum(axis=0) * counts).sum(axis=1) / counts.sum()
    return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame  # slice, keys, counts: every word and pair of the training texts
    slices: int
    frequent: np.ndarray  # keys of words whose pairs have keys of their own range
    tokens: int
    words: int
    weights: np.ndarray  # (bucket of the context's frequency, kind of estimate)


def fit(training: DataFrame) -> LanguageModel:
    """Learn from the texts of ``training`` (text); null texts count as empty.

    The counts are written to the shared work folder, as scoring reads them again.
    """
    deleted = F.pmod(F.xxhash64("text"), F.lit(DELETED_SHARE)) == 0
    texts = training.select("text", deleted.alias("deleted"))
    slices, frequent = 2 * (_groups(texts) // 2 + 1), _frequent_words(texts)
    counts = written(_count(texts, slices, frequent))
    sums = {r.kept: r for r in counts.groupBy("kept").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect()}
    tokens, words = (sums[False].tokens, sums[False].words) if sums else (0, 0)
    kept_tokens, kept_words = (sums[True].tokens, sums[True].words) if sums else (0, 0)

    def steps(rows, lengths, context, word, pair) -> pa.Table:
        """How often each combination of estimates occurs, to an eighth of a power of two."""
        estimates = _estimates(context, word, pair, kept_tokens, kept_words)[:2]
        rounded = np.round(np.log2(np.maximum(estimates, 2.0**-100)) * STEPS_PER_OCTAVE).astype(np.int64)
        times = np.repeat(rows["times"].to_numpy(), lengths)
        cells, place = np.unique(np.stack([_buckets(context), *rounded]), axis=1, return_inverse=True)
        return pa.table([*cells, np.bincount(place.ravel(), times).astype(np.int64)], ["bucket", "bigram", "unigram", "times"])

    left_out = texts.where("deleted").groupBy("text").agg(F.count("*").alias("times"))
    seen = _with_counts(left_out, counts.where("kept"), slices, frequent, steps, "bucket long, bigram long, unigram long, times long")
    cells = seen.groupBy("bucket", "bigram", "unigram").agg(F.sum("times").alias("times")).toArrow()
    bucket, bigram, unigram, times = (c.to_numpy() for c in cells.columns)
    estimates = np.stack([2.0 ** (bigram / STEPS_PER_OCTAVE), 2.0 ** (unigram / STEPS_PER_OCTAVE), np.full(len(times), 1 / (kept_words + 1))])
    return LanguageModel(counts.where("not kept"), slices, frequent, tokens, words, mixture_weights(bucket, estimates, times))


def score(docs: DataFrame, model: LanguageModel, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score per document.

    base_score is the log10 probability under add-one smoothed word counts with one more
    word for the unseen, score that of the mixed model. Each text (null: empty) ends with
    one end token. Rows that repeat a doc_id stay separate.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens, words, weights = model.tokens, model.words, model.weights

    def total(rows, lengths, context, word, pair) -> pa.Table:
        starts = np.cumsum(lengths) - lengths
        mixed = (weights[_buckets(context)].T * _estimates(context, word, pair, tokens, words)).sum(axis=0)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(lengths), tokens, np.int64),
                "base_score": np.add.reduceat(np.log10((word + 1) / (tokens + words + 1)), starts),
                "score": np.add.reduceat(np.log10(mixed), starts),
            }
        )

    return _with_counts(
        docs.select("doc_id", held_out.alias("held_out"), "text"),
        model.counts,
        model.slices,
        model.frequent,
        total,
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
