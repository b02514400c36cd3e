"""Find passages of benchmark texts inside training documents.

Each task turns its documents into shards of word numbers and builds an FM-index per
shard: a suffix array by prefix doubling, the Burrows-Wheeler transform in a wavelet
matrix with rank directories, and a sample of suffix positions. All benchmark phrases are
searched backwards at once, their occurrences located, and overlapping ones merged into
spans to remove. Only runs of benchmark words that are long enough for a phrase are indexed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
SHARD_WORDS = 1 << 18
SEARCHED_CHARS = 1 << 23
SAMPLE_EVERY = 32
BLOCK_WORDS = 2_000_000

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_END, _GAP, _FIRST_WORD = 0, 1, 2


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; below 2**21 symbols.

    Prefix doubling: a suffix's rank is the first place of its group of equal prefixes,
    and only groups with several members are sorted again, by the rank that follows.
    """
    n = len(symbols)
    places = np.arange(n)
    order = np.sort(symbols.astype(np.int64) << 21 | places) & (1 << 21) - 1
    value = symbols[order]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], value[1:] != value[:-1]]), places, 0))
    rank = np.zeros(2 * n + 1, np.int64)  # zeros beyond the end: nothing sorts before it
    rank[order] = first + 1
    step = 1
    open_ = order
    while len(open_):
        open_ = np.sort(open_)
        keys = np.sort(rank[open_] << 42 | rank[open_ + step] << 21 | open_)
        open_, groups = keys & (1 << 21) - 1, keys >> 42
        at = np.arange(len(keys))
        group_at = np.maximum.accumulate(np.where(np.concatenate([[True], groups[1:] != groups[:-1]]), at, 0))
        new = np.concatenate([[True], (keys[1:] >> 21) != (keys[:-1] >> 21)])
        new_at = np.maximum.accumulate(np.where(new, at, 0))
        order[groups - 1 + at - group_at] = open_
        rank[open_] = groups + new_at - group_at
        alone = new & np.concatenate([new[1:], [True]])
        open_ = open_[~alone]
        step *= 2
    return order


def runs_of_words(numbers: np.ndarray, shortest: int) -> np.ndarray:
    """Places of all runs of at least ``shortest`` words, each with the separator after it."""
    turns = np.flatnonzero(np.diff(numbers != _GAP, prepend=False, append=False))
    sizes = np.diff(turns, prepend=0, append=len(numbers))  # by turns of separators and of words
    kept = np.repeat((np.arange(len(sizes)) % 2 == 1) & (sizes >= shortest), sizes)
    kept[1:] |= kept[:-1]
    return np.flatnonzero(kept)


class PhraseIndex:
    """FM-index over numbers from 2 on (words); 1 separates, and 0 is added as the end."""

    def __init__(self, symbols: np.ndarray, bits: int):
        symbols = np.append(symbols, _END)
        order = suffix_array(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))])
        self.sampled_rows = np.flatnonzero(order % SAMPLE_EVERY == 0)
        self.sampled_places = order[self.sampled_rows]
        self.levels = []
        row = symbols[order - 1]
        for bit in range(bits - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.append(packed, np.zeros(-len(packed) % 8 + 8, np.uint8)).view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(row) - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return counts[at >> 6] + np.bitwise_count(packed[at >> 6] & below)

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place in the transform."""
        start = np.zeros_like(at)
        for bit, packed, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start, at = (np.where(one, zeros + ones, x - ones) for x in (start, at) for ones in [self._ones(packed, counts, x)])
        return at - start

    def _symbol(self, rows: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(rows)
        for bit, packed, counts, zeros in self.levels:
            one = (packed[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(packed, counts, rows)
            symbols |= one.astype(np.int64) << bit
            rows = np.where(one, zeros + ones, rows - ones)
        return symbols

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and place of every occurrence of phrases of one length, one a row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.before[-1])
        for symbols in phrases.T[::-1]:
            low, high = (self.before[symbols] + self._rank(symbols, x) for x in (low, high))
        found = np.repeat(np.arange(len(phrases)), high - low)
        rows = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]
        places, walking, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            near = np.minimum(np.searchsorted(self.sampled_rows, rows), len(self.sampled_rows) - 1)
            known = self.sampled_rows[near] == rows
            places[walking[known]] = self.sampled_places[near[known]] + steps
            walking, rows = walking[~known], rows[~known]
            symbols = self._symbol(rows)
            rows = self.before[symbols] + self._rank(symbols, rows)
            steps += 1
        return found, places


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of benchmark words by length, and the items that hold each."""

    vocabulary: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str]]) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            numbers = [vocabulary.setdefault(w, len(vocabulary) + _FIRST_WORD) for w in words_of(text)]
            size = min(WINDOW_WORDS, len(numbers))
            for at in range(len(numbers) - size + 1 if size else 0):
                holders.setdefault(tuple(numbers[at : at + size]), set()).update([] if item is None else [item])
        by_length = {}
        for size in sorted({len(w) for w in holders}):
            own = [w for w in holders if len(w) == size]
            by_length[size] = np.array(own, np.int64), [sorted(holders[w]) for w in own]
        return cls(vocabulary, by_length)

    def search(self, texts: list[str | None]) -> list[tuple[int, list[dict], list[str]]]:
        """Word count, merged spans of hit words and ids of matched items, for each text."""
        shortest = min(self.by_length, default=1)
        begins, runs, places_of = [0], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for text in texts:
            words = words_of(text)
            numbers = np.fromiter(map(self.vocabulary.get, [*words, None], repeat(_GAP)), np.int64, len(words) + 1)
            kept = runs_of_words(numbers, shortest)
            runs.append(numbers[kept])
            places_of.append(kept + begins[-1])
            begins.append(begins[-1] + len(numbers))
        begins, stream, kept = np.array(begins), np.concatenate(runs), np.concatenate(places_of)
        edges = np.zeros(len(stream) + 1, np.int64)
        items: list[set[str]] = [set() for _ in texts]
        bits = int(len(self.vocabulary) + _FIRST_WORD).bit_length()
        overlap = max(self.by_length, default=1) - 1
        for start in range(0, len(stream), SHARD_WORDS):
            index = PhraseIndex(stream[start : start + SHARD_WORDS + overlap], bits)
            for size, (phrases, holders) in self.by_length.items():
                found, places = index.find(phrases)
                np.add.at(edges, start + places, 1)
                np.add.at(edges, start + places + size, -1)
                docs = np.searchsorted(begins, kept[start + places], side="right") - 1
                for doc, phrase in np.unique(np.stack([docs, found]), axis=1).T.tolist():
                    items[doc].update(holders[phrase])
        hit = np.concatenate([[False], np.cumsum(edges) > 0])
        turns = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
        turns = np.stack([kept[turns[:, 0]], kept[turns[:, 1] - 1] + 1], axis=1)
        owners = np.searchsorted(begins, turns[:, 0], side="right") - 1
        spans: list[list[dict]] = [[] for _ in texts]
        for doc, (begin, end) in zip(owners.tolist(), (turns - begins[owners, None]).tolist(), strict=True):
            spans[doc].append({"begin": begin, "end": end})
        return [(int(n), s, sorted(i)) for n, s, i in zip(np.diff(begins) - 1, spans, items, strict=True)]


_SPANS = "array<struct<begin:long,end:long>>"


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def search(batches):
        for batch in batches:
            begin, chars = 0, 0
            for end, text in enumerate(batch.column(2), 1):
                chars += len(text.as_py() or "")
                if chars > SEARCHED_CHARS or end == batch.num_rows:
                    part = batch.slice(begin, end - begin)
                    found = phrases.search(part.column(2).to_pylist())
                    columns = list(zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), pa.array(columns[0], pa.int64()), pa.array(columns[1], spans_type), pa.array(columns[2], pa.list_(pa.string()))],
                        ["row", "doc_id", "n_words", "spans", "items"],
                    )
                    begin, chars = end, 0

    return docs.mapInArrow(search, f"row long, doc_id {id_type}, n_words long, spans {_SPANS}, items array<string>")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document (doc_id, text): n_words, spans and items.

    A span (begin, end) counts words of the whole text from 0, end exclusive; it covers
    words inside any occurrence of 13 consecutive words of a benchmark item (item_id,
    text), or of a whole shorter item. items holds the ids, as strings in order, of the
    items that occur. Null texts have no words; benchmark rows without a word are left out,
    those without an id only from items. Rows that repeat a doc_id stay separate.

    The benchmark is searched in blocks of about ``BLOCK_WORDS`` words, one pass over the
    documents for each, so what a task holds is bounded.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // (6 * BLOCK_WORDS) + 1
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        parts.append(_search(rows, Phrases.of([tuple(r) for r in own.collect()])))
    if blocks == 1:
        return parts[0].drop("row")
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.expr(f"cast(array() as {_SPANS})"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["begin"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["begin"].alias("begin"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    together = reduce(DataFrame.unionByName, parts).groupBy("row", "doc_id", "n_words")
    return together.agg(merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row")
