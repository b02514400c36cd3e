"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Where a token of each ends at the same byte, the
text can be cut. The cuts are found by divide and conquer: look near the middle of an
interval for an end that both sequences share, by bisection, then go on with both halves.
Intervals without a shared end inside are the groups. All intervals of a level are searched
at once, so a level costs a few numpy calls for many documents.

Corpus-wide link counts stay small: of two linked tokens the shorter one's bytes end the
longer one's, so there are at most as many pairs as the two vocabularies have bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.packing import SPLIT_PATTERN

#: Documents are aligned together until they have this many bytes. Their token lists and
#: arrays take over a hundred times as much memory.
CHUNK_BYTES = 1 << 18


class ByteLevel:
    """Byte-level tokenizer from a file of base64 byte strings and their ranks, without special tokens."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class Pieces:
    """Tokenizer from a sentencepiece model, which puts a space before the text itself."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.tokens = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Indexes into ``a_ends`` of all ends that ``b_ends`` has too, in order.

    Both are ascending. Interval i holds the ends ``first[i]`` to ``last[i]`` of a, the last
    of which is known to be shared.
    """
    cuts = [last]
    first, last, reach = first, last - 1, np.zeros(len(first), np.int64)
    while True:
        open_ = first <= last
        first, last, reach = first[open_], last[open_], reach[open_]
        if not len(first):
            return np.sort(np.concatenate(cuts))
        middle = (first + last) // 2
        low, high = np.maximum(middle - reach, first), np.minimum(middle + reach, last)
        sizes = high - low + 1
        starts = np.cumsum(sizes) - sizes
        tried = np.arange(sizes.sum()) + np.repeat(low - starts, sizes)
        ends = a_ends[tried]
        shared = b_ends[np.minimum(np.searchsorted(b_ends, ends), len(b_ends) - 1)] == ends
        distance = np.where(shared, 2 * np.abs(tried - np.repeat(middle, sizes)) + (tried < np.repeat(middle, sizes)), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(distance, starts)
        found = nearest < np.iinfo(np.int64).max
        step = nearest[found]
        cut = middle[found] + np.where(step % 2, -(step // 2), step // 2)
        cuts.append(cut)
        # Halves of cut intervals start anew; the others look twice as far, unless all was seen.
        wider = ~found & ((low > first) | (high < last))
        first, last, reach = (
            np.concatenate([first[found], cut + 1, first[wider]]),
            np.concatenate([cut - 1, last[found], last[wider]]),
            np.concatenate([np.zeros(2 * len(cut), np.int64), 2 * reach[wider] + 1]),
        )


class Aligner:
    """Aligns texts in chunks; ``groups`` are written as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, a, b):
        self.a, self.b = a, b
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, t.tokens), np.int64) for t in (a, b))
        # Each id with the sign after it: the token's place in its group decides which.
        self.words = [f"{i}{sign}" for tokens, signs in ((a.tokens, ",|"), (b.tokens, ",;")) for i in range(len(tokens)) for sign in signs]

    def _tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if either doesn't give back the text's bytes."""
        if text:
            a, b, whole = self.a.encode(text), self.b.encode(text), b" " + text.encode()
            if b"".join(map(self.a.tokens.__getitem__, a)) == whole == b"".join(map(self.b.tokens.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text: tokens of a, tokens of b, groups and links, the ids that end each group."""
        found = [self._tokens(text) for text in texts]
        n_a, n_b = (np.array([len(tokens[side]) for tokens in found], np.int64) for side in (0, 1))
        if not n_a.any():
            yield from ((0, 0, "", np.zeros(0, np.int64)) for _ in texts)
            return
        a, b = (np.concatenate([np.array(tokens[side], np.int64) for tokens in found]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
        filled = n_a > 0
        a_cuts = shared_cuts(a_ends, b_ends, (a_stops - n_a)[filled], a_stops[filled] - 1)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        links = a[a_cuts] * len(self.b_sizes) + b[b_cuts]
        # A group's tokens of a stand before its tokens of b.
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_cuts], b_last[b_cuts] = 1, 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_cuts + 1)[a_group]] = 2 * a + a_last
        order[np.arange(len(b)) + (a_cuts + 1)[b_group]] = 2 * (len(self.a_sizes) + b) + b_last
        stops, link_stops = a_stops + b_stops, np.searchsorted(a_cuts, a_stops)
        start = link_start = 0
        for i, (stop, link_stop) in enumerate(zip(stops.tolist(), link_stops.tolist(), strict=True)):
            groups = "".join(map(self.words.__getitem__, order[start:stop].tolist()))[:-1]
            yield int(n_a[i]), int(n_b[i]), groups, links[link_start:link_stop]
            start, link_start = stop, link_stop


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Start and texts of runs of rows with about CHUNK_BYTES bytes."""
    start, chunk, size = 0, [], 0
    for i, text in enumerate(texts):
        chunk.append(text.as_py())
        size += len(chunk[-1] or "")
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield start, chunk
            start, chunk, size = i + 1, [], 0


def align(docs: DataFrame, tokenizers: Callable[[], tuple]) -> DataFrame:
    """doc_id, n_a, n_b, groups and links of each document (doc_id, text).

    ``tokenizers`` makes both tokenizers on the executors, such as
    ``lambda: (ByteLevel(ranks_file), Pieces(model_file))``. ``groups`` lists the ids of each
    group, ``a1,a2|b1;a3|b2,b3``. ``links`` has a number for each pair of tokens that end
    together: the id in a times the size of vocabulary b, plus the id in b. Texts that are
    null, empty or not given back byte for byte by both tokenizers have no tokens. Repeated
    rows give equal results, an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_a", "n_b", "groups", "links"]

    def aligned(batches):
        aligner = Aligner(*tokenizers())
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                n_a, n_b, groups, links = zip(*aligner.align(texts), strict=True)
                offsets = pa.array(np.append(0, np.cumsum([len(x) for x in links])), pa.int32())
                columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, np.concatenate(links))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {id_type}, n_a long, n_b long, groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each link (link, count) occurs in all documents."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def rate_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """Add n_links, n_best and count_sum to documents with links.

    n_best counts the links that are the most frequent of their token of b in all documents,
    ties included; count_sum adds up the links' frequencies. ``aligned`` is read twice, so it
    should be a written table. ``size_b`` is the size of vocabulary b.
    """
    spark = aligned.sparkSession
    counted = count_links(aligned).toPandas().sort_values("link")  # bounded by the vocabularies, see above
    known, counts = counted["link"].to_numpy(np.int64), counted["count"].to_numpy(np.int64)
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, known % size_b, counts)
    table = spark.sparkContext.broadcast((known, counts, counts == most[known % size_b]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")

    def rated(batches):
        known, counts, best = table.value
        for batch in batches:
            links = batch.column("links")
            stops = links.offsets.to_numpy() - links.offsets[0].as_py()
            place = np.searchsorted(known, links.flatten().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(values[place]))[stops]) for values in (best, counts)]
            kept = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(x.astype(np.int64)) for x in (np.diff(stops), *sums))], [*kept.schema.names, "n_links", "n_best", "count_sum"]
            )

    return aligned.mapInArrow(rated, f"{schema}, n_links long, n_best long, count_sum long")
