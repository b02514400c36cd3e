"""Group documents whose word shingles overlap: an exact Jaccard similarity join.

Texts with equal shingle sets form one class, and only classes are compared. All sets are
ordered alike, frequent shingles last, so two similar sets share one of their first
shingles (the prefix). Classes that share one are paired; the length, positional and
suffix filters drop most pairs that can't reach the threshold, and the rest is verified
once on the whole sets.

A shingle shared by many classes never pairs them all. Rounds of stars pair each class
with one leader per shingle and merge what is similar, as long as each round halves the
pairs that are left; only classes that are still apart are then paired with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from scanlake.llm.bloom import keep_possible
from scanlake.operators.graph import connected_components
from scanlake.session import work_root, written

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENT_SHINGLES = 1 << 20
COUNTED_TOGETHER = 4_000_000
OFTEN = 2
SLICE_BITS = 9
PACKED_TOGETHER = 256
PAIRS_PER_ROW = 2

_FACTORS = np.cumprod(np.full(SHINGLE_WORDS, 0x9E3779B97F4A7C15, np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingles of five words as sorted 64-bit hashes; a shorter text is one shingle.

    Words lie between ASCII white space, A-Z in lower case. No words give an empty set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)  # Spark gives all workers one hash seed
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed += hashes[i : i + count] * _FACTORS[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    ordered = np.sort(mixed.view(np.int64))
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]


def _set_id(shingles: bytes) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles) - (1 << 63) if shingles else None


def _profiles(docs: DataFrame) -> DataFrame:
    """One pass over the texts, with two kinds of rows.

    One for each document: doc_id, n and set_id (hash of the set, null if empty). One, with
    a null n, for each shingle that ``OFTEN`` different sets of a task share: shingle and times.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), *((name, pa.int64()) for name in ("n", "set_id", "shingle", "times"))])

    def rows(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        filled = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(filled, schema=schema)

    def shared(sets: list[np.ndarray]) -> pa.RecordBatch:
        ordered = np.concatenate([np.empty(0, np.int64), *sets])
        ordered.sort()  # in place, and only repeated shingles get arrays of their own: there are millions of others
        repeated = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
        first = np.flatnonzero(repeated[1:] & ~repeated[:-1])
        times = np.flatnonzero(repeated[:-1] & ~repeated[1:]) - first + 1
        return rows(shingle=ordered[first[times >= OFTEN]], times=times[times >= OFTEN])

    def profile(batches):
        held, size = {}, 0
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            ids = [_set_id(s.tobytes()) for s in sets]
            yield rows(doc_id=batch.column(0), n=list(map(len, sets)), set_id=ids)
            new = {i: s for i, s in zip(ids, sets, strict=True) if i not in held}
            held |= new
            size += sum(map(len, new.values()))
            if size > COUNTED_TOGETHER:
                yield shared(list(held.values()))
                held, size = {}, 0
        yield shared(list(held.values()))

    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {id_type.simpleString()}, n long, set_id long, shingle long, times long"
    )


def _frequent_shingles(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles seen most often as shared, sorted, and how often.

    They decide how many candidates there are, never what is found.
    """
    counted = profiles.where("n is null").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = counted.orderBy(F.desc("times"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    order = np.argsort(top["shingle"].to_numpy())
    return top["shingle"].to_numpy()[order], top["times"].to_numpy()[order]


def _prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """shingle, set_id, n and place of the first shingles of each set, rare ones first."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def prefix(batches):
        known, times = sent.value
        for batch in batches:
            parts = []
            for text in batch.column(0):
                own = shingle_set(text.as_py())
                if not len(own):
                    continue
                count = np.zeros(len(own), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    count = np.where(known[at] == own, times[at], 0)
                first = np.argsort(count, kind="stable")[: len(own) - -(-PERCENT * len(own) // 100) + 1]
                set_id = _set_id(own.tobytes())
                parts.append(np.stack([own[first], np.full(len(first), set_id), np.full(len(first), len(own)), np.arange(len(first))]))
            if parts:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(parts, axis=1))), ["shingle", "set_id", "n", "place"])

    return docs.select("text").mapInArrow(prefix, "shingle long, set_id long, n long, place long")


def _outline(shingles: np.ndarray) -> bytes:
    """How many shingles lie in each slice of the hash range."""
    counts = np.bincount(shingles.view(np.uint64) >> np.uint64(64 - SLICE_BITS), minlength=1 << SLICE_BITS)
    return counts.astype(np.uint32 if counts.max() > 255 else np.uint8).tobytes()


def _sets(docs: DataFrame, form: Callable[[np.ndarray], bytes]) -> DataFrame:
    """set_id and content (the set in the given form); a task gives each set once."""

    def pack(batches):
        sent = set()
        for batch in batches:
            for begin in range(0, batch.num_rows, PACKED_TOGETHER):
                ids, contents = [], []
                for text in batch.column(0).slice(begin, PACKED_TOGETHER):
                    shingles = shingle_set(text.as_py())
                    set_id = _set_id(shingles.tobytes())
                    if set_id is not None and set_id not in sent:
                        sent.add(set_id)
                        ids.append(set_id)
                        contents.append(form(shingles))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(contents, pa.binary())], ["set_id", "content"])

    return docs.select("text").mapInArrow(pack, "set_id long, content binary")


def _reaches(shared, n_a, n_b):
    """Whether so many common shingles are enough for sets of these sizes."""
    return 100 * shared >= PERCENT * (n_a + n_b - shared)


def _may_reach(a: bytes, b: bytes) -> bool:
    """Suffix filter, for all parts of the order at once: each slice shares at most its smaller count."""
    a, b = (np.frombuffer(x, np.uint8 if len(x) == 1 << SLICE_BITS else np.uint32).astype(np.int64) for x in (a, b))
    return _reaches(np.minimum(a, b).sum(), a.sum(), b.sum())


def _is_similar(a: bytes, b: bytes) -> bool:
    a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
    both = np.sort(np.concatenate([a, b]))
    return _reaches(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b))


def _passing(pairs: DataFrame, sets: DataFrame, test: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs (a, b) whose contents pass; only sets that occur in them travel, and each meets its pairs once."""
    count, met = pairs.count(), pairs
    for side in "ab":
        own = sets.select(F.col("set_id").alias(side), F.col("content").alias(f"of_{side}"))
        met = met.join(keep_possible(own, side, pairs.select(side), count).dropDuplicates([side]), side)

    def keep(batches):
        for batch in batches:
            sides = zip(batch.column(2), batch.column(3), strict=True)
            chosen = [row for row, (a, b) in enumerate(sides) if test(a.as_buffer(), b.as_buffer())]
            yield batch.select(["a", "b"]).take(pa.array(chosen, pa.int64()))

    return met.select("a", "b", "of_a", "of_b").mapInArrow(keep, "a long, b long")


def _similar(pairs: DataFrame, outlines: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the distinct pairs (a, b) of sets that are similar.

    Outlines rule most others out; the whole sets of the rest are made from their texts again.
    """
    near = written(_passing(written(pairs), outlines, _may_reach))
    compared = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    first = written(classes.join(compared, "set_id", "left_semi").select("first"))
    sets = written(_sets(keep_possible(docs, "doc_id", first, first.count()), np.ndarray.tobytes))
    return _passing(near, sets, _is_similar)


def _may_be_first(n_a, place_a, n_b, place_b):
    """Whether a common shingle at these places can be the first one that two similar sets share.

    All that they share then lies from there on, in either set.
    """
    shared = PERCENT * (n_a + n_b)
    return ((100 + PERCENT) * (n_a - place_a) >= shared) & ((100 + PERCENT) * (n_b - place_b) >= shared)


def _side(rows: DataFrame, name: str) -> DataFrame:
    renamed = {c: f"{c}_{name}" for c in rows.columns if c != "shingle"} | {"set_id": name}
    return rows.withColumnsRenamed(renamed)


def _star_pairs(rows: DataFrame, star: int) -> DataFrame:
    """Each set (a) with one leader per shingle (b), unless they are in one component already.

    The first leaders have the fewest rarer shingles, so in a large group of near copies they
    are close to what all copies have in common, and to most of them. Later ones are random.
    """
    rarer = F.col("place") if star == 0 else F.lit(0)
    leader = F.min(F.struct(rarer.alias("rarer"), F.xxhash64("set_id", F.lit(star)), *rows.columns)).alias("leader")
    leaders = rows.groupBy("shingle").agg(leader).select("leader.*").select(rows.columns)
    met = _side(rows, "a").join(_side(leaders, "b"), "shingle").where("label_a <> label_b")
    met = met.where(_may_be_first(*map(F.col, ("n_a", "place_a", "n_b", "place_b"))))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _apart(rows: DataFrame) -> DataFrame:
    """Per shingle with several components: the largest one, and the pairs needed to compare them."""
    sizes = rows.groupBy("shingle", "label").agg(F.count("*").alias("sets"))
    largest = F.max(F.struct("sets", "label"))
    apart = sizes.groupBy("shingle").agg(largest["label"].alias("main"), largest["sets"].alias("most"), F.sum("sets").alias("all"))
    return apart.where("most < all").select("shingle", "main", ((F.col("all") - F.col("most")) * F.col("all")).alias("pairs"))


def _remaining_pairs(rows: DataFrame, apart: DataFrame) -> DataFrame:
    """All pairs of sets that share a prefix shingle but no component.

    At a shingle, one of the two is always outside its largest component.
    """
    outside = rows.join(apart.select("shingle", "main"), "shingle").where("label <> main")
    met = _side(outside, "a").join(_side(rows, "b"), "shingle").where("label_a <> label_b and (label_b = main_a or a < b)")
    met = met.where(_may_be_first(*map(F.col, ("n_a", "place_a", "n_b", "place_b"))))
    flip = F.col("a") > F.col("b")
    pair = [F.when(flip, F.col(f"{c}{y}")).otherwise(F.col(f"{c}{x}")).alias(f"{c}{x}") for c in ("", "n_", "place_") for x, y in ("ab", "ba")]
    # Whatever else the two sets share follows the last of the shingles met here.
    rest = F.least(F.col("n_a") - F.max("place_a"), F.col("n_b") - F.max("place_b")) - 1
    counted = met.select(pair).groupBy("a", "b", "n_a", "n_b").agg((F.count("*") + rest).alias("most"))
    return counted.where(_reaches(F.col("most"), F.col("n_a"), F.col("n_b"))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document (doc_id, text).

    Two documents are linked when the shingles they share are at least 80 percent of those
    that either has. component_id is the smallest doc_id reachable over links. Texts
    without words (null ones too) have no shingles and no links. Whole texts count, and
    rows that repeat a doc_id keep a row each.
    """
    work_root(docs.sparkSession)  # makes sure a checkpoint folder is set
    seen = _profiles(docs).checkpoint()
    profiles = seen.where("n is not null").select("doc_id", "n", "set_id")
    classes = profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first")).checkpoint()

    docs = docs.select("doc_id", "text")
    one_each = keep_possible(docs, "doc_id", classes.select("first"), classes.count())
    prefixes = _prefixes(one_each, _frequent_shingles(seen))
    ends = prefixes.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    met = ends.where("low < high").select("shingle").checkpoint()
    possible = keep_possible(prefixes, "shingle", met, met.count())
    rows = possible.join(met, "shingle").distinct().checkpoint()

    paired = classes.join(rows.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "first").checkpoint()
    outlines = _sets(keep_possible(docs, "doc_id", paired.select("first"), paired.count()), _outline).checkpoint()

    links, size, before = None, rows.count(), math.inf
    labelled = rows.withColumn("label", F.col("set_id"))
    nodes = paired.select(F.col("set_id").alias("node"))
    for star in count():
        apart = written(_apart(labelled))
        work = apart.agg(F.sum("pairs")).first()[0] or 0
        last = work <= PAIRS_PER_ROW * size or work > before / 2
        before = work
        left = labelled.join(apart.select("shingle"), "shingle", "left_semi")
        pairs = _remaining_pairs(left, apart) if last else _star_pairs(left, star)
        found = written(_similar(pairs, outlines, paired, docs))
        if links is not None:
            found = links.unionByName(found)
        links = found
        keyed = links.select(F.col("a").alias("node"), F.col("a").alias("key")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("key")))
        labels = connected_components(nodes, keyed)
        if last:
            break
        labelled = written(rows.join(labels.select(F.col("node").alias("set_id"), "label"), "set_id"))

    merged = labels.join(paired, F.col("node") == F.col("set_id"))
    lowest = merged.groupBy("label").agg(F.min("first").alias("lowest"))
    found = merged.join(lowest, "label").select("set_id", "lowest")
    components = classes.join(found, "set_id", "left").select("set_id", F.coalesce("lowest", "first").alias("component_id"))
    return profiles.join(components, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
