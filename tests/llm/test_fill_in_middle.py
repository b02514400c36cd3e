"""Rearranged texts against plain Python, odd texts included."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from scanlake.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

TEXTS = [None, "", " ", "one", " two words ", "a\n\n b\tc\r\n", "$1 \\2 {3} (", "has <P> in it", "ends in <", "é 😀   ß x", "> S> P>", "x" * 200_000, "w " * 100_000, "\n" * 50_000]


def _expected(doc_id, text, seed, percent, suffix_first):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", text, None
    if h[3] % 100 < suffix_first:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (prefix, middle, suffix)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (prefix, middle, suffix)


def test_texts_are_parted_at_the_drawn_units_and_restored(spark):
    rows = [(i * len(TEXTS) + j, text, "n", 1) for i in range(8) for j, text in enumerate(TEXTS)] + [(None, "no id here", "n", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, a int")
    for percent, suffix_first in ((50, 80), (100, 50)):
        found = fill_in_middle.rearrange(docs, 42, percent, suffix_first)
        found = found.withColumn("parts", fill_in_middle.parts(F.col("form"), F.col("arranged")))
        got = sorted(found.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
        assert len(got) == len(rows)
        for row, (doc_id, text, *_) in zip(got, rows, strict=True):
            assert (row.n, row.form, row.arranged, row.parts and tuple(row.parts)) == _expected(doc_id, text, 42, percent, suffix_first)
    assert fill_in_middle.rearrange(docs.limit(0)).isEmpty()
