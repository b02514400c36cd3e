"""Each operator on small tables against plain Python, odd rows included."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import shutil
import subprocess
import sys
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanlake.llm import (
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    licenses,
    neighbours,
    packing,
    quality,
    token_counts,
    url_filter,
)

WORDS = [f"w{i}" for i in range(400)]


def _text(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def _docs(spark, texts):
    """Documents with columns named like those that operators add."""
    rows = [(i, t, "x", 1.0, [i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, score double, spans array<long>")


ODD = [None, "", " \n ", "one", "é", "a b " * 30_000, "same text here", "same text here"]


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_language_is_learned_and_texts_without_letters_have_none(spark):
    # made-up texts of two alphabets
    training = [("abc abd acd", "first")] * 5 + [("xyz xzy zyx", "second")] * 5 + [(None, "first"), ("abc", None)]
    model = language_id.fit(spark.createDataFrame(training, "text string, lang string"))
    texts = ["abd abc", "zyx xyz", None, "", "12 %", "abc " * 100_000]
    found = _docs(spark, texts).select("doc_id", language_id.language(model, F.col("text")).alias("found"))
    got = _by_id(found)
    assert [got[i].found.lang for i in range(6)] == ["first", "second", "und", "und", "und", "first"]
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("abc") == ("und", 0.0)


def test_quality_follows_the_labels(spark):
    texts = [_text(i, 40) if i % 2 else "!!! ### " * 20 for i in range(60)] + ODD
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    scored = _by_id(docs.select("doc_id", quality.quality(quality.fit(docs, labels), F.col("text")).alias("score")))
    assert all((scored[i].score > 0.5) == bool(i % 2) for i in range(40, 60))
    assert all(0 <= r.score <= 1 for r in scored.values())
    assert scored[60].score == scored[61].score == 0.5  # null and empty: half of the labels are 1
    unlabelled = quality.fit(docs, labels.limit(0))
    assert {r.score for r in docs.select(quality.quality(unlabelled, F.col("text")).alias("score")).collect()} == {0.5}


def test_shared_trie_finds_the_best_segmentation():
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -2.2, "▁a": -2.4, "aba": -6.0}
    trie = token_counts.SharedTrie(pieces)
    for word in map("".join, itertools.chain.from_iterable(itertools.product("ab", repeat=n) for n in range(1, 7))):
        text, best = "▁" + word, (-math.inf, 0)
        for cuts in itertools.product([0, 1], repeat=len(text) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(text)]
            parts = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            if all(p in pieces for p in parts):
                best = max(best, (sum(pieces[p] for p in parts), -len(parts)))
        assert trie.count(word) == -best[1]


def test_token_counts_of_odd_texts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = _by_id(token_counts.count_tokens(_docs(spark, ODD), model))
    assert [got[i].n_words for i in range(len(ODD))] == [0, 0, 0, 1, 1, 60_000, 3, 3]
    assert got[0].n_tokens == 0 and got[5].n_tokens >= 60_000 and got[6].n_tokens == got[7].n_tokens
    assert token_counts.count_tokens(_docs(spark, ODD).limit(0), model).count() == 0


def test_new_words_are_counted_in_little_memory():
    trie = token_counts.SharedTrie({"▁": -3.0, "a": -2.0, "1": -2.5, "▁a": -2.4})
    words = sorted(f"a{i}" for i in range(100_000))
    tracemalloc.start()
    pieces = sum(map(trie.count, words))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces == 100_000 + sum(len(w) - 1 for w in words) and peak < 1 << 20


@pytest.mark.parametrize("characters", [1, 500, 8_000_000])
def test_token_counts_do_not_depend_on_runs(monkeypatch, characters):
    monkeypatch.setattr(token_counts, "RUN_CHARACTERS", characters)
    pieces = {"▁": -3.0, "w": -2.0, "1": -2.5, "12": -2.2, "▁w": -2.4, "w1": -6.0}
    long = "w12" * 40
    texts = [*(_text(i, 40) for i in range(30)), None, "", f"{long} {long}1 {long[:70]} w", "w1 é w12"]
    batches = [pa.RecordBatch.from_pydict({"doc_id": range(i, i + 17), "text": texts[i : i + 17]}) for i in (0, 17)]
    got = [tuple(r.values()) for b in token_counts.count_batches([*batches, batches[0][:0]], token_counts.SharedTrie(pieces)) for r in b.to_pylist()]
    words = [(t or "").split() for t in texts]
    assert got == [(i, len(w), sum(token_counts.SharedTrie(pieces).count(x) for x in w)) for i, w in enumerate(words)]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("Bad.com", "/", "block"), ("bad.com", "/ok", "allow"), ("x.org", "", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    want = {
        "http://bad.com/": "block", "http://A.bad.com/no": "block", "http://bad.com/okay?q": "allow",
        "http://notbad.com/": "allow", "https://x.org": "block", "https://y.x.org#a://b.com/": "block",
        "https://free.net/": "other", "no scheme": "other", "": "other", None: "other", "://" + "a." * 9000 + "x.org": "block",
    }
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, "other").collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_license_notices_are_found_despite_punctuation(spark):
    texts = ["first\n RELEASED under the  MIT license!\nlast", "Licensed under CC BY 4.0", "a license is due", *ODD]
    found = licenses.find_notices(_docs(spark, texts), licenses.notice_templates(spark)).collect()
    assert sorted((r.doc_id, r.line, r.license, r.similarity) for r in found) == [(0, 1, "MIT", 1.0), (1, 0, "CC-BY-4.0", 1.0)]


def test_license_notices_and_texts_are_found_in_any_passage(spark):
    notices = {
        "Licensed under the MIT License.": "MIT",
        "x\nThis file is licensed under the MIT License, see below.": "MIT",
        "This work is licensed under the GNU General Public\nLicense, version 2.": "GPL-2.0",
        "Use it under the GNU Lesser General Public License v3": "LGPL-3.0",
    }
    ids = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "AGPL-3.0"]
    full = [(licenses.TEXTS / f"{i}.txt").read_text("utf-8") for i in ids]
    # made-up text around the licenses
    texts = [*notices, *(f"Some program\n\n{t}\nmain starts here" for t in full), f"{full[0]}\n{full[2]}", "under MIT License or Apache License, Version 2.0"]
    found = licenses.find_notices(_docs(spark, texts), licenses.notice_templates(spark)).collect()
    got = {i: [r.license for r in sorted(found, key=lambda r: r.line) if r.doc_id == i] for i in range(len(texts))}
    assert [got[i] for i in range(len(texts) - 1)] == [*([i] for i in [*notices.values(), *ids]), ["MIT", "BSD-3-Clause"]]
    assert sorted(got[len(texts) - 1]) == ["Apache-2.0", "MIT"]
    assert {r.line for r in found if 4 <= r.doc_id < 10} == {2}


def test_names_in_prose_and_other_licenses_are_no_notices(spark):
    texts = {
        "He wrote it under the MIT Press imprint.": None,
        "the work was done under the GPL experiment": None,
        "Eclipse Public License - v 2.0": "EPL-2.0",
        "under the Eclipse Public License - v 2.0": "EPL-2.0",
        "distributed under the terms of the GPL.": "GPL-1.0-or-later",
        "under the GNU Lesser General Public License v3": "LGPL-3.0",
        "It is under the MIT license": "MIT",
        "License: MIT": "MIT",
    }
    found = licenses.find_notices(_docs(spark, list(texts)), licenses.notice_templates(spark)).collect()
    got = {r.doc_id: r.license for r in found}
    assert [got.get(i) for i in range(len(texts))] == list(texts.values())


def test_license_texts_are_read_from_a_zipped_package(tmp_path):
    package = os.path.dirname(os.path.dirname(licenses.__file__))
    archive = shutil.make_archive(str(tmp_path / "package"), "zip", os.path.dirname(package), os.path.basename(package))
    code = "from scanlake.llm import licenses; print(licenses.__file__, len(list(licenses.TEXTS.iterdir())))"
    shown = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={**os.environ, "PYTHONPATH": archive}, capture_output=True, text=True, check=True)
    assert shown.stdout.split() == [f"{archive}/scanlake/llm/licenses.py", str(len(list(licenses.TEXTS.iterdir())))]


def test_quality_is_learned_in_little_memory(spark):
    docs = spark.range(4096).selectExpr("id as doc_id", "repeat(concat('word ', id, ' '), 20) as text", "id % 2 as quality").cache()
    docs.count()
    tracemalloc.start()
    model = quality.fit(docs, docs.select("doc_id", "quality"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    sample = len(model.labels) * len(model.weights) * 4
    assert len(model.labels) == 4096 and peak < 4 * sample


def test_language_model_counts_and_gains_from_word_order(spark):
    texts = ["a b c d " * 20] * 30 + [_text(i, 50) for i in range(30)] + ["a b c d " * 5, "d b unseen", *ODD]
    docs = _docs(spark, texts)
    held_out = F.col("doc_id") >= 60
    got = _by_id(language_model.score(docs, language_model.fit(docs.where(~held_out)), held_out))
    counts = collections.Counter(w for t in texts[:60] for w in language_model.words_of(t))
    total, size = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = language_model.words_of(text)
        want = sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words)
        assert got[i].base_score == pytest.approx(want)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
    assert got[60].score > got[60].base_score + 5
    empty = language_model.score(docs, language_model.fit(docs.limit(0)), held_out)
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in empty.collect())


def test_language_model_learns_pairs_of_rare_words(spark):
    # made-up words that are all equally rare, so only their pairs tell a known order from another
    rare = [f"r{i}" for i in range(3000)]
    texts = [" ".join(rare[i : i + 60]) for i in range(0, 3000, 30)] + [_text(i, 300) + " r7 w7" for i in range(30)]
    known_order, other_order = rare[1500:1560], rare[1500:1560:2] + rare[1501:1560:2]
    orders = [" ".join(known_order), " ".join(other_order), _text(31, 90) + " r7 w7 new w7"]
    docs = _docs(spark, [*texts, *orders])
    held_out = F.col("doc_id") >= len(texts)
    model = language_model.fit(docs.where(~held_out))
    got = _by_id(language_model.score(docs, model, held_out))
    assert got[len(texts)].base_score == pytest.approx(got[len(texts) + 1].base_score)
    assert got[len(texts)].score > got[len(texts) + 1].score + 60

    split = [language_model.words_of(t) for t in texts]
    single = collections.Counter(w for words in split for w in words)
    double = collections.Counter(p for words in split for p in zip([language_model.END, *words], words, strict=False))
    for i, order in enumerate(orders, len(texts)):
        words, want = language_model.words_of(order), 0.0
        for before, word in zip([language_model.END, *words], words, strict=False):
            weights = model.weights[math.ceil(math.log2(single[before] + 1))]
            follows = double[before, word] / single[before] if single[before] else 1 / (len(single) + 1)
            parts = (follows, single[word] / model.tokens, 1 / (len(single) + 1))
            want += math.log10(sum(w * p for w, p in zip(weights, parts, strict=True)))
        assert got[i].score == pytest.approx(want)


def test_near_duplicates_match_comparing_all_pairs(spark):
    rng, texts = random.Random(5), [*ODD, "one"]
    for family in range(6):
        base = _text(family, 120).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = [low if x == high else x for x in want]
    got = _by_id(jaccard_join.near_duplicates(_docs(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert jaccard_join.near_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_many_near_copies_are_not_all_compared(spark, monkeypatch):
    # made-up copies of one text, each with 0 to 8 words replaced by words of its own
    base, texts = _text(1, 150).split(), []
    for i in range(400):
        copy = list(base)
        for at in random.Random(i).sample(range(150), i % 9):
            copy[at] = f"own{i}x{at}"
        texts.append(" ".join(copy))
    compared, passing = [], jaccard_join._passing

    def counted(pairs, sets, test):
        compared.append(pairs.count())
        return passing(pairs, sets, test)

    monkeypatch.setattr(jaccard_join, "_passing", counted)
    got = _by_id(jaccard_join.near_duplicates(_docs(spark, texts)))
    assert sum(got[i].component_id == 0 for i in range(400)) > 100
    assert sum(compared) < 10 * len(texts)


def test_a_set_given_twice_meets_its_pairs_once(spark):
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    same = np.arange(9).tobytes()
    sets = spark.createDataFrame([(1, same), (1, same), (2, same), (2, same)], "set_id long, content binary")
    assert jaccard_join._passing(pairs, sets, jaccard_join._is_similar).count() == 1


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD, "a\n\n  b\t's <|endoftext|> ü x\x1c", *[_text(i, 300) for i in range(20)]]
    pieces = packing.token_pieces(_docs(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256)
    rows = packing.pack(pieces, length=256).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes())) for a in range(0, len(ids), 256)]
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack(pieces.limit(0)).count() == 0


def test_phrase_index_finds_every_occurrence():
    rng = random.Random(3)
    for _ in range(60):
        text = [rng.randint(1, 4) for _ in range(rng.randint(1, 80))]
        size = rng.randint(1, 4)
        phrases = np.array([[rng.randint(2, 5) for _ in range(size)] for _ in range(6)])
        found = decontamination.PhraseIndex(np.array(text), 3).find(phrases)
        want = [(i, at) for i, p in enumerate(phrases.tolist()) for at in range(len(text)) if text[at : at + size] == p]
        assert sorted(zip(*(x.tolist() for x in found), strict=True)) == want


def test_passages_are_merged_into_spans(spark, monkeypatch):
    item = _text(1, 20)
    texts = [f"start {item.upper()} end", " ".join(item.split()[:12]), f"{item}, {item}", "x Short-item y", *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, "?")], "item_id long, text string")
    for block_words in (decontamination.BLOCK_WORDS, 5):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        got = _by_id(decontamination.find_passages(_docs(spark, texts), benchmark))
        spans = [[tuple(s) for s in got[i].spans] for i in range(len(texts))]
        assert spans[:4] == [[(1, 21)], [], [(0, 40)], [(1, 3)]] and not any(spans[4:])
        assert [got[i]["items"] for i in range(4)] == [["7"], [], ["7"], ["8"]]
    assert [got[i].n_words for i in (0, 4, 5)] == [22, 0, 0]


def test_passages_of_items_without_an_id_count(spark):
    item = _text(1, 20)
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    (got,) = decontamination.find_passages(_docs(spark, [f"start {item} end"]), benchmark).collect()
    assert ([tuple(s) for s in got.spans], got["items"]) == ([(1, 21)], [])


def test_texts_of_benchmark_words_are_searched_in_little_memory():
    item = _text(1, 20)
    phrases = decontamination.Phrases.of([("7", item), ("8", " ".join(WORDS))])
    texts = [f"{_text(i, 10_000)} {item} end" for i in range(2, 102)]
    tracemalloc.start()
    found = phrases.search(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(10_021, [{"begin": 10_000, "end": 10_020}], ["7"])] * 100
    assert peak < 100_000_000


def test_neighbours_match_a_full_sort(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-2, 3, (80, 6)).astype(float))]
    odd = [(80, None), (81, [0.0] * 6), (82, [None, *[1.0] * 5]), (83, [math.inf, *[1.0] * 5]), (84, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    usable = {i: np.array(v) for i, v in rows if any(v)}
    want = {q: sorted(((i, float(v @ usable[q])) for i, v in usable.items() if i != q), key=lambda x: (-x[1], x[0]))[:10] for q in (0, 20, 40, 60) if q in usable}
    assert got == want
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
