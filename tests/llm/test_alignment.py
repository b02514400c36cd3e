"""Aligned tokens against plain Python with the original tokenizer files."""

from __future__ import annotations

import collections
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from scanlake.llm import alignment

TEXTS = [
    None, "", " ", "one", "Tokenizers disagree about internationalisation, don't they?", "a  b\n\n\tc", "été 日本語 😀😀 ß", "<|endoftext|> <s> </s>", "a▁b",
    "x\x00y", "aaaaaaaaaaaaaaaaaaaaaaaaa" * 300, "word " * 60_000, "same text", "same text", "12345678901234567890 == !=",
]


def _files():
    return (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"))


def _plain(texts):
    """Ids, groups and links of each text, one token after the other."""
    _, model_file, tokenizer_file = _files()
    byte_level, pieces = tokenizers.Tokenizer.from_file(tokenizer_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_level.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            yield 0, 0, "", []
            continue
        groups, links, left, right, ahead = [], [], [], [], 0
        rest = iter(b)
        for i, token in a:
            left.append(i)
            ahead += len(token)
            while ahead > 0:
                j, other = next(rest)
                right.append(j)
                ahead -= len(other)
            if ahead == 0:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((left[-1], right[-1]))
                left, right = [], []
        yield len(a), len(b), ";".join(groups), links


def test_tokens_are_grouped_and_links_rated(spark):
    docs = spark.createDataFrame([(i, t, [1], "g") for i, t in enumerate(TEXTS)], "doc_id long, text string, links array<int>, groups string")
    ranks_file, model_file, _ = _files()
    aligned = alignment.align(docs, lambda: (alignment.ByteLevel(ranks_file), alignment.Pieces(model_file))).checkpoint()
    want = list(_plain(TEXTS))
    got = sorted(aligned.collect())
    assert [(r.n_a, r.n_b, r.groups, [divmod(x, 32_000) for x in r.links]) for r in got] == want
    assert want[8][:2] == (0, 0) and want[4][0] > 0
    counts = collections.Counter(link for *_, links in want for link in links)
    most = collections.defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    rated = sorted(alignment.rate_links(aligned, 32_000).select("doc_id", "n_links", "n_best", "count_sum").collect())
    assert [tuple(r)[1:] for r in rated] == [
        (len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for *_, links in want
    ]
    assert alignment.rate_links(aligned.limit(0), 32_000).isEmpty()


def test_shared_cuts_are_those_of_both_sides():
    draw = random.Random(5)
    for _ in range(300):
        stops = np.cumsum([draw.randint(1, 60) for _ in range(draw.randint(1, 5))])
        sides = [np.array(sorted({*stops.tolist(), *draw.sample(range(1, stops[-1] + 1), draw.randint(0, stops[-1] // 2))})) for _ in range(2)]
        last = np.searchsorted(sides[0], stops)
        cuts = alignment.shared_cuts(*sides, np.append(0, last[:-1] + 1), last)
        assert sides[0][cuts].tolist() == np.intersect1d(*sides).tolist()


def test_memory_stays_small_for_many_texts():
    ranks_file, model_file, _ = _files()
    aligner = alignment.Aligner(alignment.ByteLevel(ranks_file), alignment.Pieces(model_file))
    texts = pa.array([f"text number {i} has some words " * 40 for i in range(1600)])
    tracemalloc.start()
    sizes = [len(list(aligner.align(part))) for _, part in alignment._chunks(texts)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == len(texts) and peak < 64 << 20
