"""Count the tokens of a unigram segmentation without writing the tokens out.

A task takes the distinct words of a run of texts in order, which visits the trie of these
words branch by branch. Each node has the forward score of its prefix, the best sum of piece
log-probabilities, and that segmentation's length; words with a common beginning share those
steps. Only the branch of the last word is kept. A document's count is the sum of the counts
at the ends of its words.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

WORD_START = "▁"
TRIE_DEPTH = 64

#: Texts are counted in runs of about this many characters, and words of as many are remembered.
RUN_CHARACTERS = 8_000_000

#: Key of a piece's score in the trie of pieces, beside its next characters.
SCORE = ""


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each ordinary piece, by Zipf's law from its rank.

    Merge-based vocabularies list pieces by rank and carry no probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class SharedTrie:
    """Counts the pieces in the likeliest segmentation of words, ties to fewer pieces.

    A character that no piece covers counts as its UTF-8 bytes, each less likely than any
    piece. Each node keeps the pieces that have begun but not ended there, as places in a
    trie of all pieces, so the next character finds those that it ends without a search.
    A word starts from the nodes that it shares with the word before it, so sorted words
    take the fewest steps.
    """

    def __init__(self, scores: dict[str, float]):
        self.byte_score = min(scores.values(), default=-1.0) - 1
        self.pieces: dict = {}
        for piece, score in scores.items():
            place = self.pieces
            for character in piece:
                place = place.setdefault(character, {})
            place[SCORE] = score
        self.last = ""
        self.branch: list[tuple] = [(0.0, 0, ())]

    def _next(self, node: tuple, character: str) -> tuple:
        """The node after ``character``: best score so far, its number of pieces, open pieces."""
        score, count, begun = node
        size = 1 if character < "\x80" else len(character.encode("utf-8", "surrogatepass"))
        best, fewest, still_open = score + size * self.byte_score, count + size, []
        for place, before, count_before in (*begun, (self.pieces, score, count)):
            place = place.get(character)
            if place is not None:
                still_open.append((place, before, count_before))
                piece_score = place.get(SCORE)
                if piece_score is not None:
                    total = before + piece_score
                    if total > best or (total == best and count_before + 1 < fewest):
                        best, fewest = total, count_before + 1
        return best, fewest, still_open

    def count(self, word: str) -> int:
        text = WORD_START + word
        shared = 0
        for character, other in zip(text, self.last, strict=False):
            if character != other:
                break
            shared += 1
        del self.branch[shared + 1 :]
        self.last = text[:TRIE_DEPTH]
        node = self.branch[-1]
        for character in self.last[shared:]:
            node = self._next(node, character)
            self.branch.append(node)
        for character in text[TRIE_DEPTH:]:
            node = self._next(node, character)
        return node[1]


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in runs of about RUN_CHARACTERS characters; nulls are empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= RUN_CHARACTERS:
            yield run
            run, size = [], 0
    yield run


def count_batches(batches: Iterable[pa.RecordBatch], trie: SharedTrie) -> Iterator[pa.RecordBatch]:
    """doc_id, n_words and n_tokens for batches of doc_id and text."""
    counts: dict[str, int] = {}
    remembered = 0
    for batch in batches:
        n_words, n_tokens = [], []
        for run in _runs(batch.column(1)):
            if remembered > RUN_CHARACTERS:
                counts, remembered = {}, 0
            new: set[str] = set()
            for text in run:
                new.update(text.split())
            new.difference_update(counts)
            for word in sorted(new):
                counts[word] = trie.count(word)
                remembered += len(word)
            for text in run:
                words = text.split()
                n_words.append(len(words))
                n_tokens.append(sum(map(counts.__getitem__, words)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
        )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_words and n_tokens of each document (doc_id, text).

    Words are runs of characters other than white space, each with a word-start mark
    before it. Null and empty texts have none. Whole texts count; words beyond the trie's
    depth go through the same steps without being stored. ``model_file`` must be readable
    on every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        trie = SharedTrie(piece_scores(model_file))
        gc.disable()  # the tries have no cycles, and looking for them takes half as long as counting
        try:
            yield from count_batches(batches, trie)
        finally:
            gc.enable()

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_words long, n_tokens long")
