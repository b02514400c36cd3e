"""Pack tokenised documents into training sequences of a fixed length.

Documents become token ids, cut into pieces of at most one sequence. Pieces are dealt
into random groups of a bounded size; each group is packed on its own by first-fit
decreasing, where a tournament tree over the free room of the open sequences finds the
first one that fits. The result is an index: which ids of which document lie where.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

GROUP_PIECES = 20_000

#: How the byte-level vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def text_encoder(ranks_file: str) -> Callable[[str], np.ndarray]:
    """Function from a text to its ids, for a file of base64 byte strings and their ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``length``.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32
    (checksum of the ids as little-endian 32-bit numbers) and doc_tokens. A null text
    counts as empty, which leaves the closing id alone. Rows that repeat an id are
    separate documents. ``ranks_file`` must be readable on every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches):
        encode = text_encoder(ranks_file)
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])], names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    )


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in it for each length, the longest first, each in the first bin with room."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the larger of room[2i] and room[2i + 1]; the bins are the leaves
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            largest = max(room[2 * node], room[2 * node + 1])
            if room[node] == largest:
                break
            room[node] = largest
    return bins, offsets


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Place pieces (doc_id, start, length, ...) into sequences: adds sequence_id and offset.

    Offsets have no gaps from 0. The pieces are written to the checkpoint folder first,
    so that counting and packing don't tokenise twice. An empty table gives no rows.
    """
    pieces = pieces.checkpoint()
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    columns = schema.names

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=bins * groups + key[0], offset=offsets)[columns]

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(place, schema)
