"""Hashed character n-grams of a text as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_CHARS = 1 << 18


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_buckets(codes: np.ndarray, longest: int, bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers (below 2**bits) of every n-gram of 1 to ``longest`` characters.

    Long texts come in slices that overlap by ``longest - 1`` characters, so memory
    stays bounded; the n-grams inside an overlap count once.
    """
    for start in range(0, len(codes), SLICE_CHARS):
        part = codes[start : start + SLICE_CHARS + longest - 1]
        rolling = np.zeros(len(part) + 1, np.uint32)
        for n in range(1, longest + 1):
            if len(part) < n:
                break
            rolling = rolling[:-1] * np.uint32(16777619) + part[n - 1 :] + np.uint32(n)
            yield (rolling[:SLICE_CHARS] * np.uint32(2654435769)) >> np.uint32(32 - bits)
