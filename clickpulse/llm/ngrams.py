"""Character n-grams of whole texts, hashed into a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII letters stay, every other ASCII character parts words.
_LETTER_OR_SPACE = np.array([code if chr(code).isalpha() else 32 for code in range(128)], dtype=np.uint32)


def letter_codes(text: str) -> np.ndarray:
    """Lower-case code points with a space for each ASCII character that is no letter, and one at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    return np.where(codes < 128, _LETTER_OR_SPACE[codes & 127], codes)


def ngram_buckets(text: str, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each size, the bucket (below ``2 ** bits``) of every n-gram of the text, in order."""
    codes = letter_codes(text)
    hashed = np.zeros(len(codes), dtype=np.uint32)
    for size in range(1, max(sizes) + 1):
        if len(codes) < size:
            return
        hashed = hashed[:len(codes) - size + 1] * np.uint32(16777619) + codes[size - 1:]
        if size in sizes:
            yield ((hashed ^ np.uint32(size)) * np.uint32(2654435769)) >> np.uint32(32 - bits)


def chance(*seed: Column | str) -> Column:
    """A number from 0 to 1 that depends on the given values alone."""
    return F.pmod(F.xxhash64(*seed), F.lit(1 << 53)) / float(1 << 53)
