"""Vectorised hashing of words and word n-grams for the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased; all other bytes count as they
are.  Words become 64-bit hashes in numpy, a bounded block of bytes at a time,
so a very long text needs no more working memory than a short one beyond eight
bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes hashed at once; longer texts are cut between words.
BLOCK_BYTES = 1 << 20
#: Rows and bytes that Spark hands to a Python worker at once, to bound its memory.
BATCH_ROWS, BATCH_BYTES = 1000, 8 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.Generator(np.random.PCG64(20240501)).integers(
    1, 1 << 63, 256, dtype=np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
#: ASCII characters other than letters, which separate words that are to match
#: whatever punctuation stands beside them.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, whatever their length."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(
            np.cumprod(np.full(size, base, dtype=np.uint64)) for base in (_BASE, _BASE_INVERSE))
    up, down = _powers[size]
    return up[:n], down[:n]


def _hash_block(data: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in one block of bytes, which
    holds only whole words."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    np.logical_not(apart[data], out=inside[1:-1].view(bool))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    up, down = _power_table(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up, out=total[1:])
    if not len(start):
        return start, np.empty(0, np.uint64)
    return start, mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def word_hashes(texts: pa.Array, apart: np.ndarray = _SPACE) -> Iterator[np.ndarray]:
    """The word hashes of every text, in order; a null text has no words.
    ``apart`` marks the bytes that separate words."""
    joined: list[bytes] = []
    size = 0
    for value in texts:
        raw = (value.as_py() or "").encode("utf-8", "surrogatepass")
        if size and size + len(raw) > BLOCK_BYTES:
            yield from _hash_texts(joined, apart)
            joined, size = [], 0
        joined.append(raw)
        size += len(raw) + 1
    yield from _hash_texts(joined, apart)


def _hash_texts(texts: list[bytes], apart: np.ndarray) -> Iterator[np.ndarray]:
    if len(texts) == 1 and len(texts[0]) > BLOCK_BYTES:
        yield np.concatenate([_hash_block(np.frombuffer(part, np.uint8), apart)[1]
                              for part in _cut_between_words(texts[0])])
        return
    start, hashes = _hash_block(np.frombuffer(b" ".join(texts), np.uint8), apart)
    ends = np.cumsum([len(t) + 1 for t in texts])
    yield from np.split(hashes, np.searchsorted(start, ends[:-1])) if texts else []


def _cut_between_words(raw: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(raw):
        end = at + BLOCK_BYTES
        if end < len(raw):
            space = _SPACE[np.frombuffer(raw, np.uint8, offset=at)[BLOCK_BYTES:]]
            first = int(space.argmax())
            end = end + first if space[first] else len(raw)
        yield raw[at:end]
        at = end


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``n`` words; with fewer
    words, the whole sequence is the only one; without words there is none."""
    if not len(words):
        return words
    width = min(n, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + words[k:len(words) - width + 1 + k]
    return np.unique(mix(total))
