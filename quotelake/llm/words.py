"""Word splitting and hashing of whole text columns with numpy.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased; everything else separates.  That rule works on UTF-8 bytes, so a
column's Arrow buffer is split in a few vector operations, without creating a
Python string per word.  Words and word sequences are 64-bit hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, in bytes; a longer document is still taken whole.
#: Hashing takes some 30 times as much memory.
CHUNK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: Weights of a byte's place in a block, and their inverses.
_BLOCK = 1 << 15
_POWER = np.cumprod(np.full(_BLOCK, _ODD, dtype=np.uint64))
_INVERSE = np.cumprod(np.full(_BLOCK, _ODD_INVERSE, dtype=np.uint64))


def lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LOWER = lower_ascii()
_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_IS_WORD = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _IS_WORD[_low:_high] = True
_IS_TOKEN = np.ones(256, dtype=bool)
_IS_TOKEN[[9, 10, 11, 12, 13, 32]] = False


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each row in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers outlive their task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


@dataclass
class Words:
    """Words of several texts: hash, place in the bytes, and ``rows[i]:rows[i + 1]`` as the words of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def _hash_slowly(word: np.ndarray) -> np.uint64:
    """A word's hash before mixing, for words of any length."""
    weight = np.cumprod(np.full(len(word), _ODD, dtype=np.uint64)) * _ODD_INVERSE
    return (_BYTE_VALUE[word] * weight).sum(dtype=np.uint64)


def split_words(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray = _IS_WORD) -> Words:
    """Split texts at the bytes that ``keep`` marks False, never joining two texts."""
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = keep[data]
    first = np.zeros(size + 1, dtype=bool)  # a text starts here, so a word can't run on
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    rows = np.searchsorted(starts, offsets)
    # A byte's weight depends on its place in a block of text; the word's own
    # place is divided out afterwards, so equal words get equal hashes.
    value = _BYTE_VALUE[data]
    for low in range(0, size, _BLOCK):
        value[low : low + _BLOCK] *= _POWER[: min(_BLOCK, size - low)]
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(value, out=total[1:])
    cut = (starts // _BLOCK + 1) * _BLOCK
    whole = ends <= cut
    place = starts % _BLOCK
    hashes = (total[np.where(whole, ends, cut)] - total[starts]) * _INVERSE[place]
    for i in np.flatnonzero(~whole):  # the few words that run into the next block
        hashes[i] = _hash_slowly(data[starts[i] : ends[i]])
    return Words(mix(hashes), starts, ends, rows)


def words_of(texts: pa.Array) -> Words:
    return split_words(*text_bytes(texts))


def tokens_of(texts: pa.Array) -> Words:
    """Runs of anything but ASCII white space, lower-casing A-Z."""
    return split_words(*text_bytes(texts), keep=_IS_TOKEN)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of each text, and row offsets.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    count = words.counts()
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    rows = np.concatenate([[0], np.cumsum(made)])
    place = np.arange(rows[-1]) - np.repeat(rows[:-1] - words.rows[:-1], made)
    left = np.repeat(words.rows[1:], made) - place
    out = np.zeros(len(place), dtype=np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        out *= _ODD
        out += np.where(left > i, padded[place + i], np.uint64(0))
    return mix(out), rows


def hash_strings(values: list[str]) -> np.ndarray:
    """The hashes that :func:`split_words` gives to these words."""
    data, offsets = text_bytes(pa.array(values, pa.string()))
    return split_words(data, offsets, np.ones(256, dtype=bool)).hashes
