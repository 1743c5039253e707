"""Hashes of words and word sequences, computed on whole Arrow columns at once.

Words are maximal runs of bytes between ASCII separators, white space unless said
otherwise, so they never cut a character. All hashes are 64 bits wide and depend only on the words, not on the
task, batch or column they come from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are worked on in slices of about this many bytes, so that the arrays stay in the processor's cache.
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, log_size: int) -> np.ndarray:
    steps = np.full(1 << log_size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _power(base: int, size: int) -> np.ndarray:
    return _powers(base, max(16, int(size).bit_length()))[:size]


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += np.uint64(32)
    return mix(byte + np.uint64(1))


IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII white space, punctuation and control characters: words are then runs of letters and digits.
IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class Words:
    """The words of some texts: those of text i are ``starts[i]`` to ``starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    begin: np.ndarray  # of each word in ``data``, in bytes
    end: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.starts[i] : self.starts[i + 1]]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes together; a longer text is a range of its own."""
    _, at = text_buffer(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last
        first = last


def hash_words(texts: pa.Array, lower: bool, between: np.ndarray = IS_SPACE) -> Words:
    """Every word of every text; ``lower`` folds A-Z, ``between`` says which bytes separate words."""
    data, at = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins = inside[1:] & ~inside[:-1]
    cut = at[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]  # a text begins inside a run of word bytes
    begins[cut] = True
    ends = inside[:-1] & ~inside[1:]
    ends[cut] = True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * _power(BASE, len(data)), out=total[1:])
    hashes = mix((total[end] - total[begin]) * _power(INVERSE, len(data) + 1)[begin])
    return Words(hashes, np.searchsorted(begin, at), begin, end, data)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(BASE, len(hashes)), out=total[1:])
    return mix((total[length:] - total[:n]) * _power(INVERSE, n) + np.uint64(length))


def all_hashes(texts: pa.Array, lower: bool, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a whole column, one text after the other, and where each text's begin."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in slices(texts):
        words = hash_words(texts.slice(first, last - first), lower, between)
        starts.append(words.starts[1:] + starts[-1][-1])
        hashes.append(words.hashes)
    return np.concatenate(hashes), np.concatenate(starts)


def columns(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: the mostly equal high bytes then stand together and compress away."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def from_columns(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as in :func:`columns`, compressed by how often each byte occurs.

    Shuffles compress repeats only, and leave the uneven low bytes of word numbers as they are.
    """
    data = columns(numbers)
    return len(data).to_bytes(4, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return from_columns(pa.decompress(memoryview(data)[4:], int.from_bytes(data[:4], "little"), codec="zstd"), kind)
