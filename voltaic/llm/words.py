"""Words of a text column as flat numpy arrays, many documents at a time.

A word is a maximal run of bytes other than space and 0x09-0x0D. Hashes are
64-bit: a word's bytes, and then a sequence's words, enter a polynomial sum
whose prefix sums give the hash of any word or word window in constant time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into arrays at once; a longer text is taken alone.
PIECE_BYTES = 1 << 20
RADIX = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # one past its last byte
    first: np.ndarray  # index of each text's first word, and the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """RADIX ** i and its inverse modulo 2 ** 64, for i below 2 ** bits."""
    inverse = pow(RADIX, -1, 1 << 64)
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full((1 << bits) - 1, r, np.uint64)))) for r in (RADIX, inverse))


def ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    power, inverse = _powers(max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with a bounded number of text bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = _buffers(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text (null: none); ``lower`` turns A-Z into a-z."""
    data, offsets = _buffers(texts)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    apart = np.ones(len(data) + 1, bool)
    apart[:-1] = ~inside
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], apart[:-2]))[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | apart[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hashes(words: Words) -> np.ndarray:
    """One 64-bit hash for each word."""
    scattered = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(RADIX))
    return ranges(scattered[words.data], words.starts, words.ends)


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values (those that cross texts are for the caller to leave out)."""
    starts = np.arange(max(0, len(values) - size + 1))
    return ranges(values, starts, starts + size)
