"""Words of many texts at once, as 64-bit hashes, computed with numpy on Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Texts are taken
in blocks of bounded size, so the arrays of a task stay small however large its input is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(length, b, np.uint64))]) for b in (_BASE, _INVERSE))


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `block_bytes` of text each; a longer text has a range of its own."""
    ends = _offsets(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1)
        yield first, last
        first = last


def as_strings(column: pa.Array) -> pa.Array:
    """A text column with 64-bit offsets in which null is the empty text."""
    return column.cast(pa.large_string()).fill_null("")


def byte_ranges(texts: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of rows first to last, and where each row's begin (and the last one's end)."""
    offsets = _offsets(texts)[first : last + 1]
    start, end = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(texts.buffers()[2], np.uint8, end - start, start) if end > start else np.empty(0, np.uint8)
    return raw, offsets - start


def digest_ranges(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, by differences of a running polynomial sum."""
    power, inverse = _powers(max(BLOCK_BYTES * 2, 1 << len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of rows first to last, and where each row's words begin (and end)."""
    raw, offsets = byte_ranges(texts, first, last)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1] | edge[1:-1]
    closes[:-1] &= ~word[1:] | edge[1:-1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return digest_ranges(_LOWER[raw], opens, closes), np.searchsorted(opens, offsets)


def shingle_sets(texts: pa.Array, first: int, last: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of `width` words of each row: sorted hashes, and where each row's begin.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words, bounds = word_hashes(texts, first, last)
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    runs, short = np.zeros(len(words), np.uint64), []
    for k in range(width):
        runs = runs * _BASE + padded[k : k + len(words)]
        begins = bounds[:-1][counts == k + 1] if k < width - 1 else bounds[:0]
        short.append((begins, runs[begins] ^ np.uint64(k + 1)))
    for begins, hashes in short:
        runs[begins] = hashes
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - bounds[row]
    kept = (place <= counts[row] - width) | (place == 0)
    runs, row = mix(runs[kept]), row[kept]
    begins = np.searchsorted(row, np.arange(len(counts) + 1))
    for begin, end in pairwise(begins.tolist()):
        runs[begin:end].sort()
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    return runs[fresh], np.searchsorted(row[fresh], np.arange(len(counts) + 1))
