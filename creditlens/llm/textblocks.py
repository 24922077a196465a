"""Vectorised word and line hashing over Arrow text columns, for use inside Spark tasks.

A text column's UTF-8 bytes lie in one buffer. Words and lines are found and
hashed for many rows at once with numpy, a few megabytes at a time, so a task
needs little memory beyond its Arrow batch. White space is the six ASCII
characters space, tab, line feed, vertical tab, form feed and carriage return;
A-Z count as a-z. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20
#: Odd multipliers of the two polynomial hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_TEXT = np.ones(256, bool)
_TEXT[list(SPACES)] = False
# a-z and A-Z get one value; none is 0, so that length matters
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and base ** -i modulo 2 ** 64 for i < 2 ** bits."""
    found = []
    for b in (base, pow(base, -1, 1 << 64)):
        row = np.full(1 << bits, b, np.uint64)
        row[0] = 1
        found.append(np.multiply.accumulate(row))
    return found[0], found[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its rows' bounds in them (one more than there are rows)."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _blocks(data: np.ndarray, bounds: np.ndarray, stop: int) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK_BYTES that end at a row's end or behind a ``stop`` byte."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            row = int(bounds[np.searchsorted(bounds, end, "right") - 1])
            step = BLOCK_BYTES // 8
            while row <= at and end < len(data):
                near = np.flatnonzero(data[end:end + step] == stop)
                if len(near):
                    row = end + int(near[0]) + 1
                else:
                    end += step
                    row = int(bounds[np.searchsorted(bounds, min(end, len(data)), "right") - 1])
            end = row if row > at else len(data)
        yield at, end
        at = end


def _spans(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs without white space; a run also ends at each cut."""
    text = _TEXT[data]
    start = text.copy()
    start[1:] &= ~text[:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    start[cuts] = text[cuts]
    end = text.copy()
    end[:-1] &= ~text[1:]
    end[cuts - 1] = text[cuts - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each range; equal bytes get equal hashes wherever they stand."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(base, max(20, int(len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's bounds among them."""
    data, bounds = text_bytes(column)
    hashes, ends_at = [], []
    for at, to in _blocks(data, bounds, 32):
        part = data[at:to]
        starts, ends = _spans(part, bounds - at)
        hashes.append(_hash(part, starts, ends, BASES[0]))
        ends_at.append(starts + at)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(ends_at), bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each row's bounds among them.

    A row with fewer words gives one hash of all its words; one without words none.
    """
    count = np.diff(bounds)
    total = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_bounds = np.concatenate([[0], np.cumsum(total)])
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled += words[k:k + len(rolled)] * np.uint64(pow(BASES[1], k + 1, 1 << 64))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], total) + np.arange(out_bounds[-1])
    short = (count < size) & (count > 0)
    out = np.zeros(len(first), np.uint64)
    whole = ~np.repeat(short, total)
    out[whole] = rolled[first[whole]]
    for row in np.flatnonzero(short):
        own = words[bounds[row]:bounds[row + 1]]
        scale = [pow(BASES[1], k + 1, 1 << 64) for k in range(len(own))]
        out[out_bounds[row]] = (own * np.array(scale, np.uint64)).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), out_bounds


def shingle_blocks(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``shingles`` of the column's texts, for about BLOCK_BYTES of whole rows at a time."""
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        yield shingles(*word_hashes(column.slice(at, to - at)), size)
        at = to


def line_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes and the length in code points of each line's key; rows' bounds among the lines.

    Lines are what lies between line feeds, so an empty row has one empty line. A
    line's key is the line without white space at both ends, A-Z taken as a-z.
    """
    data, bounds = text_bytes(column)
    feeds = np.flatnonzero(data == 10)
    before = np.searchsorted(feeds, bounds)
    out_bounds = before + np.arange(len(bounds))
    n = int(out_bounds[-1] - out_bounds[0]) if len(bounds) > 1 else 0
    first, second, length = np.zeros(n, np.uint64), np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for at, to in _blocks(data, bounds, 10):
        part = data[at:to]
        starts, ends = _spans(part, bounds - at)
        if not len(starts):
            continue
        # a word's line: the line feeds before it and the rows begun before it
        line = np.searchsorted(feeds, starts + at) + np.searchsorted(bounds[1:], starts + at, "right")
        new = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
        lines, start, end = line[new], starts[new], ends[np.concatenate([new[1:], [len(line)]]) - 1]
        points = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        length[lines] = points[end] - points[start]
        first[lines] = _hash(part, start, end, BASES[0])
        second[lines] = _hash(part, start, end, BASES[1])
    return first, second, length, out_bounds
