"""Texts of an Arrow batch as NumPy arrays: bytes, words, and hashes of windows over them.

Everything works on whole texts.  A batch is cut into blocks of several documents
so that the working arrays stay small; a document is never split between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x *= _M1
    x ^= x >> np.uint64(29)
    x *= _M2
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def lower_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z and the accented Latin capitals (À to Þ) in lower case."""
    data = LOWER_ASCII[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data[accented] += 32
    return data


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for blocks of about ``limit`` bytes.

    ``offsets`` has one more entry than the block has rows; a null text is empty.
    A text longer than the limit forms a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word's index per row (one entry more).

    Words are runs of bytes other than blank, tab, line feed, vertical tab, form
    feed and carriage return; they never reach across rows.
    """
    solid = ~IS_BLANK[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = False, False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``values``; equal content hashes equally wherever it stands."""
    size = 1 << max(18, int(len(values)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` values, built by doubling shorter windows."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    hashes, have = values, 1
    while have < length:
        step = min(have, length - have)
        hashes = _pair(hashes[:-step], hashes[step:])
        have += step
    return hashes


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * _M1
    out ^= out >> np.uint64(31)
    out += right
    out *= _M2
    out ^= out >> np.uint64(32)
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each window of ``width`` values, in two running passes."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(values: np.ndarray, offsets: np.ndarray, length: int,
                  gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of ``length`` values into runs that share an anchor.

    The anchor of a window is the smallest-hashed of its grams of ``gram`` values,
    the leftmost if several are equal, so equal windows have equal anchors wherever
    they stand.  Neighbouring windows with the same anchor position form a run.
    Returns per run: row, start within the row, number of windows, anchor hash and
    the hash of all values that its windows cover.  Every window is in exactly one
    run; rows shorter than ``length`` have none.
    """
    width = length - gram + 1
    grams = window_hashes(values, gram)
    if len(values) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    keyed = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_min(keyed, width) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(place)), "right") - 1
    inside = np.arange(len(place)) + length <= offsets[row + 1]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new & inside)
    # Windows that reach past their row follow the row's last whole one, so a run ends at the
    # next break or at the last window inside.
    marks = np.flatnonzero(new | ~inside)
    count = np.append(marks, len(place))[np.searchsorted(marks, first, "right")] - first
    anchor = mix(grams[place[first]])
    content = span_hashes(values, first, first + count + length - 1)
    return row[first], first - offsets[row[first]], count, anchor, content
