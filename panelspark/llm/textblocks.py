"""Vectorised work on whole texts: byte blocks, words, and 64-bit hashes of spans and word windows.

Functions here run inside Spark tasks on Arrow batches. A block is a run of documents whose UTF-8
bytes lie end to end in one numpy array, so one numpy call works on thousands of texts. Blocks hold
about ``BLOCK_BYTES`` each, which bounds a task's memory however many rows a batch has; a text
longer than that is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
#: Multiplier of the 64-bit mixing step (splitmix64).
MIX = np.uint64(0xBF58476D1CE4E5B9)
MIX2 = np.uint64(0x94D049BB133111EB)
#: Odd base of the word-window polynomial.
WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Its inverse modulo 2**64.
WINDOW_INVERSE = np.uint64(pow(int(WINDOW_BASE), -1, 1 << 64))


class Block(NamedTuple):
    """Documents end to end: rows of the batch, their bytes, and where each document starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
        whole = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(whole, whole[first] + size, "right")) - 1)
            offsets = whole[first : last + 1]
            yield Block(batch.slice(first, last - first), data[offsets[0] : offsets[-1]], offsets - offsets[0])
            first = last


def ids(rows: pa.RecordBatch) -> pa.Array:
    """The column doc_id. Fields of a compound id may be null in what it returns, as Spark expects of results."""
    column = rows.column("doc_id")
    if not pa.types.is_struct(column.type):
        return column
    return pa.StructArray.from_arrays(column.flatten(), [field.name for field in column.type])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix64's finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * MIX
    values = (values ^ (values >> np.uint64(27))) * MIX2
    return values ^ (values >> np.uint64(31))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every run of marked bytes; runs never cross documents."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = offsets[(offsets > 0) & (offsets < len(inside))]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edge] = inside[edge]
    ends[:-1] &= ~inside[1:]
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every word: runs of bytes other than space and \\t to \\r."""
    return runs((data != 32) & (data - np.uint8(9) > 4), offsets)


#: Bytes of letters in lower case: A-Z become a-z, other ASCII signs 0, bytes of longer characters stay.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


#: Bytes with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def eights(data: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as one row, zeros past the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))


def loaded(view: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as a little-endian integer."""
    return np.ascontiguousarray(view[at]).view("<u8").ravel()


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    view = eights(data)
    length = ends - starts
    out = length.astype(np.uint64) * WINDOW_BASE
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        left = ends[todo] - at
        value = loaded(view, at)
        short = np.clip(left, 0, 8).astype(np.uint64) * np.uint64(8)
        value = np.where(left >= 8, value, value & ((np.uint64(1) << (short & np.uint64(63))) - np.uint64(1)))
        out[todo] = mix(out[todo] + value)
        more = left > 8
        todo, at = todo[more], at[more] + 8
    return out


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive items; entry i covers items i to i + length - 1."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done = None, 0
    power, width, base = items, 1, np.array([WINDOW_BASE])
    while True:
        if length & width:
            part = power[done : done + n]
            out = part.copy() if out is None else out * base + part
            done += width
        if width * 2 > length:
            return mix(out)
        power = power[: len(power) - width] * base + power[width:]
        base, width = np.multiply(base, base, dtype=np.uint64), width * 2


def prefix_polynomial(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of hash * WINDOW_BASE**place up to each place, and the inverse powers that move a difference of two back to place 0."""
    weight = np.cumprod(np.full(len(hashes), WINDOW_BASE))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * weight)]), np.cumprod(np.full(len(hashes), WINDOW_INVERSE))
