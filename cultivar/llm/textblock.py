"""A batch of texts as one array of UTF-8 bytes, for vectorised text work.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Every hash here is 64 bits wide and equal for
equal bytes on every machine, so that hashes of different tasks can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomial and of the final mix (the murmur3 finaliser's constants).
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= MIX_1
    x ^= x >> np.uint64(33)
    x *= MIX_2
    x ^= x >> np.uint64(33)
    return x


# One random-looking value per byte, so that the polynomial never sees small numbers.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def window_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive 64-bit values (empty when fewer than k), by doubling."""
    n = len(values) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, width, done, out = values, 1, 0, None
    step = BASE
    while True:
        if k & width:
            piece = power[done : done + n]
            out = piece.copy() if out is None else mix(out * BASE + np.uint64(width)) + piece
            done += width
        if done == k:
            return mix(out)
        power = mix(power[:-width] * step + np.uint64(width)) + power[width:]
        width *= 2


@dataclass
class TextBlock:
    """Texts laid end to end: row i holds data[starts[i]:starts[i + 1]]."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "TextBlock":
        """The texts of an Arrow string column; a null counts as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string())
        if column.null_count:
            column = column.fill_null("")
        _, offsets, data = column.buffers()
        starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(whole[starts[0] : starts[-1]], starts - starts[0])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lower_ascii(self) -> "TextBlock":
        """The same texts with A to Z in lower case."""
        upper = (self.data >= 65) & (self.data <= 90)
        return TextBlock(self.data + upper.astype(np.uint8) * np.uint8(32), self.starts)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word in data, and how many words each row has."""
        blank = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(blank, out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= blank_before(inside, self.starts)
        first = np.flatnonzero(begins)
        ends = inside[:-1] & ~(inside[1:] & ~begins[1:])
        last = np.flatnonzero(ends) + 1
        return first, last, np.diff(np.searchsorted(first, self.starts))


def blank_before(inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For positions 1 and on: is the one before it outside a word or in another row?"""
    out = ~inside[:-1]
    cuts = starts[(starts > 0) & (starts < len(inside))]
    out[cuts - 1] = True
    return out


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each byte span [first, last); spans are not empty, don't overlap and are in order."""
    parts = [_span_hashes(data, first[i : i + 100_000], last[i : i + 100_000]) for i in range(0, len(first), 100_000)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    length = last - first
    begins = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(begins, length)
    powers = np.full(int(length.max()), BASE)
    powers[0] = 1
    powers = mix(np.multiply.accumulate(powers))
    terms = BYTE_VALUES[data[np.repeat(first, length) + place]] * powers[place]
    return mix(np.add.reduceat(terms, begins) ^ length.astype(np.uint64))


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """The batch in pieces of about limit bytes of text, so that work arrays stay small.

    A text longer than that is a piece of its own.
    """
    block = TextBlock.of(batch.column(column))
    row = 0
    while row < len(block):
        until = max(row + 1, int(np.searchsorted(block.starts, block.starts[row] + limit, side="right")) - 1)
        starts = block.starts[row : until + 1]
        yield batch.slice(row, until - row), TextBlock(block.data[starts[0] : starts[-1]], starts - starts[0])
        row = until


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of values[starts[i]:starts[i + 1]] for each row i."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]
