"""Vectorised text handling on Arrow buffers.

Tasks that need more than Spark's built-in functions read a column of texts as
the UTF-8 bytes of many rows at once. Words, lines and n-grams are then index
arrays over those bytes, and numpy works on all rows of a block together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_ROW = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Block:
    """Neighbouring rows: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of one number per byte over each row."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into runs of whole rows of about ``limit`` bytes; NULL reads as empty.

    A single longer text is a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, ends, raw = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield Block(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


@dataclass
class Spans:
    """Byte spans inside a block, in order, with the row that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def words(block: Block) -> Spans:
    """Runs of bytes other than the space and tab to carriage return; none crosses a row's end."""
    data = block.data
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = block.offsets[:-1]
    begins[edges] = inside[edges]
    stops = inside[:-1] & ~inside[1:]
    edges = block.offsets[1:][block.offsets[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(stops) + 1, block.row_of(starts))


def lines(block: Block) -> Spans:
    """The pieces of each row between line feeds, empty ones included."""
    feeds = np.flatnonzero(block.data == 10)
    starts = np.concatenate((block.offsets[:-1], feeds + 1))
    rows = np.concatenate((np.arange(len(block)), block.row_of(feeds)))
    ends = np.concatenate((feeds, block.offsets[1:]))
    order, order_ends = np.lexsort((starts, rows)), np.lexsort((ends, np.concatenate((block.row_of(feeds), np.arange(len(block))))))
    return Spans(starts[order], ends[order_ends], rows[order])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64, kept for the longest block so far."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))
        return cls.up, cls.down


def rolling(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span."""
    up, _ = _Powers.of(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    _, down = _Powers.of(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, hash)`` of every run of ``width`` words that lies within one row."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= np.uint64(_BASE)
        total += hashes[k : k + n]
    whole = rows[:n] == rows[width - 1 :]
    return np.flatnonzero(whole), mix(total[whole])


def in_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same row."""
    return mix(hashes + rows.astype(np.uint64) * _ROW)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    out = np.zeros(len(keys), bool)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as a binary array."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    )
