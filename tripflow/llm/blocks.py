"""Texts as NumPy byte arrays: word positions and word hashes per block.

Operators that read whole texts run as ``mapInArrow`` stages. A batch is cut
into blocks of about a megabyte (a longer text is a block of its own), the
texts of a block are laid end to end in one byte array, and every step then
works on whole arrays, so Python never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_class(members: bytes, inverted: bool = False) -> np.ndarray:
    """A 256-entry truth table of the bytes in ``members``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return ~table if inverted else table


SPACE_SEPARATED = byte_class(WHITESPACE, inverted=True)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(buf: np.ndarray) -> np.ndarray:
    """A-Z in lower case; other letters stay as they are."""
    return _LOWER[buf]


@dataclass
class Block:
    """Neighbouring rows of a batch with their texts in one byte array.

    Text ``i`` is ``buf[first[i]:last[i]]``; a line feed stands between
    texts. A NULL text is empty.
    """

    rows: pa.RecordBatch
    buf: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The row number in the block for each byte position."""
        return np.searchsorted(self.first, positions, side="right") - 1

    def count(self, owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=len(self.first)).astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            base = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            parts = [t or b"" for t in column.slice(start, stop - start).to_pylist()]
            last = ends[start:stop] - base - 1
            yield Block(
                batch.slice(start, stop - start),
                np.frombuffer(b"\n".join(parts), np.uint8),
                last - sizes[start:stop] + 1,
                last,
            )
            start = stop


def spans(buf: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are in ``members``."""
    inside = np.zeros(len(buf) + 2, np.int8)
    inside[1:-1] = members[buf]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal values stay equal, others stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    size = max(1 << max(n - 1, 1).bit_length(), _PIECE)
    if size not in _POWERS:
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        pair = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        if size > _PIECE:
            return pair
        _POWERS[size] = pair
    return _POWERS[size]


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and apart.

    Hashes are differences of one running polynomial sum, taken over pieces of
    bounded length so that a very long text needs no more memory than its own
    bytes times a small factor.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        piece = buf[low : ends[j - 1]]
        up, down = _powers(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[piece] * up[: len(piece)], dtype=np.uint64, out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring values."""
    n = max(len(values) - width + 1, 0)
    acc = np.full(n, width, np.uint64)
    for k in range(width):
        acc = mix(acc * np.uint64(_BASE) + values[k : k + n])
    return acc
