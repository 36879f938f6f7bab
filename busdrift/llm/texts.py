"""Vectorised hashing of the texts in an Arrow column.

Texts are laid end to end, each closed by a line feed, and hashed through prefix sums:
the hash of any byte range is then two look-ups, so words, lines, shingles and sliding
windows of a whole batch are hashed without a Python loop over documents.  Hashes are
64-bit, depend on the bytes alone, and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C17  # odd, and one below a multiple of 8
NEVER = np.zeros(256, bool)
SPACE = NEVER.copy()
SPACE[[9, 10, 11, 12, 13, 32]] = True
LINE = NEVER.copy()
LINE[10] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def keyed(x: np.ndarray, key: int | np.ndarray) -> np.ndarray:
    """An independent hash of ``x`` for each ``key``."""
    keys = np.atleast_1d(key).astype(U64) + U64(1)
    return mix(np.asarray(x, U64) + keys * U64(0xD1B54A32D192ED03))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as doubles in (0, 1)."""
    return ((x >> U64(12)).astype(np.float64) + 0.5) / 2**52


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0xA0761D6478BD642F))
_powers = [np.ones(1, U64), np.ones(1, U64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64, to the powers 0 to n at least."""
    if len(_powers[0]) <= n:
        size = n * 5 // 4 + 1
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Texts:
    """Some texts laid end to end: ``data``, with text i at ``bounds[i]:bounds[i + 1]``
    (its closing line feed included)."""

    def __init__(self, column: pa.Array):
        closed = pc.binary_join_element_wise(column, pa.scalar("", column.type), pa.scalar("\n", column.type))
        width = np.int64 if pa.types.is_large_string(column.type) else np.int32
        offsets = np.frombuffer(closed.buffers()[1], width)[closed.offset: closed.offset + len(closed) + 1]
        self.data = np.frombuffer(closed.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
        self.bounds = offsets.astype(np.int64) - int(offsets[0])
        self._prefix = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``starts[k]:ends[k]``."""
        power, inverse = _power_tables(len(self.data))
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, U64)
            np.cumsum(BYTE_VALUES[self.data] * power[: len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts] + (ends - starts).astype(U64))

    def pieces(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that are not separators."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[:-1] = ~separators[self.data]
        edge = np.diff(inside, prepend=np.int8(0))
        return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that each (ascending) position lies in."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds)))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of a batch with about ``size`` bytes of text each, and their texts; null texts
    come as empty ones.  Memory then follows the longest text, not the batch."""
    texts = pc.fill_null(batch.column(column), "")
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def word_shingles(texts: Texts, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the text of each, and each text's number of
    words.  A text with fewer words, but at least one, has one shingle of them all."""
    starts, ends = texts.pieces(SPACE)
    words, owner = texts.hashes(starts, ends), texts.owner(starts)
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - first[owner]
    room = counts[owner] - place
    padded = np.concatenate([words, np.zeros(size, U64)])
    hashed = np.zeros(len(words), U64)
    for k in range(size):
        hashed *= U64(BASE)
        hashed += padded[k: k + len(words)]
    for i in np.flatnonzero((place == 0) & (room < size)):
        hashed[i] = np.bitwise_xor.reduce(keyed(words[i: i + room[i]], 0) * np.arange(1, 2 * room[i], 2, dtype=U64))
    lead = np.flatnonzero((room >= size) | (place == 0))
    return mix(hashed[lead]), owner[lead], counts


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from its values laid end to end."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
