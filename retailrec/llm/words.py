"""Word hashes of Arrow text columns, computed on whole byte buffers at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

NON_ALNUM = np.ones(256, dtype=bool)
NON_ALNUM[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = False
NON_ALNUM[0x80:] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mix(x: np.ndarray, y: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """Hash two arrays of 64-bit values into one; order matters."""
    h = (x * _A) ^ (y + _B)
    h ^= h >> _SHIFT
    h *= _B
    h ^= h >> _SHIFT
    h *= _A
    h ^= h >> np.uint64(29)
    return h


class Words:
    """The words of some consecutive rows.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one
    entry per word; the words of row i are ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        solid = np.zeros(len(data) + 2, dtype=bool)
        solid[1:-1] = ~separators[data]
        begins = solid[1:-1] & ~solid[:-2]
        finishes = solid[1:-1] & ~solid[2:]
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[inner] = solid[1:-1][inner]
        finishes[inner - 1] = solid[1:-1][inner - 1]
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
        left = self.ends - self.starts
        hashes = mix(left.astype(np.uint64))
        todo, at = np.arange(len(left)), self.starts
        while len(todo):
            chunk = eights[at] & _MASKS[np.minimum(left, 8)]
            hashes[todo] = mix(hashes[todo], chunk)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
        return hashes

    def rows(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def slices(texts: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about SLICE_BYTES, so that memory
    follows the longest text and not the batch: (first row, end row, bytes,
    offsets). Null counts as empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        part = data[offsets[first] : offsets[end]]
        yield first, end, (LOWER[part] if fold_case else part), offsets[first : end + 1] - offsets[first]
        first = end


def words_in(
    texts: pa.Array, separators: np.ndarray = SPACES, fold_case: bool = False
) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, slice by slice: (first row, end row, words)."""
    for first, end, data, offsets in slices(texts, fold_case):
        yield first, end, Words(data, offsets, separators)


def row_hashes(words: Words) -> np.ndarray:
    """One hash per row of its whole word sequence."""
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes, place.astype(np.uint64)), dtype=np.uint64)])
    return mix(sums[words.bounds[1:]] - sums[words.bounds[:-1]], words.counts.astype(np.uint64))


def spread(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Combine each value with the ``length`` - 1 that follow it, by doubling."""
    reach = 1
    while reach < length and len(values):
        step = min(reach, length - reach)
        values = combine(values[: max(len(values) - step, 0)], values[step:])
        reach += step
    return values
