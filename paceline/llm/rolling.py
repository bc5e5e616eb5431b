"""Fingerprints of words, n-grams and byte strings for whole Arrow batches at a time.

A batch's texts stay in Arrow's own buffer. Prefix sums of a polynomial hash give
the fingerprint of any stretch in constant time, so the cost of an n-gram does not
depend on n, and no Python object is made for a word. A fingerprint joins two
polynomials modulo a prime. Modulo a power of two, regular sequences of some thousand
items would share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_PRIME = (1 << 31) - 1
#: Of each polynomial: its base, and which bits of a value it takes.
_POLYNOMIALS = [(1_220_703_125, np.uint64(0)), (742_938_285, np.uint64(31))]
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection, so different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _reduced(x: np.ndarray) -> np.ndarray:
    return x % np.uint64(_PRIME)


def _folded(x: np.ndarray) -> np.ndarray:
    """x as a number of at most 33 bits with the same remainder; 2 ** 31 leaves 1."""
    low = x & np.uint64(_PRIME)
    x >>= np.uint64(31)
    low += x
    return low


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo the prime."""
    if len(_powers.get(base, ())) < n:
        powers = np.ones(1, np.uint64)
        while len(powers) < max(n, CHUNK_BYTES + 1):
            powers = np.append(powers, _reduced(powers * np.uint64(pow(base, len(powers), _PRIME))))
        _powers[base] = powers[: max(n, CHUNK_BYTES + 1)].astype(np.uint32)
    return _powers[base][:n]


class Rolling:
    """Constant-time fingerprints of stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros((len(_POLYNOMIALS), len(values) + 1), np.uint64)
        for sums, (base, shift) in zip(self.sums, _POLYNOMIALS):
            part = values >> shift
            part &= np.uint64(_PRIME)
            part *= _power(base, len(values))
            np.cumsum(_folded(part), out=sums[1:])

    def stretch(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Fingerprints of the stretches [start, end)."""
        found = np.uint64(0)
        for sums, (base, _) in zip(self.sums, _POLYNOMIALS):
            back = _power(pow(base, -1, _PRIME), len(sums))[starts]
            found = found << np.uint64(31) | _reduced(_reduced(sums[ends] - sums[starts]) * back)
        return mixed(found)

    def grams(self, n: int) -> np.ndarray:
        """Fingerprint of the n values from each position on that has as many."""
        count = max(0, self.sums.shape[1] - n)
        return self.stretch(slice(0, count), slice(n, n + count))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about CHUNK_BYTES of text or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of bytes, and where each begins; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words `[^\\x20\\x09-\\x0D]+` of a column of texts.

    starts, ends: the byte range of each word in data; first: for each row, the index
    of its first word, with the number of all words at the end; hashes: fingerprints.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(column)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACES[self.data]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = self.offsets[1:-1]
        edges = cuts[(cuts > 0) & (cuts < len(self.data))]
        begins[edges] = inside[1:-1][edges]
        stops[edges - 1] = inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        letters = _LOWER[self.data] if lower else self.data
        self.hashes = Rolling(_BYTE_VALUES[letters]).stretch(self.starts, self.ends)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def remaining(first: np.ndarray) -> np.ndarray:
    """For each item of rows that begin at `first`, how many items its row has from there on."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over each run of `width` values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def least_grams(grams: np.ndarray, gram: int, length: int) -> np.ndarray:
    """For each stretch of `length` items, the least of the n-grams inside it.

    The choice depends on the stretch alone, so equal stretches choose alike.
    """
    width = length - gram + 1
    return _sliding(grams, width, np.minimum) if len(grams) >= width else grams[:0]


def anchors(grams: np.ndarray, left: np.ndarray, gram: int, length: int) -> np.ndarray:
    """Positions of winnowed anchors: n-grams that some stretch of `length` items chooses.

    left[i] is how many items the row of item i has from there on; stretches do not
    cross rows.
    """
    width, least = length - gram + 1, least_grams(grams, gram, length)
    if not len(least):
        return np.zeros(0, np.int64)
    around = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    around[width - 1 : width - 1 + len(least)] = np.where(left[: len(least)] >= length, least, np.uint64(0))
    return np.flatnonzero((_sliding(around, width, np.maximum) == grams) & (grams > 0))
