"""Arrow string columns as flat byte arrays, in pieces that fit in memory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# White space that separates words: space and the control characters 9 to 13.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Slab:
    """Consecutive texts as one byte array.

    ``bounds`` has one more entry than there are texts; text ``i`` is
    ``data[bounds[i]:bounds[i + 1]]``.  ``first`` is the row of text 0 in the
    column that the slab was cut from.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slabs(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[Slab]:
    """Cut a string column into slabs of about ``most_bytes``.  Null counts as
    empty; a longer text makes a slab of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1
        end = min(max(end, at + 1), n)
        yield Slab(at, whole[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_codes(lower: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte; with ``lower``, A-Z share the
    codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as needed
    so far.  Travels to other processes empty."""

    BASE = 0xD6E8FEB86659FD93

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __reduce__(self):
        return type(self), ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.empty(1 << max(21, int(n - 1).bit_length()), dtype=np.uint64)
            for name, base in (("up", self.BASE), ("down", pow(self.BASE, -1, 1 << 64))):
                steps[:] = base
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


POWERS = Powers()


@dataclass
class Words:
    """The words of a slab: byte ranges, hashes, for each text the range
    ``firsts[i]:firsts[i + 1]`` of its words, and one row of hashes per asked
    prefix length (that of the whole word where it is not longer)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    firsts: np.ndarray
    heads: np.ndarray


def words(slab: Slab, separators: np.ndarray = SPACES, codes: np.ndarray | None = None,
          prefixes: tuple[int, ...] = ()) -> Words:
    """Find the words of every text in ``slab`` and hash each one.

    The hash is a polynomial over the byte codes, taken from running sums, so
    the cost does not depend on the number of words.  Words with equal bytes
    (after the folding that ``codes`` applies) have equal hashes.
    """
    codes = byte_codes(True) if codes is None else codes
    n = len(slab.data)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(separators[slab.data], out=inside[:n])
    edge = np.zeros(n + 1, dtype=bool)
    edge[slab.bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:]
    start = np.flatnonzero(starts)
    ends[:n] &= ~inside[1:] | edge[1:]
    end = np.flatnonzero(ends[:n]) + 1
    up, down = POWERS.upto(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes[slab.data] * up[:n], out=total[1:])
    h = mix((total[end] - total[start]) * down[start] + STEP)
    heads = np.empty((len(prefixes), len(start)), dtype=np.uint64)
    for row, length in zip(heads, prefixes):
        cut = np.minimum(start + length, end)
        row[:] = np.where(cut < end, mix((total[cut] - total[start]) * down[start] - STEP), h)
    return Words(start, end, h, np.searchsorted(start, slab.bounds), heads)


# Letters, digits and all non-ASCII characters make up plain words.
BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def plain_words(slab: Slab, prefixes: tuple[int, ...] = ()) -> Words:
    """Words without punctuation, hashed regardless of case (ASCII and accented
    Latin letters)."""
    data = slab.data.copy()
    # Accented capitals follow the byte C3 and lie 32 below their small letters.
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    data[1:][capital] += 0x20
    return words(Slab(slab.first, data, slab.bounds), BREAKS, byte_codes(True), prefixes)


def passages(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive word hashes."""
    n = max(len(hashes) - length + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out += hashes[k:k + n] * np.uint64((int(STEP) * (2 * k + 1) | 1) % (1 << 64))
    return mix(out)
