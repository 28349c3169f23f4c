"""Words, lines and hashes of many texts at once, as numpy arrays over the
UTF-8 bytes of an Arrow column.

Spark hands a Python task Arrow batches; these helpers cut a batch into
slices of half a megabyte of text and find every word in a slice with array
operations, so no Python code runs per word and memory stays bounded by the
slice (or by the longest single text, if that is longer)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so nothing collides here)."""
    x = values.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    code = np.arange(256, dtype=_U64)
    if lower:
        code[65:91] += _U64(32)
    return mix(code + _U64(1))


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    forward = np.full(length, _BASE, dtype=_U64)
    backward = np.full(length, inverse, dtype=_U64)
    forward[0] = backward[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    forward, backward = _powers(max(SLICE_BYTES, 1 << int(length).bit_length()))
    return forward[:length], backward[:length]


class PrefixHash:
    """Polynomial hashes of any run of a sequence, from one pass of prefix sums."""

    def __init__(self, values: np.ndarray):
        forward, self._backward = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=_U64)
        np.cumsum(values * forward[:-1], out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._backward[starts]


PRIME = (1 << 31) - 1


@lru_cache(maxsize=4)
def _prime_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base modulo `PRIME`, and of its inverse."""
    found = []
    for base in (1_103_515_245, pow(1_103_515_245, -1, PRIME)):
        powers = np.ones(1, _U64)
        while len(powers) < length:
            powers = np.concatenate([powers, powers * _U64(pow(base, len(powers), PRIME)) % _U64(PRIME)])
        found.append(powers)
    return found[0], found[1]


def prime_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """31-bit polynomial hashes of runs of bytes, modulo a prime.

    `PrefixHash` works modulo a power of two, where some patterned texts collide
    whatever the base. They do not here, so the two together tell them apart."""
    forward, backward = _prime_powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum((data + _U64(1)) * forward[: len(data)] % _U64(PRIME), out=sums[1:])
    return (sums[ends] - sums[starts]) % _U64(PRIME) * backward[starts] % _U64(PRIME)


@dataclass(frozen=True)
class Texts:
    """Some consecutive texts of a batch: `data` holds their bytes, text i
    being data[starts[i]:ends[i]]; `first` is the batch row of the first."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self))

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.ends, positions, side="right")

    def hashes(self, lower: bool = False) -> PrefixHash:
        return PrefixHash(_VALUES[lower][self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words: runs of anything but ASCII white space."""
        return self.runs(~WHITE_SPACE[self.data])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes; a run never crosses from text to text."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edge = self.starts[(self.starts > 0) & (self.starts < len(inside))]
        opens[edge] = inside[edge]
        closes[edge - 1] = inside[edge - 1]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column in slices of about `limit` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        low = bounds[row]
        yield Texts(data[low : bounds[stop]], bounds[row:stop] - low, bounds[row + 1 : stop + 1] - low, row)
        row = stop
    pa.default_memory_pool().release_unused()


def sums_by_text(texts: Texts, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """How many items (or how much weight) each text of a slice owns, as whole numbers."""
    if weights is None:
        return np.bincount(owner, minlength=len(texts)).astype(np.int64)
    totals = np.bincount(owner, weights=weights, minlength=len(texts))
    return np.rint(totals).astype(np.int64)


def shingle_hashes(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside one text, and each run's first word."""
    last = len(words) - size + 1
    if last <= 0:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:last] == owner[size - 1 :])
    total = np.zeros(last, _U64)
    for step in range(size):
        total = mix(total + words[step : step + last])
    return total[first], first
