"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

Texts of a batch share one byte buffer, so words are found and hashed for many
texts at once.  Two different words get the same hash with a chance of about
1 in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but letters and digits.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1_000_000


@dataclass
class Words:
    """Words of some texts in order; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int  #: number of the first text within the batch
    hashes: np.ndarray
    bounds: np.ndarray
    endings: np.ndarray | None = None  #: last two bytes of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The number (from 0) of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: bytes) -> np.ndarray:
    """Value of each byte, A-Z as a-z and separators as 0."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values[list(separators)] = 0
    return values


def _hashed(data: np.ndarray, text_starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and last two bytes of every word; a word ends where a text ends."""
    value = values[data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = text_starts[text_starts < len(data)]
    begins[inner] = inside[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.empty(0, np.uint64)
    gaps = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(gaps.max(), np.uint64(0x5851F42D4C957F2D)))
    places = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(ends)
    endings = value[ends] << np.uint64(9) | np.where(ends > starts, value[ends - 1], np.uint64(0))
    return mix(np.add.reduceat(value[starts[0]:] * powers[places], starts - starts[0]) + _STEP), starts, endings


def batch_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[Words]:
    """Words of a string array, A-Z in lower case, a few megabytes of text at a time.  Null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    values = _byte_values(separators)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        hashes, starts, endings = _hashed(data[offsets[first]:offsets[last]], at[:-1], values)
        yield Words(first, hashes, np.searchsorted(starts, at), endings)
        first = last


def windows(words: Words, size: int, short: bool = False) -> Words:
    """Hashes of all runs of ``size`` words within a text.

    With ``short``, a text of fewer words, but at least one, gives one hash of
    all its words.
    """
    n, counts = len(words.hashes), words.counts
    hashes = np.zeros(n, np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    left = words.bounds[1:][words.texts()] - np.arange(n) if n else np.empty(0, int)
    for k in range(size):
        factor = np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2 ** 64))
        hashes += np.where(left > k, padded[k:k + n], np.uint64(0)) * factor
    keep = left >= size
    wanted = np.maximum(counts - size + 1, 0)
    if short:
        few = (counts > 0) & (counts < size)
        keep[words.bounds[:-1][few]] = True
        wanted = np.where(few, 1, wanted)
    return Words(words.first, mix(hashes[keep]), np.append(0, np.cumsum(wanted)))


class HashTable:
    """Finds which of many hashes belong to a known set, mostly by one look at a slot."""

    def __init__(self, known: np.ndarray, bits: int = 20):
        self.known = np.unique(known)
        self._mask = np.uint64(2 ** bits - 1)
        slots = self.known & self._mask
        self._slot = np.full(2 ** bits, -1, np.int32)
        self._slot[slots] = np.arange(len(self.known), dtype=np.int32)
        self._shared = np.bincount(slots.astype(np.int64), minlength=2 ** bits) > 1

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a known one, and its number in ``known``."""
        slots = hashes & self._mask
        number = self._slot[slots]
        places = np.flatnonzero(number >= 0)
        number = number[places]
        other = np.flatnonzero(self._shared[slots[places]])
        number[other] = np.minimum(np.searchsorted(self.known, hashes[places[other]]), len(self.known) - 1)
        same = self.known[number] == hashes[places] if len(places) else np.empty(0, bool)
        return places[same], number[same]
