"""Words of whole Arrow batches as Arrow arrays, cut with numpy instead of one Python object a word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from placelens.llm.words import SLICE_BYTES, WHITE_SPACE


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text are no ASCII white space."""
    blank = np.zeros(256, bool)
    blank[list(WHITE_SPACE)] = True
    return ~blank[data]


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to A-Z, a-z or U+00C0 to U+00FF."""
    # All characters from U+00C0 to U+00FF, and no others, begin with byte C3.
    lead = data == 0xC3
    after = np.append(False, lead[:-1]) if len(data) else lead
    return ((data | 32) >= 97) & ((data | 32) <= 122) & (data < 128) | lead | after


def word_arrays(texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray],
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.StringArray, np.ndarray]]:
    """Runs of bytes that are ``inside`` a word, for about ``slice_bytes`` of text at a time.

    Gives the number of the first text, the words, and where the words of each
    text begin, with the end of the last.  Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        part, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        inner = inside(part)
        begins = inner.copy()
        begins[1:] &= ~inner[:-1]
        heads = at[:-1][at[:-1] < len(part)]
        begins[heads] = inner[heads]
        starts = np.flatnonzero(begins)
        letters = part[inner]
        ends = np.append(np.cumsum(inner)[starts] - 1, len(letters)).astype(np.int32)
        yield first, pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters)), np.searchsorted(starts, at)
        first = last
