"""Reading text columns of Arrow batches as byte arrays, and finding their words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replaylab.llm.pieces import span_keys

SLICE_BYTES = 500_000


def texts_of(column: pa.Array) -> pa.Array:
    """The column as long strings without nulls (a null becomes an empty text)."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, joined UTF-8 bytes and text offsets, for runs of texts of about ``limit`` bytes."""
    texts = texts_of(column)
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=1)
def lower_table() -> np.ndarray:
    """Maps A-Z to a-z and leaves every other byte alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


@lru_cache(maxsize=1)
def alphanumeric_bytes() -> np.ndarray:
    """Bytes of words made of digits, letters a-z and everything beyond ASCII (after lower-casing)."""
    table = np.zeros(256, bool)
    table[48:58] = table[97:123] = table[128:] = True
    return table


@lru_cache(maxsize=1)
def unspaced_bytes() -> np.ndarray:
    """Bytes of words that only blanks, tabs and line ends separate."""
    table = np.ones(256, bool)
    table[9:14] = table[32] = False
    return table


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lower-cased words of joined texts: starts, ends and keys, and where each text's words begin."""
    low = lower_table()[data]
    inside = word_bytes[low]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begin[cuts] = inside[cuts]
    starts = np.flatnonzero(begin)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begin[1:]
    ends = np.flatnonzero(last) + 1
    return starts, ends, span_keys(low, starts, ends), np.searchsorted(starts, offsets)
