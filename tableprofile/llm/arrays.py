"""Small numpy helpers: Arrow text as bytes, ragged copies, hashes and hash tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = isinstance(texts, pa.LargeStringArray)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts with about ``limit`` bytes each, so that work memory stays small."""
    offsets = utf8(texts)[1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The first two columns (ids and texts) of record batches, in small runs of whole texts."""
    for batch in batches:
        at = 0
        for some in slices(batch.column(1)):
            yield batch.column(0).slice(at, len(some)), some
            at += len(some)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start+1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    """Where each key belongs in a table of ``size`` slots: the top bits of a product."""
    with np.errstate(over="ignore"):
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def build_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An open-addressing hash table (power-of-two size, at most a quarter full) as two arrays.

    The arrays have twice that size, so that probing needs no wrap at the end.
    """
    size = 1 << max(4, int(4 * len(keys) - 1).bit_length())
    table, found = np.full(2 * size, EMPTY), np.full(2 * size, -1, np.int64)
    slot, left = _slots(keys, size), np.arange(len(keys))
    while len(left):
        free = table[slot[left]] == EMPTY
        winners = left[free][np.unique(slot[left[free]], return_index=True)[1]]
        table[slot[winners]], found[slot[winners]] = keys[winners], values[winners]
        left = np.setdiff1d(left, winners, assume_unique=True)
        slot[left] += 1
    return table, found


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The value of each key in a table of :func:`build_table`, -1 where it is missing."""
    stored, values = table
    slot = _slots(keys, len(stored) // 2)
    out, seen = values[slot], stored[slot]
    left = np.flatnonzero(seen != keys)
    while len(left):
        left = left[stored[slot[left]] != EMPTY]
        slot[left] += 1
        seen, wanted = stored[slot[left]], keys[left]
        out[left] = np.where((seen == wanted) | (seen == EMPTY), values[slot[left]], -1)
        left = left[seen != wanted]
    return out
