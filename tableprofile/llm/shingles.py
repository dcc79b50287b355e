"""Hashes of words and word shingles of whole texts, computed on UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from tableprofile.llm.arrays import mix

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
# A fixed random-looking number for each byte; capital letters share that of the small ones, white space has none.
CODES = mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1))
CODES[BLANK] = 0
STEP = np.uint64(0xD6E8FEB86659FD93)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts that lie in a row: hash, first byte and end of each word, and the first word of each text.

    Words are runs without ASCII white space; A-Z count as a-z.
    """
    ink = np.append(~BLANK[data], False)
    begins = np.append(True, ~ink[:-2]) if len(data) else np.zeros(0, bool)
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins & ink[:-1])
    stops = np.append(ink[1:-1] & ~begins[1:], False) if len(data) else begins
    ends = np.flatnonzero(ink[:-1] & ~stops) + 1
    per_text = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, per_text
    size = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, size)
    with np.errstate(over="ignore"):
        weights = np.multiply.accumulate(np.full(int(size.max()), STEP))
        hashes = np.add.reduceat(CODES[data[starts[0]:]] * weights[place], starts - starts[0])
        return mix(hashes + (ends - starts).astype(np.uint64)), starts, ends, per_text


def shingles(hashes: np.ndarray, per_text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in each text, in order, and where each text's begin.

    A text with fewer words has one shingle, of all its words; without words it has none.
    """
    count = np.diff(per_text)
    number = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(number)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    first = np.arange(offsets[-1]) + np.repeat(per_text[:-1] - offsets[:-1], number)
    stop = np.repeat(per_text[1:], number)
    padded = np.append(hashes, np.zeros(width, np.uint64))
    out = np.zeros(len(first), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            out = out * STEP + np.where(first + i < stop, padded[first + i] | np.uint64(1), np.uint64(0))
    return mix(out), offsets
