"""Sets of hashed shingles, runs of neighbouring words, from Arrow string arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
GAPS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Bytes handled at a time; a longer text is handled alone.
CHUNK = 1 << 20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((BASE, INVERSE)):
            steps = np.full(max(n, CHUNK), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash and how many words end before each text's end."""
    gap = GAPS[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = np.append(gap, True)[:-1]
    edge[ends] = True
    starts = np.flatnonzero(~gap & edge[:-1])
    stops = np.flatnonzero(~gap & np.append(edge[1:-1] | gap[1:], True)) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * inverses[starts] + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, ends)


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    if len(words) < 2:
        return words
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = runs * BASE + words[i : i + len(runs)]
    return np.unique(mixed(runs))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` neighbouring words.

    A-Z count as lower case. A text of fewer words counts as one run; NULL and
    blank texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[first] : offsets[last]]
        hashes, until = _word_hashes(part, offsets[first + 1 : last + 1] - offsets[first]) if len(part) else (np.zeros(0, np.uint64), np.zeros(last - first, int))
        start = 0
        for stop in until:
            yield _shingles(hashes[start:stop], width)
            start = stop
        first = last
