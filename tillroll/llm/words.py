"""Hashes of words and of runs of words, computed over arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 16, _BASE))
_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _LEFT
    return values ^ (values >> np.uint64(29))


def _parts(data: np.ndarray, blank: np.ndarray, size: int = 4 << 20) -> Iterator[slice]:
    """Slices of about ``size`` bytes that end at a blank where there is one."""
    start = 0
    while len(data) - start > size:
        ahead = np.flatnonzero(blank[start + size :])
        if not len(ahead):
            break
        yield slice(start, start + size + int(ahead[0]))
        start += size + int(ahead[0])
    yield slice(start, len(data))


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each run of bytes other than ASCII white space.  With
    ``lower``, A-Z count as a-z."""
    data = np.frombuffer(text, np.uint8)
    if lower:
        data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    found = []
    for part in _parts(data, blank):
        letters = np.flatnonzero(~blank[part])
        if len(letters):
            first = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
            lengths = np.diff(first, append=len(letters))
            places = np.arange(len(letters)) - np.repeat(first, lengths)
            longest = int(lengths.max())
            powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _BASE))
            values = (data[part][letters].astype(np.uint64) + np.uint64(1)) * powers[places]
            found.append(_mixed(np.add.reduceat(values, first)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by joining the hashes
    of runs half as long."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return words * _BASE if not seed else _mixed(words + np.uint64(seed))
    half = size // 2
    left, right = run_hashes(words, half, seed), run_hashes(words, size - half, seed)
    count = len(words) - size + 1
    return _mixed(left[:count] * _RIGHT + right[half : half + count])
