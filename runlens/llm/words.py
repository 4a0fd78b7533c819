"""Texts as numbers: their words, and the sorted suffixes of a sequence of codes."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: what stands between spaces and the control characters 9 to 13."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_codes(texts: list[list[bytes]]) -> np.ndarray:
    """The words of several texts as one sequence of whole numbers.

    Equal words of one text have equal codes; no code occurs in two texts.  A
    code of its own stands before each text and after the last one.
    """
    parts, used = [], 0
    for words in texts:
        names: defaultdict[bytes, int] = defaultdict(count(used + 1).__next__)
        parts += [[used], np.fromiter(map(names.__getitem__, words), np.int64, len(words))]
        used += len(names) + 1
    return np.concatenate([*parts, [used]]).astype(np.int64)


_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_LETTERS = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> list[np.ndarray]:
    """The base and its inverse, to every power up to ``length``."""
    if not _powers or len(_powers[0]) <= length:
        size = 1 << max(16, length.bit_length())
        _powers[:] = [np.cumprod(np.append(np.uint64(1), np.full(size, factor, np.uint64)), dtype=np.uint64)
                      for factor in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, with words as in ``split_words``."""
    codes = np.frombuffer(data, np.uint8)
    if not len(codes):
        return np.zeros(0, np.uint64)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(codes))
    total = np.append(np.uint64(0), np.cumsum(_LETTERS[codes] * power[:len(codes)], dtype=np.uint64))
    hashes = (total[ends] - total[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def window_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the smallest of each ``width`` neighbouring 64-bit values stands, without repeats.

    Also gives the first and last window that each place is the smallest of.  Values
    are compared by their upper 33 bits, and of equal ones the leftmost counts.
    """
    count = len(values) - width + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3
    low = np.uint64((1 << 31) - 1)
    keys = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    padded = np.append(keys, np.full(-len(keys) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    places = (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return places[first], first, np.append(first[1:], count) - 1


class SuffixOrder:
    """Suffixes of a sequence of codes, sorted by comparing twice as many codes each time.

    ``ranks[k]`` numbers the positions by the 2**k codes from them on: equal codes,
    equal number.  Only positions that still share their number are sorted again, so
    the work follows the repetitions and not the length.
    """

    def __init__(self, codes: np.ndarray):
        self.length = len(codes)
        sizes = np.bincount(codes, minlength=1) if self.length else np.zeros(1, np.int64)
        rank = (np.cumsum(sizes) - sizes)[codes]
        tied = np.flatnonzero(sizes[codes] > 1)
        self.ranks = [np.append(rank, -1).astype(np.int32)]
        self.tied = [tied]
        width = 1
        while len(tied):
            following = np.minimum(tied + width, self.length)
            key = rank[tied] * (self.length + 1) + self.ranks[-1][following] + 1
            order = np.argsort(key)
            tied, key = tied[order], key[order]
            before = rank[tied]
            place = np.arange(len(tied))
            new = np.append(True, key[1:] != key[:-1])
            group = np.append(True, before[1:] != before[:-1])
            rank[tied] = before + np.maximum.accumulate(place * new) - np.maximum.accumulate(place * group)
            tied = tied[~(new & np.append(new[1:], True))]
            self.ranks.append(np.append(rank, -1).astype(np.int32))
            self.tied.append(tied)
            width *= 2

    def repeated(self, power: int) -> np.ndarray:
        """Positions whose first 2**power codes also start elsewhere, as sorted suffixes."""
        places = self.tied[power] if power < len(self.tied) else np.zeros(0, np.int64)
        return places[np.argsort(self.ranks[-1][places])]

    def all(self) -> np.ndarray:
        """Every position, as sorted suffixes."""
        return np.argsort(self.ranks[-1][:-1])

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many codes the suffixes at ``left`` and ``right`` have in common, pair by pair."""
        total = np.zeros(len(left), np.int64)
        for power in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[power]
            total += (rank[np.minimum(left + total, self.length)] == rank[np.minimum(right + total, self.length)]) << power
        return total
