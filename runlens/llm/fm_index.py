"""A compressed full-text index over sequences of words, searched from their last word to the first."""

from __future__ import annotations

import numpy as np

from runlens.llm.words import SuffixOrder


class BitVector:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))[:-1].astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """A sequence of codes as one bit vector per binary digit, which counts any code before any place."""

    def __init__(self, codes: np.ndarray):
        self.levels = []
        for digit in range(int(codes.max(initial=1)).bit_length() - 1, -1, -1):
            bits = (codes >> digit & 1).astype(bool)
            self.levels.append((digit, BitVector(bits), len(codes) - int(np.count_nonzero(bits))))
            codes = np.concatenate([codes[~bits], codes[bits]])
        self.first = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
        change = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))[:len(codes)]
        self.first[codes[change]] = change

    def rank(self, code: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each code occurs before each place."""
        for digit, bits, zeros in self.levels:
            ones = bits.ones(end)
            end = np.where(code >> digit & 1, zeros + ones, end - ones)
        return end - self.first[code]


class FmIndex:
    """All sequences of a shard, for finding what they share with each other.

    Kept are the wavelet tree of the word before each sorted suffix, and how many
    words neighbouring suffixes have in common.  No match crosses two sequences.
    """

    def __init__(self, sequences: list[np.ndarray]):
        self.lengths = np.array([len(s) for s in sequences], np.int64)
        names, words = np.unique(np.concatenate([*sequences, np.zeros(0, np.uint64)]), return_inverse=True)
        n = len(sequences)
        # A separator of its own follows each sequence: codes below n.
        ends = np.cumsum(self.lengths + 1) - 1
        codes = np.empty(len(words) + n, np.int64)
        is_end = np.zeros(len(codes), bool)
        is_end[ends] = True
        codes[is_end], codes[~is_end] = np.arange(n), words + n
        order = SuffixOrder(codes)
        suffixes = order.all()
        common = order.shared(suffixes[:-1], suffixes[1:])
        del order
        # For the search, all separators are one code, 0, and words follow from 1 on.
        self.codes = np.maximum(codes - (n - 1), 0)
        self.starts = np.append(np.cumsum(np.bincount(self.codes, minlength=len(names) + 1)), 0)
        self.tree = WaveletTree(self.codes[suffixes - 1])
        # Smallest number of common words over 2**k neighbours, from each place on.
        self.common = [np.concatenate([[0], common, [0]]).astype(np.int32)]
        while len(self.common[-1]) > 1 << (len(self.common) - 1):
            half = 1 << (len(self.common) - 1)
            self.common.append(np.minimum(self.common[-1][:-half], self.common[-1][half:]))
        self.last = ends - 1

    def repeated_lengths(self) -> np.ndarray:
        """Matching statistics: how many words from each word on also occur at another place.

        The values of all sequences follow each other.  All sequences are read at
        once, backwards.  While the match so far, with one more word in front, occurs
        at least twice, it grows; else it loses words at its end until it does.
        """
        result = np.zeros(len(self.codes), np.int64)
        size = len(self.codes)
        at = self.last.copy()
        left = self.lengths.copy()
        low, high, depth = np.zeros(len(at), np.int64), np.full(len(at), size), np.zeros(len(at), np.int64)
        live = np.flatnonzero(left)
        while len(live):
            code = self.codes[at[live]]
            start = self.starts[code - 1]
            new_low = start + self.tree.rank(code, low[live])
            new_high = start + self.tree.rank(code, high[live])
            grows = new_high - new_low > 1
            grown, stuck = live[grows], live[~grows]
            low[grown], high[grown] = new_low[grows], new_high[grows]
            depth[grown] += 1
            result[at[grown]] = depth[grown]
            # A word that occurs once has no match; the next one starts afresh.
            fresh = stuck[depth[stuck] == 0]
            moved = np.concatenate([grown, fresh])
            at[moved] -= 1
            left[moved] -= 1
            self._shorten(stuck[depth[stuck] > 0], low, high, depth)
            live = live[left[live] > 0]
        return np.delete(result, self.last + 1)

    def _shorten(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> None:
        """Drop words from the end of matches until they occur at more places."""
        first, end = low[rows], high[rows]
        target = np.maximum(self.common[0][first], self.common[0][end])
        for power in range(len(self.common) - 1, -1, -1):
            step, table = 1 << power, self.common[power]
            back = first - step + 1
            fits = (back >= 0) & (table[np.clip(back, 0, len(table) - 1)] >= target) & (first > 0)
            first = np.where(fits & (first - step >= 0), first - step, first)
            fits = (end < len(table)) & (table[np.minimum(end, len(table) - 1)] >= target)
            end = np.where(fits & (end + step <= len(self.codes)), end + step, end)
        low[rows], high[rows], depth[rows] = first, end, target
