"""Find passages of a benchmark in documents, also with small edits.

If an item of m characters occurs in a text with at most k edits, then at least
m - q + 1 - k * q of its q-grams occur there unchanged, all of them on at most
k + 1 neighbouring diagonals (position in the text minus position in the item).
So hits are counted in diagonal bands that overlap by half; bands that reach the
count are aligned with the item, within the band only, to measure the edits.
Overlapping stretches of each item are searched for in the same way, so that a
quoted part of an item is found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import ship_package

GRAM = 8
EDIT_RATE = 0.08
STRETCH_CHARS = 100  # length of the parts of an item that are searched for; less in items under 125 characters
STRETCH_SHARE = 0.8
STRETCH_STEPS = 8  # stretches that begin within the length of one
BLOCK_CHARS = 250_000  # benchmark characters that one index holds in each task
PIECE_CHARS = 500_000  # text characters that are searched at once
LEAK_TYPE = "array<struct<item: long, edits: int, start: long, end: long>>"

_TABLE_BITS = 22
_NO_LETTER = 0xFFFFFFFF


def normalise(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of GRAM (8) characters, built by doubling."""
    if len(codes) < GRAM:
        return np.zeros(0, np.uint64)
    hashes = codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for width, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        left, right = hashes[:-width], hashes[width:]
        hashes = left * np.uint64(factor)
        hashes ^= hashes >> np.uint64(29)
        hashes += right
    return hashes * np.uint64(0x9E3779B97F4A7C15)


class BenchmarkIndex:
    """The q-grams of a block of benchmark items, sorted by hash.

    What is searched for are parts of items, given as (item, start, length); by default
    each item as a whole.  Parts of an item follow each other and have one length, save
    that the item as a whole may be a part as well: these come first, in order.
    """

    def __init__(self, items: list[str], edit_rate: float = EDIT_RATE, parts: list[tuple[int, int, int]] = ()):
        codes = [_codes(normalise(text)) for text in items]
        self.items = codes
        self.item_lengths = np.array([len(c) for c in codes], np.int64)
        whole = [(number, 0, len(c)) for number, c in enumerate(codes)]
        self.part_item, self.part_start, self.lengths = np.array([*whole, *parts], np.int64).reshape(-1, 3).T
        fitting = np.maximum(0, (self.lengths - GRAM) // GRAM)
        self.edits = np.minimum((self.lengths * edit_rate).astype(np.int64), fitting)
        self.needed = self.lengths - GRAM + 1 - self.edits * GRAM
        # Whole items, then their stretches: the first part of each item, and how many there are.
        number = np.arange(len(items))
        stretch_item = self.part_item[len(items):]
        self.kinds = [(number, np.ones(len(items), np.int64)),
                      (len(items) + np.searchsorted(stretch_item, number), np.bincount(stretch_item, minlength=len(items)))]
        hashes = [_gram_hashes(c) for c in codes]
        grams = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.item_of = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place_of = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)])[order]
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(grams)))
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _TABLE_BITS)] = True
        self.margin = int((self.lengths + 2 * self.edits).max(initial=0)) + 2

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Leaks in one text: part number, edits, start and end in the normalised text."""
        return self.search_all([text])[0]

    def search_all(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """The same for several texts, which are searched as one long text where they are short."""
        found: list[dict[tuple[int, int], tuple[int, int, int, int]]] = [{} for _ in texts]
        # More letters between two texts than edits are allowed, so that no leak crosses over.
        gap = np.full(int(self.edits.max(initial=0)) + 1, _NO_LETTER, np.uint32)
        pieces, places, size = [], [], 0

        def search_pieces() -> None:
            starts = np.array([begin for begin, _, _ in places], np.int64)
            for part, edits, low, high in self._search_piece(np.concatenate([*pieces, gap[:0]])):
                begin, text, offset = places[max(0, int(np.searchsorted(starts, high)) - 1)]
                self._keep_best(found[text], (part, edits, max(0, low - begin) + offset, high - begin + offset))

        for number, text in enumerate(texts):
            codes = _codes(normalise(text))
            for offset in range(0, len(codes), PIECE_CHARS):
                piece = codes[offset:offset + PIECE_CHARS + self.margin]
                if size + len(piece) > PIECE_CHARS and pieces:
                    search_pieces()
                    pieces, places, size = [], [], 0
                places.append((size, number, offset))
                pieces += [piece, gap]
                size += len(piece) + len(gap)
        if pieces:
            search_pieces()
        return [sorted(leaks.values(), key=lambda leak: (leak[2], leak[0])) for leaks in found]

    def _keep_best(self, found: dict, leak: tuple[int, int, int, int]) -> None:
        """Bands overlap: of the leaks that end together, the one with fewest edits stays."""
        part, edits, _, end = leak
        place = end // max(1, int(self.lengths[part]) // 2)
        near = [k for k in ((part, place + d) for d in (-1, 0, 1)) if k in found]
        if not any(found[k][1] <= edits for k in near):
            for k in near:
                del found[k]
            found[part, place] = leak

    def _search_piece(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        hashes = _gram_hashes(codes)
        places = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _TABLE_BITS)])
        if not len(places) or not len(self.grams):
            return
        slots = np.minimum(np.searchsorted(self.grams, hashes[places]), len(self.grams) - 1)
        same = self.grams[slots] == hashes[places]
        places, slots = places[same], slots[same]
        repeat = self.count[slots]
        offsets = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        entries = np.repeat(self.first[slots], repeat) + offsets
        item, place = self.item_of[entries], self.place_of[entries]
        diagonal = np.repeat(places, repeat) - place
        for first_part, count in self.kinds:
            held = count[item] > 0
            yield from self._dense_parts(codes, item[held], place[held], diagonal[held], first_part, count)

    def _dense_parts(self, codes: np.ndarray, item: np.ndarray, place: np.ndarray, diagonal: np.ndarray,
                     first_part: np.ndarray, count: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Parts with enough hits in a band of diagonals, once aligned."""
        if not len(item):
            return
        # Shifted by the item's length, no diagonal is negative.
        band = (diagonal + self.item_lengths[item]) // (self.edits[first_part[item]] + 1)
        span = len(codes) + self.margin + 2
        keys = np.concatenate([item * span + band, item * span + np.maximum(band - 1, 0)])
        groups, hits = np.unique(keys, return_counts=True)
        groups = groups[hits >= self.needed[first_part[groups // span]]]
        if not len(groups):
            return
        # Running counts of a band's hits by their place in the item give the hits of each part.
        number = np.minimum(np.searchsorted(groups, keys), len(groups) - 1)
        inside = groups[number] == keys
        size = int(self.item_lengths.max()) + 1
        running = np.sort(number[inside] * size + np.tile(place, 2)[inside])
        parts = count[groups // span]
        group = np.repeat(np.arange(len(groups)), parts)
        part = np.arange(len(group)) - np.repeat(np.cumsum(parts) - parts, parts) + first_part[groups // span][group]
        low = group * size + self.part_start[part]
        found = np.searchsorted(running, low + self.lengths[part] - GRAM + 1) - np.searchsorted(running, low)
        full = found >= self.needed[part]
        yield from self._align(codes, part[full], groups[group[full]] % span)

    def _align(self, codes: np.ndarray, parts: np.ndarray, bands: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Fewest edits of each part within its band of diagonals; those within the budget."""
        for at in range(0, len(parts), 512):
            item, band = parts[at:at + 512], bands[at:at + 512]
            limit, length = self.edits[item], self.lengths[item]
            # The band's own diagonals, and as many on both sides as edits can reach.
            first = band * (limit + 1) - self.item_lengths[self.part_item[item]] - limit + self.part_start[item]
            width, depth = int((4 * limit + 2).max()), int(length.max())
            pattern = np.zeros((len(item), depth), np.uint32)
            for row, number in enumerate(item):
                start = self.part_start[number]
                pattern[row, :length[row]] = self.items[self.part_item[number]][start:start + length[row]]
            padded = np.concatenate([np.full(1, _NO_LETTER, np.uint32), codes])
            column = np.arange(width)
            cost = np.zeros((len(item), width), np.int32)
            for row in range(depth):
                where = first[:, None] + row + column + 1
                inside = (where > 0) & (where < len(padded))
                letters = padded[np.where(inside, where, 0)]
                changed = cost + (letters != pattern[:, row, None])
                dropped = np.concatenate([cost[:, 1:] + 1, np.full((len(item), 1), depth, np.int32)], axis=1)
                best = np.minimum(changed, dropped) - column
                best = np.minimum.accumulate(best, axis=1) + column
                cost = np.where((row < length)[:, None], best, cost)
            ends = cost.argmin(axis=1)
            edits = cost[np.arange(len(item)), ends]
            for i in np.flatnonzero(edits <= limit):
                end = int(first[i] + length[i] + ends[i])
                yield int(item[i]), int(edits[i]), max(0, end - int(length[i])), end


def stretches(size: int) -> list[tuple[int, int]]:
    """Start and length of overlapping parts of a normalised item of ``size`` characters.

    Each quotation of 90 % of the item, or of 113 neighbouring characters, holds one.
    """
    length = min(STRETCH_CHARS, int(size * STRETCH_SHARE))
    if length < 2 * GRAM:
        return []
    starts = {*range(0, size - length, max(1, length // STRETCH_STEPS)), size - length}
    return [(start, length) for start in sorted(starts)]


class QuotationIndex:
    """Finds benchmark items in texts, whole or in part."""

    def __init__(self, items: list[str], edit_rate: float = EDIT_RATE):
        parts = [(number, *part) for number, text in enumerate(items) for part in stretches(len(normalise(text)))]
        self.whole = len(items)
        self.item_of = [*range(len(items)), *(number for number, _, _ in parts)]
        self.index = BenchmarkIndex(items, edit_rate, parts)

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Leaks in one text, as ``BenchmarkIndex.search`` gives them; neighbouring stretches are one leak."""
        return self.search_all([text])[0]

    def search_all(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        return [self._leaks(found) for found in self.index.search_all(texts)]

    def _leaks(self, by_part: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        found: list[tuple[int, int, int, int]] = []
        parts: dict[int, list[tuple[int, int, int]]] = {}
        whole: dict[int, list[tuple[int, int]]] = {}
        for number, edits, start, end in by_part:
            item = self.item_of[number]
            if number < self.whole:
                found.append((item, edits, start, end))
                whole.setdefault(item, []).append((start, end))
            else:
                parts.setdefault(item, []).append((start, end, edits))
        for item, places in parts.items():
            merged: list[list[int]] = []
            for start, end, edits in sorted(places):
                if any(start < high and end > low for low, high in whole.get(item, ())):
                    continue
                if merged and start <= merged[-1][1]:
                    merged[-1][1:] = max(end, merged[-1][1]), max(edits, merged[-1][2])
                else:
                    merged.append([start, end, edits])
            found += [(item, edits, start, end) for start, end, edits in merged]
        return sorted(found, key=lambda leak: (leak[2], leak[0]))


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark in blocks of bounded size, read one partition at a time."""
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for item, text in benchmark.select(id_column, text_column).where(
            F.col(text_column).isNotNull()).toLocalIterator():
        if size + len(text) > BLOCK_CHARS and texts:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    if texts:
        yield ids, texts


def leaks(spark: SparkSession, text: Column, benchmark: DataFrame, item_id_column: str = "item_id",
          item_text_column: str = "text", edit_rate: float = EDIT_RATE) -> Column:
    """The benchmark items found in ``text``, as an array of (item, edits, start, end).

    An item is found where it, or a stretch of up to 100 characters of it, occurs
    with at most ``edit_rate`` edits per character.  For a quoted part, ``edits`` is
    the most that one of its stretches has.  Positions count characters of the normalised text; ``end`` is
    exact and ``start`` is the length of the item or stretch before it.  Null and empty texts
    have no leaks, and an item of fewer than eight characters is never found.
    The benchmark is compared in blocks of bounded size, whatever its length.
    """
    ship_package(spark)
    columns = [_leaks_of_block(text, ids, texts, edit_rate)
               for ids, texts in _blocks(benchmark, item_id_column, item_text_column)]
    return F.concat(*columns) if columns else F.array().cast(LEAK_TYPE)


def _leaks_of_block(text: Column, ids: list[int], items: list[str], edit_rate: float) -> Column:
    built: list[QuotationIndex] = []

    @F.pandas_udf(LEAK_TYPE)
    def search(texts: pd.Series) -> pd.Series:
        if not built:
            built.append(QuotationIndex(items, edit_rate))
        return pd.Series([[{"item": ids[n], "edits": edits, "start": start, "end": end}
                           for n, edits, start, end in found] for found in built[0].search_all(texts)], dtype=object)

    return search(text)


def find_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """One row per benchmark passage in a document: its id, the item, the edits and the place."""
    found = documents.select(F.col(id_column).alias("doc_id"),
                             F.explode(leaks(spark, F.col(text_column), benchmark)).alias("leak"))
    return found.select("doc_id", F.col("leak.item").alias("item_id"), "leak.edits", "leak.start", "leak.end")


def drop_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                      text_column: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    return documents.where(F.size(leaks(spark, documents[text_column], benchmark)) == 0)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return find_leaks(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
