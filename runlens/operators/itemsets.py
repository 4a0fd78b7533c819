"""Frequent card sets and pair lift over final decks (Apriori, level by level).

A basket is the set of distinct cards in one deck.  Candidates of size k are
only formed from cards that are themselves frequent (every subset of a
frequent set is frequent), so a deck contributes candidate pairs and triples
among its frequent cards only, and the counts are exact.  Each level is one
aggregation with map-side combining; thresholds are relative to the number of
baskets of the group (here, the character).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _combinations(items: Column, size: int) -> Column:
    """All sorted ``size``-subsets (2 or 3) of a sorted, distinct array, as arrays."""
    def after(arr, i):
        return F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0)))
    if size == 2:
        return F.flatten(F.transform(items, lambda a, i: F.transform(
            after(items, i), lambda b: F.array(a, b))))
    if size == 3:
        return F.flatten(F.transform(items, lambda a, i: F.flatten(F.transform(
            after(items, i), lambda b, j: F.transform(
                F.slice(items, i + j + 3, F.greatest(F.size(items) - i - j - 2, F.lit(0))),
                lambda c: F.array(a, b, c))))))
    raise ValueError("size must be 2 or 3")


def frequent_itemsets(baskets: DataFrame, group: str, min_support: float,
                      max_size: int = 3) -> DataFrame:
    """Itemsets of size 1..max_size found in at least ``min_support`` of the
    group's baskets.

    Input: one row per basket with ``group`` and ``items`` (distinct strings).
    Output: group, items (sorted array), support_count, support.
    """
    # Inside a struct, a null group equals itself, so it takes part in the joins.
    b = baskets.select(F.struct(group).alias(group), F.array_sort(F.array_distinct("items")).alias("items"))
    totals = b.groupBy(group).agg(F.count(F.lit(1)).alias("_baskets"))
    threshold = F.col("_baskets") * F.lit(min_support)

    singles = (b.select(group, F.explode("items").alias("_item"))
               .groupBy(group, "_item").agg(F.count(F.lit(1)).alias("support_count"))
               .join(totals, group).where(F.col("support_count") >= threshold))
    levels = [singles.select(group, F.array("_item").alias("items"), "support_count", "_baskets")]
    if max_size >= 2:
        # Keep only frequent cards in each basket; the frequent-card list is
        # at most one row per (group, card), so the planner may broadcast it.
        frequent = singles.groupBy(group).agg(F.collect_set("_item").alias("_frequent"))
        pruned = (b.join(frequent, group)
                  .select(group, F.array_sort(F.array_intersect("items", "_frequent")).alias("items")))
        for size in range(2, max_size + 1):
            counted = (pruned.select(group, F.explode(_combinations(F.col("items"), size)).alias("items"))
                       .groupBy(group, "items").agg(F.count(F.lit(1)).alias("support_count"))
                       .join(totals, group).where(F.col("support_count") >= threshold))
            levels.append(counted.select(group, "items", "support_count", "_baskets"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select(F.col(group)[group].alias(group), "items", "support_count",
                      (F.col("support_count") / F.col("_baskets")).alias("support"))


def pair_lift(decks: DataFrame, group: str, min_count: int) -> DataFrame:
    """Card pairs present together in at least ``min_count`` decks of a group,
    with the pair's win rate and its lift over the group's win rate.

    Input: one row per deck with ``group``, ``win`` and ``items``.
    """
    # Inside a struct, a null group equals itself, so it takes part in the joins.
    d = decks.select(F.struct(group).alias(group), F.coalesce("win", F.lit(False)).alias("_win"),
                     F.array_sort(F.array_distinct("items")).alias("items"))
    base = d.groupBy(group).agg(F.count(F.lit(1)).alias("_decks"), F.count_if("_win").alias("_wins"))
    singles = (d.select(group, F.explode("items").alias("_item"))
               .groupBy(group, "_item").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= min_count))
    frequent = singles.groupBy(group).agg(F.collect_set("_item").alias("_frequent"))
    pruned = (d.join(frequent, group)
              .select(group, "_win", F.array_sort(F.array_intersect("items", "_frequent")).alias("items")))
    pairs = (pruned.select(group, "_win", F.explode(_combinations(F.col("items"), 2)).alias("_p"))
             .groupBy(group, F.col("_p")[0].alias("card_a"), F.col("_p")[1].alias("card_b"))
             .agg(F.count(F.lit(1)).alias("decks"), F.count_if("_win").alias("wins"))
             .where(F.col("decks") >= min_count))
    group_rate = F.col("_wins").cast("double") / F.col("_decks")
    win_rate = F.col("wins").cast("double") / F.col("decks")
    return (pairs.join(base, group)
            .select(F.col(group)[group].alias(group), "card_a", "card_b", "decks", "wins", win_rate.alias("win_rate"),
                    F.when(group_rate > 0, win_rate / group_rate).alias("lift")))
