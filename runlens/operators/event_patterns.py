"""Series of events that many runs share in the same order, and how often they win.

Patterns grow one event at a time.  Every timeline that has a pattern keeps what
comes after its first match; events that enough of these rests hold make longer
patterns.  Events that are too rare after a pattern are dropped from its rests, since
they are too rare after anything longer as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.operators import model as M
from runlens.operators.timeline import player_events
from runlens.session import drop_scratch, scratch_path, store_table

PATTERN_KINDS = ("combat", "card_choice")


def event_timelines(docs: DataFrame) -> DataFrame:
    """What each player fought and picked, in order: character, won and ``subjects``."""
    characters = F.transform(M.elements(J.get("doc", "$.players")), lambda p: J.as_string(J.get(p, "$.character")))
    runs = docs.select("doc", characters.alias("characters"), F.coalesce(J.as_bool(J.get("doc", "$.win")), F.lit(False)).alias("won"))
    subjects = F.transform(F.filter("events", lambda e: e["kind"].isin(*PATTERN_KINDS) & e["subject"].isNotNull()),
                           lambda e: e["subject"])
    return player_events(runs, keep=("characters", "won")).select(
        F.get("characters", F.col("player_idx")).alias("character"), "won", subjects.alias("subjects"))


def frequent_patterns(timelines: DataFrame, min_timelines: int = 10, min_support: float = 0.1) -> DataFrame:
    """Patterns of two or more events that enough of a character's timelines have.

    A timeline has a pattern if its events occur in that order, whatever lies between;
    it counts once.  ``support`` is the share of the character's timelines that have an
    event at all.  Timelines without a character are a group of their own.
    """
    spark = timelines.sparkSession
    folders = [scratch_path(spark, "timelines")]
    known = store_table(spark, timelines.where(F.size("subjects") > 0).select(
        "character", "won", F.array().cast("array<string>").alias("pattern"), F.col("subjects").alias("rest")), folders[0])
    totals = known.groupBy(F.col("character").alias("of")).agg(F.count(F.lit(1)).alias("all"))
    held, found = known, []
    while True:
        # Each timeline has a pattern once, so distinct events of its rest count timelines.
        longer = (held.select("character", "won", "pattern", F.explode(F.array_distinct("rest")).alias("event"))
                  .groupBy("character", "pattern", "event").agg(F.count(F.lit(1)).alias("timelines"), F.count_if("won").alias("wins"))
                  .join(totals, F.col("character").eqNullSafe(F.col("of")))
                  .where((F.col("timelines") >= min_timelines) & (F.col("timelines") >= F.lit(min_support) * F.col("all"))))
        folders.append(scratch_path(spark, "patterns"))
        longer = store_table(spark, longer.drop("of"), folders[-1])
        found.append(longer)
        if longer.isEmpty():
            break
        following = longer.groupBy(F.col("character").alias("of"), F.col("pattern").alias("begins")).agg(
            F.collect_set("event").alias("following"))
        grown = (held.join(following, F.col("character").eqNullSafe(F.col("of")) & (F.col("pattern") == F.col("begins")))
                 .withColumn("rest", F.expr("filter(rest, e -> array_contains(following, e))"))
                 .withColumn("event", F.explode(F.array_distinct("rest")))
                 .select("character", "won", F.concat("pattern", F.array("event")).alias("pattern"),
                         F.expr("slice(rest, int(array_position(rest, event)) + 1, size(rest))").alias("rest"))
                 .where(F.size("rest") > 0))
        folders.append(scratch_path(spark, "pattern-rests"))
        held = store_table(spark, grown, folders[-1])
    patterns = reduce(DataFrame.unionByName, found).where(F.size("pattern") > 0)
    result = store_table(spark, patterns.select(
        "character", F.concat("pattern", F.array("event")).alias("pattern"), "timelines",
        (F.col("timelines") / F.col("all")).alias("support"), "wins", (F.col("wins") / F.col("timelines")).alias("win_rate")),
        scratch_path(spark, "event-patterns"))
    for folder in folders:
        drop_scratch(spark, folder)
    return result
