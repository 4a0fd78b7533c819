"""Co-op runs that several players saved, each in a file of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP_SECONDS = 60  # between the start times that two players' games note for one run


def unite_saves(saves: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per co-op run, from the saves of all its players.

    ``saves`` has ``seed``, ``player_ids``, ``saved_by``, ``start_time``, ``win`` and
    ``floors_reached``.  Saves belong together when seed and players are the same and, in
    order of start time, none begins over ``max_gap`` seconds after the one before; so a
    rematch with the same seed stays apart.  Saves without a seed or start time are left
    out.  Players who saved a run twice count once in ``saved_by``.
    """
    # A few saves share seed and players, however many runs there are of a seed.
    group = Window.partitionBy("seed", "players").orderBy("start_time")
    since = F.col("start_time") - F.lag("start_time").over(group)
    known = (saves.where("seed IS NOT NULL AND start_time IS NOT NULL")
             .withColumn("players", F.array_sort(F.array_distinct("player_ids"))))
    return (known.withColumn("begins", F.coalesce(since > max_gap, F.lit(False)).cast("int"))
            .withColumn("match", F.sum("begins").over(group)).groupBy("seed", "players", "match")
            .agg(F.min("start_time").alias("started"), F.count(F.lit(1)).alias("saves"),
                 F.count_distinct("saved_by").alias("saved_by"), F.coalesce(F.bool_or("win"), F.lit(False)).alias("win"),
                 F.max("floors_reached").alias("floors_reached")).drop("match"))
