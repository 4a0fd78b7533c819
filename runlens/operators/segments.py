"""Groups of runs that win notably more or less often than runs overall."""

from __future__ import annotations

from math import erfc, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import scratch_path, store_table

ATTRIBUTES = ("character", "ascension", "game_mode", "build_id", "platform_type", "n_players")


def _two_sided(z: str) -> Column:
    """Chance that a normal value lies at least this far from its mean."""
    @F.pandas_udf("double")
    def of_batch(values: pd.Series) -> pd.Series:
        return values.abs().div(sqrt(2)).map(erfc)

    return of_batch(z)


def win_rate_segments(runs: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, min_runs: int = 30,
                      false_discoveries: float = 0.05) -> DataFrame:
    """Every group of at least ``min_runs`` runs that share the values of one or more attributes.

    An attribute is NULL where the group isn't formed by it; runs that lack an attribute
    are in no group by it.  ``z`` says how far the group's wins are from what as many runs
    drawn from all would have, in standard deviations.  ``notable`` groups are chosen by
    the Benjamini-Hochberg rule, so that at most the given share of them is due to chance.
    """
    spark = runs.sparkSession
    # Runs are counted once by all attributes; the combinations are formed from the counts.
    counts = runs.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if("win").alias("w"))
    groups = store_table(spark, counts.cube(*attributes).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("runs"), F.sum("w").alias("wins")), scratch_path(spark, "segments"))
    everything = 2 ** len(attributes) - 1
    total, won = (groups.where(F.col("left_out") == everything)
                  .select(F.coalesce("runs", F.lit(0)), F.coalesce("wins", F.lit(0))).first() or (0, 0))
    share = won / total if total else 0.0
    known = F.lit(True)
    for place, name in enumerate(reversed(attributes)):
        known &= F.col(name).isNotNull() | (F.col("left_out").bitwiseAND(F.lit(1 << place)) != 0)
    spread = F.sqrt(F.col("runs") * F.lit(share * (1 - share)) * (F.lit(total) - F.col("runs")) / F.lit(max(total - 1, 1)))
    found = (groups.where((F.col("left_out") != everything) & (F.col("runs") >= min_runs) & known)
             .withColumn("z", F.coalesce(F.try_divide(F.col("wins") - F.col("runs") * F.lit(share), spread), F.lit(0.0)))
             .withColumn("p", _two_sided("z")))
    # One row per different p-value; there are no more than groups of attribute values.
    ranked = found.groupBy("p").count().select("p", F.sum("count").over(Window.orderBy("p")).alias("rank"))
    limit = F.lit(false_discoveries) * F.col("rank") / found.count()
    highest = ranked.where(F.col("p") <= limit).agg(F.max("p")).first()[0]
    return found.select(*attributes, "runs", "wins", (F.col("wins") / F.col("runs")).alias("win_rate"), "z",
                        (F.col("p") <= F.lit(-1.0 if highest is None else highest)).alias("notable"))
