"""Daily summaries of who played and for how long, which add up to any period.

A day is kept as its number of runs and two sketches: one that counts different
accounts, and one that knows how run times are spread.  Sketches of several days
merge into one of the whole period, so no question about a period reads runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_BITS = 14  # 16,384 registers: off by 0.8 % on average
TIME_DETAIL = 800  # ranks are off by less than 0.5 %, merged or not


def daily_summaries(runs: DataFrame) -> DataFrame:
    """One row per ``day``: runs, timed runs, and sketches of ``account_id`` and ``run_time``."""
    return runs.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"), F.count("run_time").alias("timed"),
        F.hll_sketch_agg("account_id", F.lit(ACCOUNT_BITS)).alias("accounts"),
        F.kll_sketch_agg_bigint("run_time", F.lit(TIME_DETAIL)).alias("run_times"))


def activity_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Runs, accounts and median run time of each period, from daily summaries alone.

    ``periods`` has ``first_day`` and ``last_day``.  Periods without a run have no row.
    """
    days = F.explode(F.sequence("first_day", "last_day")).alias("day")
    merged = (periods.select("first_day", "last_day", days).join(summaries, "day").groupBy("first_day", "last_day")
              .agg(F.sum("runs").alias("runs"), F.sum("timed").alias("timed"), F.hll_union_agg("accounts").alias("accounts"),
                   F.kll_merge_agg_bigint("run_times").alias("run_times")))
    median = F.kll_sketch_get_quantile_bigint("run_times", F.lit(0.5)).cast("double")
    return merged.select("first_day", "last_day", "runs", F.hll_sketch_estimate("accounts").cast("double").alias("approx_accounts"),
                         F.when(F.col("timed") > 0, median).alias("approx_median_run_time"))
