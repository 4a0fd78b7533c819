"""Analyses over the run model: outcomes, accounts, cards, encounters, floors.

Inputs are the model's DataFrames (see :mod:`runlens.operators.model`), with
run attributes such as ``win`` or ``character`` carried onto event rows by the
builders.  A win is ``win = true``; false, NULL and abandoned runs are not
wins.  Aggregations are plain ``groupBy`` with partial (map-side) aggregation;
per-account ordered logic uses :mod:`runlens.operators.sequence` so that a
very large account never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.time import epoch_to_date, epoch_to_ntz, epoch_to_timestamp, utc_month_start
from runlens.operators.sequence import Running, running_aggregates
from runlens.session import checkpoint_root

SESSION_GAP_SECONDS = 7200
WILSON_Z = 1.96
COMBAT_ROOMS = ("monster", "elite", "boss")
HIGH_ASCENSION = 10


def is_win(col: str = "win") -> Column:
    return F.coalesce(F.col(col), F.lit(False))


def ascension_band(col: str = "ascension") -> Column:
    a = F.col(col)
    return F.when(a.isNull(), F.lit(None).cast("string")).when(a >= HIGH_ASCENSION, F.lit("high")) \
        .otherwise(F.lit("low"))


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# ------------------------------------------------------------------ win rates

def win_rate_by(runs: DataFrame, dims: Sequence[str | Column]) -> DataFrame:
    """runs, wins and win_rate per combination of ``dims`` (NULL is a group)."""
    return (runs.groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(is_win()).alias("wins"))
            .withColumn("win_rate", _rate(F.col("wins"), F.col("runs"))))


def run_day(col: str = "run_id") -> Column:
    return epoch_to_date(F.col(col))


def win_rate_intervals(runs: DataFrame, z: float = WILSON_Z) -> DataFrame:
    """Win rate per (character, ascension) with the Wilson score interval."""
    base = win_rate_by(runs, ["character", "ascension"])
    n, p = F.col("runs").cast("double"), F.col("win_rate")
    z2 = F.lit(z * z)
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    return base.select("character", "ascension", "runs", "wins", "win_rate",
                       (centre - half).alias("lower"), (centre + half).alias("upper"))


def play_times(runs: DataFrame, time_zone: str) -> DataFrame:
    """Runs and wins by weekday (1 is Monday) and hour of the wall clock in ``time_zone``.

    Computed on zone-free timestamps, so the session's own time zone plays no part.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), epoch_to_ntz("run_id"))
    times = runs.select("account_id", "win", local.alias("_local"))
    return (times.groupBy((F.weekday("_local") + 1).alias("weekday"), F.hour("_local").alias("hour"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_distinct("account_id").alias("accounts"),
                 F.count_if(is_win()).alias("wins"))
            .withColumn("win_rate", _rate(F.col("wins"), F.col("runs"))))


def win_drivers(runs: DataFrame) -> DataFrame:
    """Wins by how often a run made each choice, against the wins of comparable runs.

    Input: one row per run with character, ascension, n_players, win and
    ``amounts``, a map from choice to a whole number.  Runs compare when they
    agree in the first three.  The expectation is worked out on the aggregated
    rows, whose number does not depend on how many runs there are.
    """
    alike = ("character", "ascension", "n_players")
    cells = (runs.select(*alike, "win", F.explode("amounts").alias("choice", "amount"))
             .groupBy("choice", "amount", *alike)
             .agg(F.count(F.lit(1)).alias("runs"), F.count_if(is_win()).alias("wins")))
    comparable = Window.partitionBy("choice", *alike)
    expected = F.col("runs") * F.sum("wins").over(comparable) / F.sum("runs").over(comparable)
    return (cells.withColumn("_expected", expected).groupBy("choice", "amount")
            .agg(F.sum("runs").alias("runs"), F.sum("wins").alias("wins"), F.sum("_expected").alias("expected_wins"))
            .withColumn("ratio", _rate(F.col("wins"), F.col("expected_wins"))))


def run_end_distribution(runs: DataFrame) -> DataFrame:
    outcome = (F.when(F.col("win") == F.lit(True), F.lit("win"))
               .when(F.col("was_abandoned") == F.lit(True), F.lit("abandoned"))
               .when(F.col("win") == F.lit(False), F.lit("died"))
               .otherwise(F.lit("unknown")))
    counts = (runs.select(outcome.alias("outcome"), "floors_reached")
              .groupBy("outcome", "floors_reached").agg(F.count(F.lit(1)).alias("runs")))
    # The window runs over the aggregated rows: a handful per outcome.
    total = F.sum("runs").over(Window.partitionBy("outcome"))
    return counts.select("outcome", "floors_reached", "runs", _rate(F.col("runs"), total).alias("share"))


def survival_curve(runs: DataFrame) -> DataFrame:
    """Share of runs still going at each floor, and the chance of ending there, per band."""
    per = (runs.select(ascension_band().alias("band"), "floors_reached", is_win().alias("_win"))
           .groupBy("band", "floors_reached")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_win")).alias("ended")))
    bands = per.groupBy("band").agg(F.max("floors_reached").alias("_max"), F.sum("n").alias("_total"))
    grid = bands.where(F.col("_max") >= 1).select(
        "band", "_total", F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("floor"))
    at = per.select(F.col("band").alias("_band"), F.col("floors_reached").alias("_fr"), "n", "ended")
    joined = grid.join(at, grid["band"].eqNullSafe(at["_band"]) & (grid["floor"] == at["_fr"]), "left")
    down = (Window.partitionBy("band").orderBy(F.desc("floor"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = joined.select("band", "floor", "_total",
                          F.sum(F.coalesce("n", F.lit(0))).over(down).alias("reaching"),
                          F.coalesce("ended", F.lit(0)).alias("ended"))
    return curve.select("band", F.col("floor").cast("int").alias("floor"),
                        F.col("reaching").cast("long").alias("reaching"),
                        F.col("ended").cast("long").alias("ended"),
                        _rate(F.col("reaching"), F.col("_total")).alias("survival"),
                        F.when(F.col("reaching") > 0, _rate(F.col("ended"), F.col("reaching")))
                        .alias("hazard"))


def character_popularity_by_month(runs: DataFrame) -> DataFrame:
    counts = (runs.select(utc_month_start(F.col("run_id")).alias("month"), "character", "win")
              .groupBy("month", "character")
              .agg(F.count(F.lit(1)).alias("runs"), F.count_if(is_win()).alias("wins")))
    total = F.sum("runs").over(Window.partitionBy("month"))
    return counts.select("month", "character", "runs", _rate(F.col("runs"), total).alias("share"),
                         "wins")


def modifier_win_rate(runs_with_modifiers: DataFrame) -> DataFrame:
    """Input: path, win, modifiers (array of distinct strings)."""
    return win_rate_by(runs_with_modifiers.select("win", F.explode("modifiers").alias("modifier")),
                       ["modifier"])


def quantiles(df: DataFrame, group: Sequence[str], value: str, fractions: Sequence[float],
              names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quantiles of ``value`` per group (NULLs skipped).

    ``percentile_approx`` keeps a bounded-size sketch per group, so memory does
    not grow with the group; ``accuracy`` 10000 bounds the rank error by n/10000.
    """
    v = F.col(value)
    q = F.percentile_approx(v, list(fractions), accuracy)
    base = (df.where(v.isNotNull()).groupBy(*group)
            .agg(F.count(v).alias("n"), F.max(v).alias("max"), F.min(v).alias("min"), q.alias("_q")))
    return base.select(*group, "n", "min", "max", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


# ------------------------------------------------------------------- accounts

RUN_ORDER = ("run_id", "path")


def account_summary(runs: DataFrame) -> DataFrame:
    """One profile row per account (runs need account_id, profile)."""
    return (runs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(is_win()).alias("wins"),
        F.mode("character", True).alias("top_character"),
        F.max("ascension").alias("max_ascension"),
        epoch_to_timestamp(F.min("run_id")).alias("first_run"),
        epoch_to_timestamp(F.max("run_id")).alias("last_run"),
        F.count_distinct("profile").cast("int").alias("profiles"))
        .select("account_id", "runs", "wins", _rate(F.col("wins"), F.col("runs")).alias("win_rate"),
                "top_character", "max_ascension", "first_run", "last_run", "profiles"))


def _ordered_runs(runs: DataFrame, *cols: str) -> DataFrame:
    """The narrow per-run rows of the account scans, stored once.

    A running aggregate reads its input in two branches (rows within a day,
    and per-day totals for the carry-in), and sessions chain two of them; the
    rows are written to the shared checkpoint folder so those branches read a
    few columns per run instead of parsing the documents again.
    """
    checkpoint_root(runs.sparkSession)
    return runs.select("account_id", *RUN_ORDER, *cols,
                       F.floor(F.col("run_id") / 86400).alias("_day")).checkpoint()


def account_win_streaks(runs: DataFrame) -> DataFrame:
    """Longest and current winning streak per account.

    Each run gets the number of non-wins before it; consecutive wins share
    that number, so a streak is a group ``(account, losses_before)`` of wins.
    """
    base = _ordered_runs(runs, "win").withColumn("_loss", F.when(is_win(), 0).otherwise(1))
    scanned = running_aggregates(base, ["account_id"], "_day", list(RUN_ORDER),
                                 [Running("_losses_before", "sum", "_loss", inclusive=False)])
    # One linear pipeline after the scan: per (account, losses_before) group,
    # then per account.  A group holds consecutive wins and, last, at most
    # one loss; the account's last group (largest losses_before) is the
    # current streak unless it ends in a loss.
    groups = (scanned.groupBy("account_id", "_losses_before")
              .agg(F.count_if(is_win()).alias("_len"),
                   F.min(F.when(is_win(), F.struct(*RUN_ORDER))).alias("_first"),
                   F.max("_loss").alias("_ends_in_loss")))
    per_account = groups.groupBy("account_id").agg(
        F.min(F.when(F.col("_len") > 0, F.struct((-F.col("_len")).alias("neg_len"),
                                                 F.col("_first").alias("first")))).alias("_best"),
        F.max_by(F.struct("_len", "_ends_in_loss"), "_losses_before").alias("_last"))
    return per_account.select(
        "account_id",
        F.coalesce(-F.col("_best.neg_len"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("_best.first.run_id").alias("longest_streak_start"),
        F.when(F.col("_last._ends_in_loss") == 0, F.col("_last._len")).otherwise(F.lit(0))
        .cast("int").alias("current_streak"))


def play_sessions(runs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each account, split where a run starts more than ``gap_seconds``
    after the latest end of the account's earlier runs."""
    base = _ordered_runs(runs, "win", "run_time").withColumn(
        "_end", F.col("run_id") + F.coalesce("run_time", F.lit(0)))
    scanned = running_aggregates(base, ["account_id"], "_day", list(RUN_ORDER),
                                 [Running("_prev_end", "max", "_end", inclusive=False)])
    flagged = scanned.withColumn(
        "_new", F.when(F.col("_prev_end").isNull()
                       | (F.col("run_id") > F.col("_prev_end") + gap_seconds), 1).otherwise(0))
    numbered = running_aggregates(flagged, ["account_id"], "_day", list(RUN_ORDER),
                                  [Running("session_no", "sum", "_new")])
    return (numbered.groupBy("account_id", "session_no")
            .agg(epoch_to_timestamp(F.min("run_id")).alias("start"),
                 epoch_to_timestamp(F.max("_end")).alias("end"),
                 F.count(F.lit(1)).alias("runs"), F.count_if(is_win()).alias("wins"))
            .select("account_id", F.col("session_no").cast("int").alias("session_no"),
                    "start", "end", "runs", "wins"))


def ascension_progression(runs: DataFrame) -> DataFrame:
    """Wins that beat every ascension the account had won at before."""
    base = (_ordered_runs(runs, "win", "ascension")
            .withColumn("_won_asc", F.when(is_win(), F.col("ascension")))
            .withColumn("_one", F.lit(1)))
    scanned = running_aggregates(base, ["account_id"], "_day", list(RUN_ORDER),
                                 [Running("_best_before", "max", "_won_asc", inclusive=False),
                                  Running("runs_before", "sum", "_one", inclusive=False)])
    return (scanned.where(F.col("_won_asc").isNotNull()
                          & (F.col("_best_before").isNull()
                             | (F.col("_won_asc") > F.col("_best_before"))))
            .select("account_id", "ascension", "run_id",
                    F.col("runs_before").cast("long").alias("runs_before")))


def daily_active_accounts(runs: DataFrame) -> DataFrame:
    """Runs, accounts, wins and first-time accounts per UTC day.

    Runs are first combined per (account, day); both the per-day totals and
    each account's first day are read from that one aggregate, so the runs
    are shuffled once and a busy account adds one row per day it played.
    """
    per_account_day = (runs.groupBy("account_id", run_day().alias("day"))
                       .agg(F.count(F.lit(1)).alias("runs"), F.count_if(is_win()).alias("wins")))
    first = (per_account_day.where(F.col("account_id").isNotNull())
             .groupBy("account_id").agg(F.min("day").alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("new_accounts")))
    per_day = per_account_day.groupBy("day").agg(F.sum("runs").alias("runs"),
                                                 F.count("account_id").alias("accounts"),
                                                 F.sum("wins").alias("wins"))
    return (per_day.join(first, "day", "left")
            .select("day", "runs", "accounts", "wins",
                    F.coalesce("new_accounts", F.lit(0)).alias("new_accounts")))


def daily_leaderboard(runs: DataFrame) -> DataFrame:
    """Rank accounts on each day's daily seed by their best daily run.

    Ranks are dense over the distinct (win, floors, time) results of the day,
    so the window sorts result values, whose number is bounded by the game,
    not by how many accounts played.
    """
    daily = runs.where(F.col("game_mode") == "daily").select(
        "account_id", "path", "win", "floors_reached", "run_time", run_day().alias("day"))
    key = F.struct((~is_win()).alias("k_loss"), (-F.col("floors_reached")).alias("k_floors"),
                   F.col("run_time").isNull().alias("k_no_time"),
                   F.coalesce("run_time", F.lit(0)).alias("k_time"),
                   F.col("path").alias("k_path"),
                   F.col("win").alias("win"), F.col("floors_reached").alias("floors_reached"),
                   F.col("run_time").alias("run_time"))
    best = (daily.groupBy("day", "account_id").agg(F.min(key).alias("_b"))
            .select("day", "account_id", "_b.*"))
    result_keys = ["k_loss", "k_floors", "k_no_time", "k_time"]
    ranks = (best.select("day", *result_keys).distinct()
             .withColumn("rank", F.dense_rank().over(Window.partitionBy("day").orderBy(*result_keys))))
    return (best.join(ranks, ["day", *result_keys])
            .select("day", "account_id", F.col("rank").cast("int").alias("rank"),
                    F.col("k_path").alias("path"), "win", "floors_reached", "run_time"))


def daily_seed_outcomes(runs: DataFrame) -> DataFrame:
    daily = runs.where((F.col("game_mode") == "daily") & F.col("seed").isNotNull())
    return daily.groupBy("seed").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_if(is_win()).alias("wins"),
        F.max("floors_reached").cast("int").alias("best_floors"),
        run_day_of_min("run_id").alias("first_day"))


def run_day_of_min(col: str) -> Column:
    return epoch_to_date(F.min(col))


def co_op_partners(runs_with_ids: DataFrame) -> DataFrame:
    """Input: run_id, win, n_players, player_ids (distinct non-NULL ids, sorted).

    Pairs come from each run's own player list, which the game bounds (co-op
    has at most four players), so a run yields at most six pairs.
    """
    coop = runs_with_ids.where(F.col("n_players") > 1)
    pairs = F.flatten(F.transform(
        "player_ids",
        lambda a, i: F.transform(
            F.slice("player_ids", i + 2, F.greatest(F.size("player_ids") - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("player_a"), b.alias("player_b")))))
    return (coop.select("run_id", "win", F.explode(pairs).alias("_p"))
            .groupBy("_p.player_a", "_p.player_b")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(is_win()).alias("wins"),
                 F.max("run_id").alias("last_run")))


# ---------------------------------------------------------------------- cards

def _tally(key: str, counters: Sequence[str], value: Column, **given: Column) -> Column:
    """One row for an aggregation by ``key``: the given counters, 0 for the others."""
    return F.struct(value.alias(key), *[given.get(name, F.lit(0)).alias(name) for name in counters])


def _picked(offers: str = "offers") -> Column:
    """The distinct cards that a run picked at least once."""
    taken = F.filter(offers, lambda o: o["card_id"].isNotNull() & F.coalesce(o["was_picked"], F.lit(False)))
    return F.array_distinct(F.transform(taken, lambda o: o["card_id"]))


def card_decision_impact(runs: DataFrame) -> DataFrame:
    """Input: one row per run with win and ``offers``, an array of (card_id, was_picked).

    A run counts once per card: as picked if any of its offers of the card was
    picked.  That is settled inside the run's row, so only tallies by card are
    shuffled.
    """
    counters = ("offers", "picks", "runs_picked", "runs_skipped")
    one = F.lit(1)
    known = runs.select("win", F.filter("offers", lambda o: o["card_id"].isNotNull()).alias("offers"))
    known = known.select("win", "offers", _picked().alias("_picked"))
    known = known.withColumn("_skipped", F.array_except(F.transform("offers", lambda o: o["card_id"]), "_picked"))
    rows = known.select("win", F.inline(F.concat(
        F.transform("offers", lambda o: _tally(
            "card_id", counters, o["card_id"], offers=one,
            picks=F.coalesce(o["was_picked"], F.lit(False)).cast("int"))),
        F.transform("_picked", lambda c: _tally("card_id", counters, c, runs_picked=one)),
        F.transform("_skipped", lambda c: _tally("card_id", counters, c, runs_skipped=one)))))
    agg = rows.groupBy("card_id").agg(
        *[F.sum(name).alias(name) for name in counters],
        F.sum(F.when(is_win(), F.col("runs_picked"))).alias("_wins_picked"),
        F.sum(F.when(is_win(), F.col("runs_skipped"))).alias("_wins_skipped"))
    won = {outcome: F.coalesce(f"_wins_{outcome}", F.lit(0)) for outcome in ("picked", "skipped")}
    return agg.select("card_id", "offers", "picks", _rate(F.col("picks"), F.col("offers")).alias("pick_rate"),
                      "runs_picked", "runs_skipped",
                      _rate(won["picked"], F.col("runs_picked")).alias("win_rate_picked"),
                      _rate(won["skipped"], F.col("runs_skipped")).alias("win_rate_skipped"))


def card_pick_position_bias(choices: DataFrame) -> DataFrame:
    return (choices.groupBy("choice_idx")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_if(F.col("was_picked") == F.lit(True)).alias("picks"))
            .withColumn("pick_rate", _rate(F.col("picks"), F.col("offers"))))


def card_pick_rate_by_character(choices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Input: card choices with ``character`` resolved per offer.

    The catalog is joined after aggregation, so the join sees one row per
    (character, card); its size is checked by the planner before it is
    broadcast.
    """
    agg = (choices.where(F.col("card_id").isNotNull())
           .groupBy("character", "card_id")
           .agg(F.count(F.lit(1)).alias("offers"),
                F.count_if(F.col("was_picked") == F.lit(True)).alias("picks")))
    rarity = catalog.select(F.col("content_id").alias("card_id"), "rarity")
    return (agg.join(rarity, "card_id", "left")
            .select("character", "card_id", "rarity", "offers", "picks",
                    _rate(F.col("picks"), F.col("offers")).alias("pick_rate")))


def card_skip_rate_by_act(offer_sets: DataFrame) -> DataFrame:
    """Input: one row per (run, floor, player state) that had offers: act, skipped."""
    return (offer_sets.groupBy("act")
            .agg(F.count(F.lit(1)).alias("offer_sets"), F.count_if("skipped").alias("skipped"))
            .withColumn("skip_rate", _rate(F.col("skipped"), F.col("offer_sets"))))


def top_cards_by_win_rate(runs: DataFrame, min_runs: int = 30, top: int = 10) -> DataFrame:
    """Input: one row per run with character, win and ``offers``, an array of (card_id, was_picked)."""
    agg = (runs.select("character", "win", F.explode(_picked()).alias("card_id"))
           .groupBy("character", "card_id")
           .agg(F.count(F.lit(1)).alias("runs_picked"), F.count_if(is_win()).alias("wins"))
           .where(F.col("runs_picked") >= min_runs)
           .withColumn("win_rate", _rate(F.col("wins"), F.col("runs_picked"))))
    # One window row per well-sampled (character, card): bounded by the catalogue.
    order = Window.partitionBy("character").orderBy(F.desc("win_rate"), F.desc("runs_picked"),
                                                    F.asc("card_id"))
    return (agg.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("character", F.col("rank").cast("int").alias("rank"), "card_id", "runs_picked",
                    "wins", "win_rate"))


def deck_size_by_outcome(player_decks: DataFrame) -> DataFrame:
    """Input: one row per player of a run: character, win, deck_size."""
    return (player_decks.groupBy("character", "win")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.avg(F.col("deck_size").cast("double")).alias("avg_size"),
                 F.min("deck_size").cast("long").alias("min_size"),
                 F.max("deck_size").cast("long").alias("max_size")))


def relic_win_rate(runs: DataFrame) -> DataFrame:
    """Input: one row per run with win and ``relics``, an array of (relic_id, floor_added_to_deck)."""
    held = runs.select("win", F.filter("relics", lambda r: r["relic_id"].isNotNull()).alias("_held"))
    rows = held.select("win", F.inline(F.concat(
        F.transform("_held", lambda r: F.struct(r["relic_id"].alias("relic_id"), F.lit(0).alias("_run"),
                                                r["floor_added_to_deck"].alias("_floor"))),
        F.transform(F.array_distinct(F.transform("_held", lambda r: r["relic_id"])),
                    lambda relic: F.struct(relic.alias("relic_id"), F.lit(1).alias("_run"),
                                           F.lit(None).cast("bigint").alias("_floor"))))))
    agg = rows.groupBy("relic_id").agg(
        F.sum("_run").alias("runs"), F.count_if(is_win() & (F.col("_run") == 1)).alias("wins"),
        F.avg(F.col("_floor").cast("double")).alias("avg_floor_added"))
    return agg.select("relic_id", "runs", "wins", _rate(F.col("wins"), F.col("runs")).alias("win_rate"),
                      "avg_floor_added")


# --------------------------------------------------------------- encounters

def combat_fights(rooms: DataFrame) -> DataFrame:
    return rooms.where(F.col("room_type").isin(*COMBAT_ROOMS) & F.col("model_id").isNotNull())


def encounter_lethality(runs: DataFrame) -> DataFrame:
    """Input: one row per run with killed_by_encounter and ``rooms``, an array of (room_type, model_id)."""
    counters = ("fights", "runs_fought", "kills")
    one = F.lit(1)
    fought = F.transform(F.filter("rooms", lambda r: r["room_type"].isin(*COMBAT_ROOMS) & r["model_id"].isNotNull()),
                         lambda r: r["model_id"])
    rows = runs.select("killed_by_encounter", fought.alias("_fought")).select(F.inline(F.concat(
        F.transform("_fought", lambda m: _tally("model_id", counters, m, fights=one)),
        F.transform(F.array_distinct("_fought"), lambda m: _tally("model_id", counters, m, runs_fought=one)),
        F.array(_tally("model_id", counters, F.col("killed_by_encounter"), kills=one)))))
    agg = (rows.where(F.col("model_id").isNotNull()).groupBy("model_id")
           .agg(*[F.sum(name).alias(name) for name in counters]))
    return agg.select("model_id", *counters, _rate(F.col("kills"), F.col("runs_fought")).alias("kill_rate"))


EVENT_MEASURES = {"avg_damage": "damage_taken", "avg_healed": "hp_healed", "avg_gold_gained": "gold_gained",
                  "avg_gold_lost": "gold_lost", "avg_max_hp_gained": "max_hp_gained",
                  "avg_max_hp_lost": "max_hp_lost"}


def event_effects(runs: DataFrame) -> DataFrame:
    """What each event room costs or gives players, and how often it ends the run.

    Input: one row per run with killed_by_event and ``event_floors``, an array
    of (events, states): the ids of a floor's event rooms, and what EVENT_MEASURES
    reads of every player there.  Measures a document lacks are left out of the
    means.
    """
    counters = ("visits", "runs", "kills")
    one, unmeasured = F.lit(1), {m: F.lit(None).cast("bigint") for m in EVENT_MEASURES.values()}

    def row(event: Column, **given: Column) -> Column:
        return _tally("model_id", (*counters, *unmeasured), event, **(unmeasured | given))

    visited = F.flatten(F.transform("event_floors", lambda f: f["events"]))
    effects = F.flatten(F.transform("event_floors", lambda f: F.flatten(F.transform(
        f["events"], lambda e: F.transform(f["states"], lambda s: row(e, **{m: s[m] for m in unmeasured}))))))
    rows = runs.select("killed_by_event", visited.alias("_visited"), effects.alias("_effects")).select(
        F.inline(F.concat(
            "_effects",
            F.transform("_visited", lambda e: row(e, visits=one)),
            F.transform(F.array_distinct("_visited"), lambda e: row(e, runs=one)),
            F.array(row(F.col("killed_by_event"), kills=one)))))
    return (rows.where(F.col("model_id").isNotNull()).groupBy("model_id")
            .agg(*[F.sum(name).alias(name) for name in counters],
                 *[F.avg(F.col(m).cast("double")).alias(name) for name, m in EVENT_MEASURES.items()]))


def encounter_difficulty(fights: DataFrame) -> DataFrame:
    """Input: combat fights with ascension and the floor's damage_taken carried."""
    return (fights.select("model_id", ascension_band().alias("band"), "turns_taken", "damage_taken")
            .groupBy("model_id", "band")
            .agg(F.count(F.lit(1)).alias("fights"),
                 F.avg(F.col("turns_taken").cast("double")).alias("avg_turns"),
                 F.avg(F.col("damage_taken").cast("double")).alias("avg_damage")))


# --------------------------------------------------------------------- floors

def floor_progression(states: DataFrame) -> DataFrame:
    """Input: floor states with win, prev_player_id, prev_current_hp, prev_current_gold."""
    has_prev = F.col("prev_player_id").isNotNull()
    s = states.where(F.col("player_id").isNotNull()).select(
        "win", "floor", "current_hp", "current_gold",
        F.when(has_prev, F.col("current_hp") - F.col("prev_current_hp")).alias("hp_change"),
        F.when(has_prev, F.col("current_gold") - F.col("prev_current_gold")).alias("gold_change"))
    return (s.groupBy("win", "floor")
            .agg(F.count(F.lit(1)).alias("states"),
                 F.avg(F.col("current_hp").cast("double")).alias("avg_hp"),
                 F.avg(F.col("current_gold").cast("double")).alias("avg_gold"),
                 F.avg(F.col("hp_change").cast("double")).alias("avg_hp_change"),
                 F.avg(F.col("gold_change").cast("double")).alias("avg_gold_change")))


def hp_before_boss(states: DataFrame) -> DataFrame:
    """Input: floor states with prev_current_hp and prev_max_hp."""
    boss = states.where((F.col("map_point_type") == "boss")
                        & F.col("prev_current_hp").isNotNull() & (F.col("prev_max_hp") > 0))
    return (boss.select("act", (F.col("current_hp") > 0).alias("survived"),
                        (F.col("prev_current_hp").cast("double") / F.col("prev_max_hp")).alias("_share"))
            .groupBy("act", "survived")
            .agg(F.count(F.lit(1)).alias("bosses"), F.avg("_share").alias("avg_hp_share")))


def map_type_transitions(states: DataFrame) -> DataFrame:
    """Input: floor states with prev_map_point_type."""
    pairs = (states.where(F.col("prev_map_point_type").isNotNull() & F.col("map_point_type").isNotNull())
             .groupBy(F.col("prev_map_point_type").alias("from_type"),
                      F.col("map_point_type").alias("to_type"))
             .agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return pairs.select("from_type", "to_type", "transitions",
                        _rate(F.col("transitions"), total).alias("share"))


def shop_spending(states: DataFrame) -> DataFrame:
    """Input: floor states with the run's character carried."""
    shops = states.where(F.col("map_point_type") == "shop")
    return (shops.groupBy("character", "act")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.sum("gold_spent").alias("total_spent"),
                 F.avg(F.col("gold_spent").cast("double")).alias("avg_spent"),
                 F.count_if(F.col("gold_spent") > 0).alias("_buys"))
            .select("character", "act", "visits", "total_spent", "avg_spent",
                    _rate(F.col("_buys"), F.col("visits")).alias("buy_share")))


def act_pacing(floor_turns: DataFrame) -> DataFrame:
    """Floors and combat turns per act, by outcome.

    Input: one row per floor with act, floor_in_act, win, ``turns`` (turns
    taken over the floor's rooms, NULL when no room says) and ``combats``
    (rooms that report turns).  A run reaches an act when the act has a first
    floor, so runs are counted without regrouping floors by run.
    """
    agg = (floor_turns.groupBy("act", is_win().alias("won"))
           .agg(F.count_if(F.col("floor_in_act") == 1).alias("runs"),
                F.count(F.lit(1)).alias("floors"),
                F.sum("turns").alias("turns"),
                F.sum("combats").alias("combats")))
    return agg.select("act", "won", "runs", "floors",
                      _rate(F.col("floors"), F.col("runs")).alias("avg_floors"),
                      _rate(F.coalesce(F.col("turns"), F.lit(0)), F.col("runs")).alias("avg_turns"),
                      _rate(F.col("turns"), F.col("combats")).alias("avg_turns_per_combat"))


def relic_pick_order(holdings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Floor at which each relic is gained, by the holder's character and outcome.

    Input: relic rows of every player with character, win and
    floor_added_to_deck.  ``median_floor`` is ``percentile_approx`` with rank
    error at most n / accuracy, so a group's memory stays bounded however many
    holders it has.
    """
    rows = holdings.where(F.col("relic_id").isNotNull())
    return (rows.groupBy("character", "relic_id", is_win().alias("won"))
            .agg(F.count(F.lit(1)).alias("holders"),
                 F.count("floor_added_to_deck").alias("with_floor"),
                 F.avg(F.col("floor_added_to_deck").cast("double")).alias("avg_floor"),
                 F.percentile_approx("floor_added_to_deck", 0.5, accuracy).alias("median_floor")))
