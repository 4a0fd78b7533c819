"""What picking a card does to the chance of winning, among offers made in like situations.

Good players take other cards than bad ones, and a card that is taken late goes with
runs that got far.  So plain win rates of picked and passed cards mislead.  Here a
logistic regression for each card tells how likely an offer was to be picked, from
the run's ascension, the floor and the player's health.  Weighting each offer by one
over the chance of what happened to it makes picked and passed offers alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.operators import model as M
from runlens.session import drop_scratch, scratch_path, store_table

SITUATION = ("ascension", "floor", "health")
_TERMS = ("1", *(f"z_{name}" for name in SITUATION))
_PAIRS = [(i, j) for i in range(len(_TERMS)) for j in range(i, len(_TERMS))]


def card_offers(docs: DataFrame) -> DataFrame:
    """Cards offered in accepted runs: card_id, was_picked, won and the situation they were offered in."""
    states = M.player_states(M.with_run_columns(docs), keep=("ascension", "win"))
    states = M.typed_fields(states, "state", (("current_hp", "$.current_hp", "long"), ("max_hp", "$.max_hp", "long")))
    offers = M.read_elements(M.elements(J.get("state", "$.card_choices")), (
        ("card_id", "$.card.id", "string"), ("was_picked", "$.was_picked", "bool")))
    return states.select(
        F.col("ascension").cast("double").alias("ascension"), F.col("floor").cast("double").alias("floor"),
        F.when(F.col("max_hp") != 0, F.col("current_hp") / F.col("max_hp")).alias("health"),
        F.coalesce("win", F.lit(False)).alias("won"), F.inline(offers))


def _standardised(offers: DataFrame) -> DataFrame:
    """Offers counted by card, situation and pick, with each situation value scaled over the card's offers."""
    cells = (offers.where("card_id IS NOT NULL AND was_picked IS NOT NULL")
             .dropna(subset=list(SITUATION)).groupBy("card_id", "was_picked", *SITUATION)
             .agg(F.count(F.lit(1)).alias("offers"), F.count_if("won").alias("wins")))
    total = F.sum("offers")
    means = cells.groupBy("card_id").agg(*[(F.sum(F.col("offers") * F.col(c)) / total).alias(f"mean_{c}") for c in SITUATION])
    centred = cells.join(means, "card_id").withColumns({c: F.col(c) - F.col(f"mean_{c}") for c in SITUATION})
    spread = centred.groupBy("card_id").agg(*[
        F.sqrt(F.sum(F.col("offers") * F.col(c) ** 2) / total).alias(f"spread_{c}") for c in SITUATION])
    # A value that never changes differs from its mean by rounding alone.
    scaled = {f"z_{c}": F.when(F.col(f"spread_{c}") > 1e-9, F.col(c) / F.col(f"spread_{c}")).otherwise(0.0) for c in SITUATION}
    return centred.join(spread, "card_id").select(
        "card_id", F.col("was_picked").cast("double").alias("picked"), "offers", "wins", *[v.alias(k) for k, v in scaled.items()])


def _chance(slopes: str = "slopes") -> Column:
    linear = sum((F.get(slopes, F.lit(i)) * F.expr(term) for i, term in enumerate(_TERMS)), F.lit(0.0))
    return 1 / (1 + F.exp(-linear))


def fit_pick_chances(cells: DataFrame, tolerance: float = 1e-9, max_steps: int = 50) -> DataFrame:
    """Intercept and slopes of each card's regression, by Newton's method.

    The slopes are held back by half the sum of their squares.  Each step is one
    aggregation over all offers; what comes back to the driver is a few sums per card of
    the game.  A step that makes a card's fit worse is halved.
    """
    spark = cells.sparkSession
    size = len(_TERMS)
    shares = cells.groupBy("card_id").agg(F.sum(F.col("offers") * F.col("picked")) / F.sum("offers")).toPandas().set_axis(
        ["card_id", "share"], axis=1)
    shares = shares[(shares["share"] > 0) & (shares["share"] < 1)].sort_values("card_id")
    cards, share = shares["card_id"].tolist(), shares["share"].to_numpy()
    slopes = np.zeros((len(cards), size))
    slopes[:, 0] = np.log(share / (1 - share))
    penalty = np.diag([0.0] + [1.0] * (size - 1))
    best, step, fit = slopes.copy(), np.zeros_like(slopes), np.full(len(cards), -np.inf)

    def table() -> DataFrame:
        return spark.createDataFrame(list(zip(cards, slopes.tolist())), "card_id string, slopes array<double>")

    chance, miss = F.col("p"), F.col("offers") * (F.col("picked") - F.col("p"))
    sums = [F.sum(F.col("offers") * F.when(F.col("picked") == 1, F.log("p")).otherwise(F.log1p(-chance))),
            *[F.sum(miss * F.expr(term)) for term in _TERMS],
            *[F.sum(F.col("offers") * chance * (1 - chance) * F.expr(_TERMS[i]) * F.expr(_TERMS[j])) for i, j in _PAIRS]]
    for _ in range(max_steps if cards else 0):
        rows = cells.join(table(), "card_id").withColumn("p", _chance()).groupBy("card_id").agg(
            *[s.alias(f"s{i}") for i, s in enumerate(sums)]).toPandas().sort_values("card_id")
        values = rows.drop(columns="card_id").to_numpy(float)
        now = values[:, 0] - (slopes[:, 1:] ** 2).sum(axis=1) / 2
        worse = now < fit - 1e-9 * np.abs(fit)
        curve = np.zeros((len(cards), size, size))
        for column, (i, j) in enumerate(_PAIRS, 1 + size):
            curve[:, i, j] = curve[:, j, i] = values[:, column]
        newton = np.linalg.solve(curve + penalty, (values[:, 1:1 + size] - slopes @ penalty)[:, :, None])[:, :, 0]
        step = np.where(worse[:, None], step / 2, newton)
        best, fit = np.where(worse[:, None], best, slopes), np.where(worse, fit, now)
        slopes = best + step
        if np.abs(step).max() < tolerance:
            break
    return table()


def pick_effect(offers: DataFrame) -> DataFrame:
    """Win rates of picked and passed offers for each card, plain and weighted.

    Also says how far picked and passed offers are apart in ascension, floor and health,
    in standard deviations: ``plain_gap`` and, after weighting, ``fair_gap``, each the
    largest of the three.  Cards that were always or never picked have no rates.
    """
    spark = offers.sparkSession
    path = scratch_path(spark, "card-offers")
    cells = store_table(spark, _standardised(offers), path)
    chances = cells.join(fit_pick_chances(cells), "card_id", "left").withColumn("p", _chance())
    picked = F.col("picked") == 1
    weighted = chances.withColumn("weight", F.when(picked, 1 / F.col("p")).otherwise(1 / (1 - F.col("p"))))

    def mean(value: Column, side: Column, weight: Column) -> Column:
        return F.try_divide(F.sum(F.when(side, value * weight)), F.sum(F.when(side, F.col("offers") * weight)))

    def gap(weight: Column) -> Column:
        return F.greatest(*[F.abs(mean(F.col("offers") * F.col(f"z_{c}"), picked, weight)
                                  - mean(F.col("offers") * F.col(f"z_{c}"), ~picked, weight)) for c in SITUATION])

    plain, fair = F.lit(1.0), F.col("weight")
    rates = weighted.groupBy("card_id").agg(
        F.coalesce(F.sum(F.when(picked, F.col("offers"))), F.lit(0)).alias("picked"),
        F.coalesce(F.sum(F.when(~picked, F.col("offers"))), F.lit(0)).alias("passed"),
        mean(F.col("wins"), picked, plain).alias("plain_picked"), mean(F.col("wins"), ~picked, plain).alias("plain_passed"),
        mean(F.col("wins"), picked, fair).alias("fair_picked"), mean(F.col("wins"), ~picked, fair).alias("fair_passed"),
        gap(plain).alias("plain_gap"), gap(fair).alias("fair_gap"))
    both = (F.col("picked") > 0) & (F.col("passed") > 0)
    result = store_table(spark, rates.select("card_id", "picked", "passed", *[
        F.when(both, F.col(c)).alias(c) for c in rates.columns[3:]]), scratch_path(spark, "pick-effect"))
    drop_scratch(spark, path)
    return result
