"""Analysis jobs over accepted runs, each taking ``(spark, tables_dir)``.

Every job parses the run documents once and cuts the rows it needs from them,
with run-level attributes (win, character, ascension) carried onto event rows
inside the same map stage.  Only the aggregations shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.operators import analysis as A
from runlens.operators import daily_activity
from runlens.operators import event_patterns
from runlens.operators import pick_effect
from runlens.operators import segments
from runlens.operators import content as C
from runlens.operators import itemsets as I
from runlens.operators import model as M
from runlens.sources import run_files as rf
from runlens.sources import tables
from runlens.session import checkpoint_root, scratch_path, store_table

MIN_PAIR_DECKS = 30
MIN_PICKED_RUNS = 30
ITEMSET_MIN_SUPPORT = 0.2
ITEMSET_MAX_SIZE = 3
PLAYERS_TIME_ZONE = "America/New_York"
# Rooms of act 1 that a player can steer towards or away from.
CHOSEN_ROOMS = ("elite", "event", "rest_site", "shop", "treasure")


def runs_with_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted documents with the run-level columns of the runs table added."""
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    return M.with_run_columns(docs)


def _runs(spark, tables_dir, *cols) -> DataFrame:
    return runs_with_docs(spark, tables_dir).select(*cols)


# ------------------------------------------------------------------ win rates

def win_rate_by_ascension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.win_rate_by(_runs(spark, tables_dir, "ascension", "win"), ["ascension"])


def win_rate_by_character(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.win_rate_by(_runs(spark, tables_dir, "character", "win"), ["character"])


def win_rate_by_game_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.win_rate_by(_runs(spark, tables_dir, "game_mode", "win"), ["game_mode"])


def win_rate_by_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.win_rate_by(_runs(spark, tables_dir, "build_id", "win"), ["build_id"])


def win_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir, "run_id", "win").withColumn("day", A.run_day())
    return A.win_rate_by(runs, ["day"])


def win_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.win_rate_intervals(_runs(spark, tables_dir, "character", "ascension", "win"))


def win_rate_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups by any combination of run attributes, and which of them stand out."""
    return segments.win_rate_segments(_runs(spark, tables_dir, *segments.ATTRIBUTES, "win"))


def run_event_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of fights and card picks that many runs of a character share."""
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    return event_patterns.frequent_patterns(event_patterns.event_timelines(docs))


def trailing_activity_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who played and for how long in the 28 days up to each day, from stored daily summaries."""
    runs = _runs(spark, tables_dir, "run_id", "account_id", "run_time").withColumn("day", A.run_day())
    stored = store_table(spark, daily_activity.daily_summaries(runs), scratch_path(spark, "daily-summaries"))
    periods = stored.select(F.date_sub("day", 27).alias("first_day"), F.col("day").alias("last_day"))
    return daily_activity.activity_in_periods(stored, periods).drop("first_day").withColumnRenamed("last_day", "day")


def run_end_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.run_end_distribution(_runs(spark, tables_dir, "win", "was_abandoned", "floors_reached"))


def survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.survival_curve(_runs(spark, tables_dir, "ascension", "floors_reached", "win"))


def character_popularity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.character_popularity_by_month(_runs(spark, tables_dir, "run_id", "character", "win"))


def play_times_local(spark: SparkSession, tables_dir: str, time_zone: str = PLAYERS_TIME_ZONE) -> DataFrame:
    """When people play and win, by weekday and hour of their local time."""
    return A.play_times(_runs(spark, tables_dir, "account_id", "run_id", "win"), time_zone)


def win_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which choices in act 1 go with winning, among runs that got past it.

    Choices are visits to each kind of room that a path can lead to, and cards
    picked by the first player.
    """
    survivors = runs_with_docs(spark, tables_dir).where(F.col("acts_reached") >= 2)
    first_act = M.elements(J.get("doc", "$.map_point_history[0]"))
    first_player = F.flatten(F.transform(
        first_act, lambda f: M.elements(J.get(f, "$.player_stats[0].card_choices"))))
    st = survivors.select(
        "character", "ascension", "n_players", "win",
        F.transform(M.rooms_of(first_act), lambda r: r["room_type"]).alias("_rooms"),
        F.size(F.filter(first_player, lambda c: F.coalesce(J.as_bool(J.get(c, "$.was_picked")), F.lit(False))))
        .cast("bigint").alias("_picked"))
    amounts = [part for kind in CHOSEN_ROOMS for part in
               (F.lit(kind), F.size(F.filter("_rooms", lambda r: r == F.lit(kind))).cast("bigint"))]
    return A.win_drivers(st.withColumn("amounts", F.create_map(*amounts, F.lit("cards_picked"), F.col("_picked"))))


def modifier_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_with_docs(spark, tables_dir)
    mods = runs.select("path", "win", F.array_distinct(
        J.string_elements(J.get("doc", "$.modifiers"))).alias("modifiers"))
    return A.modifier_win_rate(mods)


def run_time_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir, "character", "win", "run_time")
    q = A.quantiles(runs, ["character", "win"], "run_time", [0.5, 0.9], ["p50", "p90"])
    return q.select("character", "win", "n", "p50", "p90")


# ------------------------------------------------------------------- accounts

def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.account_summary(_runs(spark, tables_dir, "account_id", "profile", "run_id", "win",
                                   "character", "ascension"))


def account_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.account_win_streaks(_runs(spark, tables_dir, "account_id", "run_id", "path", "win"))


def play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.play_sessions(_runs(spark, tables_dir, "account_id", "run_id", "path", "win", "run_time"))


def ascension_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ascension_progression(_runs(spark, tables_dir, "account_id", "run_id", "path", "win",
                                         "ascension"))


def daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_active_accounts(_runs(spark, tables_dir, "account_id", "run_id", "path", "win"))


def daily_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_leaderboard(_runs(spark, tables_dir, "account_id", "run_id", "path", "win",
                                     "game_mode", "floors_reached", "run_time"))


def daily_seed_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_seed_outcomes(_runs(spark, tables_dir, "account_id", "run_id", "win", "game_mode",
                                       "seed", "floors_reached"))


def co_op_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_with_docs(spark, tables_dir)
    ids = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce(J.as_array(J.get("doc", "$.players")),
                               J.as_array(F.parse_json(F.lit("[]")))),
                    lambda p: J.as_long(J.get(p, "$.id"))),
        lambda x: x.isNotNull())))
    return A.co_op_partners(runs.select("run_id", "win", "n_players", ids.alias("player_ids")))


# ---------------------------------------------------------------------- cards

def card_decision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_decision_impact(_runs(spark, tables_dir, "win", M.offers_of(M.floor_nodes()).alias("offers")))


def card_pick_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rates of picked and passed cards, plain and among offers made in like situations."""
    effect = pick_effect.pick_effect(pick_effect.card_offers(rf.accepted_documents(tables.run_files(spark, tables_dir))))
    return effect.drop("plain_gap", "fair_gap")


def card_pick_position_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    return A.card_pick_position_bias(M.card_choices(docs))


def card_pick_rate_by_character(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    roster = F.transform(
        F.coalesce(J.as_array(J.get("doc", "$.players")), J.as_array(F.parse_json(F.lit("[]")))),
        lambda p: F.struct(J.as_long(J.get(p, "$.id")).alias("id"),
                           J.as_string(J.get(p, "$.character")).alias("character")))
    with_roster = docs.select("path", "doc", roster.alias("roster"))
    choices = M.card_choices(with_roster, keep=("path", "roster"))
    resolved = choices.select(
        "card_id", "was_picked",
        F.get(F.filter("roster", lambda p: p["id"] == F.col("player_id")), F.lit(0))["character"].alias("character"))
    return A.card_pick_rate_by_character(resolved, tables.content_catalog(spark, tables_dir))


def card_skip_rate_by_act(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    states = M.player_states(docs)
    choices = J.as_array(J.get("state", "$.card_choices"))
    offer_sets = (states.select("act", choices.alias("_c"))
                  .where(F.size("_c") > 0)
                  .select("act", (~F.exists("_c", lambda c: F.coalesce(
                      J.as_bool(J.get(c, "$.was_picked")), F.lit(False)))).alias("skipped")))
    return A.card_skip_rate_by_act(offer_sets)


def top_cards_by_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir, "character", "win", M.offers_of(M.floor_nodes()).alias("offers"))
    return A.top_cards_by_win_rate(runs, MIN_PICKED_RUNS)


def deck_size_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    pl = M.players(runs_with_docs(spark, tables_dir), keep=("path", "win"))
    sized = pl.select("character", "win", F.coalesce(
        F.size(J.as_array(J.get("player", "$.deck"))), F.lit(0)).alias("deck_size"))
    return A.deck_size_by_outcome(sized)


def _first_player_decks(spark, tables_dir, winners_only: bool) -> DataFrame:
    runs = runs_with_docs(spark, tables_dir)
    if winners_only:
        runs = runs.where(A.is_win())
    first = J.get("doc", "$.players[0].deck")
    items = F.array_distinct(F.filter(
        F.transform(F.coalesce(J.as_array(first), J.as_array(F.parse_json(F.lit("[]")))),
                    lambda c: J.as_string(J.get(c, "$.id"))),
        lambda x: x.isNotNull()))
    return runs.select("path", "win", "character", items.alias("items"))


def _stored_baskets(spark: SparkSession, tables_dir: str, winners_only: bool) -> DataFrame:
    """Deck baskets written once to the shared checkpoint folder.

    The itemset and lift plans read their baskets in several branches (group
    totals, card counts, one pass per itemset size); reading the stored,
    narrow baskets there keeps the documents parsed once.
    """
    checkpoint_root(spark)
    decks = _first_player_decks(spark, tables_dir, winners_only)
    return decks.select("win", "character", "items").checkpoint()


def frequent_deck_card_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    baskets = _stored_baskets(spark, tables_dir, winners_only=True)
    return I.frequent_itemsets(baskets, "character", ITEMSET_MIN_SUPPORT, ITEMSET_MAX_SIZE)


def card_pair_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    decks = _stored_baskets(spark, tables_dir, winners_only=False)
    return I.pair_lift(decks, "character", MIN_PAIR_DECKS)


def relic_pick_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical gain floor of each relic, by the holder's character and outcome."""
    return A.relic_pick_order(M.relics(runs_with_docs(spark, tables_dir), keep=("path", "win")))


def relic_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.relic_win_rate(_runs(spark, tables_dir, "win", M.relics_of().alias("relics")))


def unknown_content_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    return C.unknown_content_ids(docs, tables.content_catalog(spark, tables_dir))


# --------------------------------------------------------------- encounters

_FLOOR_DAMAGE = (("damage_taken", "$.player_stats[0].damage_taken", "long"),)


def encounter_lethality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fights, runs fought and kills per encounter."""
    return A.encounter_lethality(_runs(spark, tables_dir, "killed_by_encounter",
                                       M.rooms_of(M.floor_nodes()).alias("rooms")))


def event_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each event room costs or gives players, and how often it ends the run."""
    measures = tuple((m, f"$.{m}", "long") for m in A.EVENT_MEASURES.values())

    def visited(node):
        events = F.filter(M.rooms_of(F.array(node)), lambda r: (r["room_type"] == "event") & r["model_id"].isNotNull())
        return F.struct(F.transform(events, lambda r: r["model_id"]).alias("events"), node.alias("node"))

    floors = F.filter(F.transform(M.floor_nodes(), visited), lambda f: F.size(f["events"]) > 0)
    runs = _runs(spark, tables_dir, "killed_by_event", floors.alias("_floors"))
    return A.event_effects(runs.select("killed_by_event", F.transform("_floors", lambda f: F.struct(
        f["events"].alias("events"),
        M.read_elements(M.elements(J.get(f["node"], "$.player_stats")), measures).alias("states")))
        .alias("event_floors")))


def encounter_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = runs_with_docs(spark, tables_dir)
    fights = A.combat_fights(M.encounters(runs, keep=("path", "ascension"), floor_fields=_FLOOR_DAMAGE))
    return A.encounter_difficulty(fights)


def encounter_damage_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    fights = A.combat_fights(M.encounters(docs, keep=("path",), floor_fields=_FLOOR_DAMAGE))
    q = A.quantiles(fights, ["model_id"], "damage_taken", [0.5, 0.9], ["p50", "p90"])
    return q.select("model_id", "n", "max", "p50", "p90")


# --------------------------------------------------------------------- floors

def floor_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = M.floor_state(runs_with_docs(spark, tables_dir), keep=("path", "win"),
                           previous=("player_id", "current_hp", "current_gold"))
    return A.floor_progression(states)


def hp_before_boss(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    states = M.floor_state(docs, previous=("current_hp", "max_hp"))
    return A.hp_before_boss(states)


def map_type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = rf.accepted_documents(tables.run_files(spark, tables_dir))
    return A.map_type_transitions(M.floor_state(docs, previous=("map_point_type",)))


def shop_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = M.floor_state(runs_with_docs(spark, tables_dir), keep=("path", "character"))
    return A.shop_spending(states)


def act_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floors and combat turns per act for won and lost runs."""
    fl = M.floors(runs_with_docs(spark, tables_dir), keep=("path", "win"))
    fl = fl.select(*fl.columns, J.as_array(J.get("node", "$.rooms")).alias("_rooms"))
    fl = fl.select(*fl.columns, F.filter(F.transform(F.coalesce("_rooms", M.empty_variant_array()),
                                                     lambda r: J.as_long(J.get(r, "$.turns_taken"))),
                                         lambda t: t.isNotNull()).alias("_turns"))
    per_floor = fl.select("act", "floor_in_act", "win",
                          F.when(F.size("_turns") > 0,
                                 F.aggregate("_turns", F.lit(0).cast("bigint"), lambda a, t: a + t))
                          .alias("turns"),
                          F.size("_turns").alias("combats"))
    return A.act_pacing(per_floor)
