"""A run's events in order, and records that contradict each other.

Both follow single players from floor to floor.  A document holds everything
that takes, so the work is done inside its row and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.operators import model as M
from runlens.operators.analysis import COMBAT_ROOMS

# Kinds of events, in their order within a floor.
EVENT_KINDS = ("combat", "card_choice", "card_gained", "relic_gained")


def _event(floor: Column, kind: str, position: Column, subject: Column, state: Column) -> Column:
    return F.struct(floor.cast("bigint").alias("floor"), F.lit(EVENT_KINDS.index(kind)).alias("rank"),
                    position.alias("position"), F.lit(kind).alias("kind"), subject.alias("subject"),
                    state["current_hp"].alias("current_hp"), state["current_gold"].alias("current_gold"))


def _player_state(state: Column) -> Column:
    """What a timeline needs of one player on one floor."""
    choices = M.read_elements(M.elements(J.get(state, "$.card_choices")),
                              (("card_id", "$.card.id", "string"), ("was_picked", "$.was_picked", "bool")))
    gained = M.read_elements(M.elements(J.get(state, "$.cards_gained")), (("card_id", "$.id", "string"),))
    return F.struct(J.as_long(J.get(state, "$.current_hp")).alias("current_hp"),
                    J.as_long(J.get(state, "$.current_gold")).alias("current_gold"),
                    F.filter(choices, lambda c: F.coalesce(c["was_picked"], F.lit(False))).alias("picked"),
                    gained.alias("gained"))


def player_events(docs: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per player of a run: kept columns, player_idx and ``events``, in order."""
    floors = F.transform(M.floor_nodes(), lambda node: F.struct(
        F.filter(M.rooms_of(F.array(node)), lambda r: r["room_type"].isin(*COMBAT_ROOMS)).alias("combats"),
        F.transform(M.elements(J.get(node, "$.player_stats")), _player_state).alias("states")))
    relics = F.transform(M.elements(J.get("doc", "$.players")), lambda p: M.read_elements(
        M.elements(J.get(p, "$.relics")), (("relic_id", "$.id", "string"), ("floor", "$.floor_added_to_deck", "long"))))
    runs = docs.select(*keep, floors.alias("_floors"), relics.alias("_relics"))
    players = F.greatest(F.size("_relics"), F.array_max(F.transform("_floors", lambda f: F.size(f["states"]))))
    per_player = (runs.withColumn("_players", players).where("_players > 0")
                  .select(*keep, "_floors", "_relics",
                          F.explode(F.sequence(F.lit(0), F.col("_players") - 1)).alias("player_idx")))
    mine = per_player.select(
        *keep, "player_idx", F.get("_relics", F.col("player_idx")).alias("_relics"),
        F.transform("_floors", lambda f: F.struct(
            f["combats"].alias("combats"), F.get(f["states"], F.col("player_idx")).alias("state"))).alias("_floors"))

    def floor_events(floor: Column, i: Column) -> Column:
        state = floor["state"]
        return F.when(state.isNotNull(), F.concat(
            F.transform(floor["combats"], lambda r, k: _event(i + 1, "combat", k, r["model_id"], state)),
            F.transform(state["picked"], lambda c, k: _event(i + 1, "card_choice", k, c["card_id"], state)),
            F.transform(state["gained"], lambda c, k: _event(i + 1, "card_gained", k, c["card_id"], state))))

    on_floors = F.flatten(F.filter(F.transform("_floors", floor_events), lambda events: events.isNotNull()))
    gains = F.filter(F.transform(F.coalesce("_relics", F.array()), lambda r, k: _event(
        r["floor"], "relic_gained", k, r["relic_id"],
        F.get("_floors", F.try_subtract(r["floor"], F.lit(1)).try_cast("int"))["state"])),
        lambda event: event["floor"].isNotNull())
    return mine.select(*keep, "player_idx", F.array_sort(F.concat(on_floors, gains)).alias("events"))


def run_timeline(docs: DataFrame) -> DataFrame:
    """One row per event of a player: fights, cards picked and gained, relics gained.

    ``event_no`` counts from 1 within (path, player_idx).  HP and gold are the
    player's after the floor, NULL for a relic whose floor was not recorded.
    """
    return (player_events(docs).select("path", "player_idx", F.posexplode("events").alias("_n", "_e"))
            .select("path", "player_idx", (F.col("_n") + 1).alias("event_no"), "_e.floor", "_e.kind", "_e.subject",
                    "_e.current_hp", "_e.current_gold"))


_AUDITED = tuple((m, f"$.{m}", "long") for m in (
    "current_gold", "gold_gained", "gold_spent", "gold_lost", "gold_stolen", "current_hp", "max_hp"))


def _wide(amount: Column) -> Column:
    """An amount that can be added to others without overflow; missing ones are 0."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(20,0)")


def _gold_differs(state: Column, before: Column) -> Column:
    change = (_wide(state["gold_gained"]) - _wide(state["gold_spent"])
              - _wide(state["gold_lost"]) - _wide(state["gold_stolen"]))
    return (state["current_gold"].isNotNull() & before["current_gold"].isNotNull()
            & (_wide(state["current_gold"]) != _wide(before["current_gold"]) + change))


def run_consistency_audit(runs: DataFrame) -> DataFrame:
    """Rules that accepted runs break: one row per run and rule, with how often.

    gold_balance: a player's gold is not that of the floor before plus what the
    floor changed.  hp_over_max: more HP than the maximum.  won_with_killer: a
    won run names what killed the player.  killer_not_met: the killer is in no
    room of the last floor.  loss_unexplained: a run lost, not abandoned, without
    a killer.  ``runs`` needs the columns of the runs table and ``doc``.
    """
    killers = F.filter(F.array("killed_by_encounter", "killed_by_event"), lambda k: k.isNotNull())
    st = J.staged(
        runs.select("path", "win", "was_abandoned", killers.alias("_killers"), M.floor_nodes().alias("_nodes")),
        ("_states", F.transform("_nodes", lambda f: M.read_elements(
            M.elements(J.get(f, "$.player_stats")), _AUDITED))),
        ("_last_rooms", F.transform(M.rooms_of(F.slice("_nodes", -1, 1)), lambda r: r["model_id"])),
        ("_gold", F.flatten(F.transform("_states", lambda states, i: F.transform(
            states, lambda s, player: _gold_differs(s, F.get(F.get("_states", i - 1), player)))))),
        ("_hp", F.transform(F.flatten("_states"), lambda s: s["current_hp"] > s["max_hp"])),
    )
    has_killer = F.size("_killers") > 0
    abandoned = F.coalesce("was_abandoned", F.lit(False))
    broken = {
        "gold_balance": F.size(F.filter("_gold", lambda differs: differs)),
        "hp_over_max": F.size(F.filter("_hp", lambda over: over)),
        "won_with_killer": ((F.col("win") == F.lit(True)) & has_killer).cast("int"),
        "killer_not_met": (F.size(F.array_except("_killers", "_last_rooms")) > 0).cast("int"),
        "loss_unexplained": ((F.col("win") == F.lit(False)) & ~abandoned & ~has_killer).cast("int"),
    }
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), n.cast("bigint").alias("violations"))
                      for rule, n in broken.items()])
    return st.select("path", F.inline(rules)).where("violations > 0")
