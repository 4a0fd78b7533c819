"""The analytical model: runs, floors, player states and event tables.

Every table is cut from one document at a time with generators (``posexplode``
over arrays of the parsed VARIANT), so building them is a map-only stage: no
shuffle, no join.  Run-level attributes an analysis needs (say ``win``) are
carried onto the exploded rows as extra columns instead of being joined back
later.

Floors are numbered across the whole run: ``act`` is the 1-based position of
the act's array in ``map_point_history``, ``floor`` the 1-based position over
all acts in order, ``floor_in_act`` the position within the act.  Elements of
the history that are not arrays add no floors.

Typed reads follow one rule everywhere: integers from JSON numbers (fraction
dropped) or numeric strings, strings from JSON strings, booleans from JSON
booleans; missing, null or any other value gives NULL.

A VARIANT taken out of another one is a copy of all that lies in it.  So the
tables name the parts that they need in a type, and a document's floors or
players are cast to it in one walk; parts of other types become NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.functions.time import stem_seconds

NONE_KILLER = "NONE.NONE"

# Player-state measures recorded after each floor.
MEASURES = ("current_gold", "current_hp", "damage_taken", "gold_gained", "gold_lost",
            "gold_spent", "gold_stolen", "hp_healed", "max_hp", "max_hp_gained", "max_hp_lost")

_READERS = {"long": J.as_long, "string": J.as_string, "bool": J.as_bool, "double": J.as_double}


def empty_variant_array() -> Column:
    return J.as_array(F.parse_json(F.lit("[]")))


def typed_fields(df: DataFrame, source: str, fields: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add typed columns read from the VARIANT column ``source``.

    ``fields`` holds ``(name, json_path, kind)`` with kind one of long,
    string, bool, double.  Raw values are extracted in one projection and
    typed in the next, so each path is looked up once.
    """
    raw = df.select("*", *[J.get(source, path).alias(f"_raw_{name}") for name, path, _ in fields])
    typed = raw.select(*df.columns, *[_READERS[kind](f"_raw_{name}").alias(name)
                                      for name, _, kind in fields])
    return typed


def member_fields(df: DataFrame, source: str, fields: Sequence[tuple[str, str, str]]) -> DataFrame:
    """:func:`typed_fields` for a struct column ``source`` whose members are VARIANT values."""
    return df.select("*", *[_READERS[kind](f"{source}.{path.removeprefix('$.')}").alias(name) for name, path, kind in fields])


def elements(v) -> Column:
    """The elements of a JSON array; none for any other value."""
    return F.coalesce(J.as_array(v), empty_variant_array())


def read_elements(values: Column, fields: Sequence[tuple[str, str, str]]) -> Column:
    """An array of VARIANT values as structs of typed ``fields`` (see :func:`typed_fields`)."""
    raw = F.transform(values, lambda v: F.struct(*[J.get(v, path).alias(name) for name, path, _ in fields]))
    return F.transform(raw, lambda r: F.struct(*[_READERS[kind](r[name]).alias(name) for name, _, kind in fields]))


def _keep(keep: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(keep))


def acts_as(floor_type: str, doc: str = "doc") -> Column:
    """The acts of a run as arrays of floors of the given type; an act that is no array is NULL."""
    return F.try_variant_get(doc, "$.map_point_history", f"array<array<{floor_type}>>")


# ----------------------------------------------------------------- run level

RUN_FIELDS = (
    ("start_time", "$.start_time", "long"),
    ("ascension", "$.ascension", "long"),
    ("build_id", "$.build_id", "string"),
    ("game_mode", "$.game_mode", "string"),
    ("platform_type", "$.platform_type", "string"),
    ("seed", "$.seed", "string"),
    ("schema_version", "$.schema_version", "long"),
    ("run_time", "$.run_time", "long"),
    ("win", "$.win", "bool"),
    ("was_abandoned", "$.was_abandoned", "bool"),
    ("killed_by_encounter_raw", "$.killed_by_encounter", "string"),
    ("killed_by_event_raw", "$.killed_by_event", "string"),
    ("character", "$.players[0].character", "string"),
)

RUNS_COLUMNS = ("path", "account_id", "run_id", "start_time", "ascension", "build_id", "game_mode",
                "platform_type", "seed", "schema_version", "run_time", "win", "was_abandoned",
                "killed_by_encounter", "killed_by_event", "character", "n_players", "acts_listed",
                "acts_reached", "floors_reached")


def with_run_columns(docs: DataFrame) -> DataFrame:
    """Add the run-level columns of the runs table to accepted documents.

    ``doc`` and every input column are kept, so the result can feed the
    exploding builders with run attributes carried along.
    ``killed_by_encounter_raw`` keeps the killer before NONE.NONE becomes NULL.
    """
    typed = typed_fields(docs, "doc", RUN_FIELDS)
    st = J.staged(
        typed,
        # Only the sizes of these arrays count, so their elements are read as something small.
        ("_players", F.try_variant_get("doc", "$.players", "array<boolean>")),
        ("_acts_v", J.get("doc", "$.acts")),
        ("_act_sizes", F.coalesce(F.transform(acts_as("boolean"), lambda a: F.coalesce(F.size(a), F.lit(0))),
                                  F.array().cast("array<int>"))),
    )
    return st.select(
        *docs.columns, *[name for name, _, _ in RUN_FIELDS],
        stem_seconds("file").alias("run_id"),
        F.nullif(F.col("killed_by_encounter_raw"), F.lit(NONE_KILLER)).alias("killed_by_encounter"),
        F.nullif(F.col("killed_by_event_raw"), F.lit(NONE_KILLER)).alias("killed_by_event"),
        F.coalesce(F.size("_players"), F.lit(0)).cast("int").alias("n_players"),
        J.length_of("_acts_v").cast("int").alias("acts_listed"),
        F.size(F.filter("_act_sizes", lambda n: n > 0)).cast("int").alias("acts_reached"),
        F.aggregate("_act_sizes", F.lit(0), lambda acc, n: acc + n).cast("int").alias("floors_reached"),
    )


def runs(docs: DataFrame) -> DataFrame:
    """The runs table: one row per accepted run (documents need account_id, file)."""
    return with_run_columns(docs).select(*RUNS_COLUMNS)


def player_mode(docs: DataFrame) -> DataFrame:
    players = F.try_variant_get("doc", "$.players", "array<boolean>")
    return (docs.select("path", F.coalesce(F.size(players), F.lit(0)).cast("int").alias("n_players"))
            .withColumn("is_multiplayer", F.col("n_players") > 1))


# --------------------------------------------------------------- floor level

def floors(docs: DataFrame, keep: Iterable[str] = ("path",), with_previous: bool = False,
           floor_type: str = "variant") -> DataFrame:
    """One row per floor: kept columns, act, floor, floor_in_act and ``node`` (of ``floor_type``).

    ``with_previous`` adds ``prev_node``, the run's floor ``floor - 1`` (NULL on
    the first floor), taken from the same document so no shuffle is needed.
    """
    keep = _keep(keep)
    nested = F.transform(acts_as(floor_type), lambda act, i: F.transform(
        act, lambda node, j: F.struct((i + 1).alias("act"), (j + 1).alias("floor_in_act"), node.alias("node"))))
    flat = docs.select(*keep, F.flatten(F.filter(nested, lambda act: act.isNotNull())).alias("_flat"))
    if with_previous:
        items = F.transform("_flat", lambda x, i: F.struct(
            x["act"].alias("act"), x["floor_in_act"].alias("floor_in_act"), x["node"].alias("node"),
            F.when(i > 0, F.try_element_at("_flat", i)["node"]).alias("prev_node")))
    else:
        items = F.col("_flat")
    exploded = flat.select(*keep, F.posexplode(items).alias("_pos", "_f"))
    extra = [F.col("_f.prev_node").alias("prev_node")] if with_previous else []
    return exploded.select(*keep,
                           F.col("_f.act").cast("int").alias("act"),
                           (F.col("_pos") + 1).cast("int").alias("floor"),
                           F.col("_f.floor_in_act").cast("int").alias("floor_in_act"),
                           F.col("_f.node").alias("node"), *extra)


# The same parts of a document as arrays, for reports that work something out per
# run (say, which cards it ever picked) before its rows are mixed with others.

def floor_nodes(doc: str = "doc") -> Column:
    """Every floor of a run in order, as VARIANT values; element ``n`` is floor ``n + 1``."""
    return F.coalesce(F.flatten(F.filter(acts_as("variant", doc), lambda act: act.isNotNull())), empty_variant_array())


def rooms_of(nodes: Column) -> Column:
    """(room_type, model_id) of every room on the given floors."""
    rooms = F.flatten(F.transform(nodes, lambda f: elements(J.get(f, "$.rooms"))))
    return read_elements(rooms, (("room_type", "$.room_type", "string"), ("model_id", "$.model_id", "string")))


def offers_of(nodes: Column) -> Column:
    """(card_id, was_picked) of every card offered to any player on the given floors."""
    states = F.flatten(F.transform(nodes, lambda f: elements(J.get(f, "$.player_stats"))))
    offers = F.flatten(F.transform(states, lambda s: elements(J.get(s, "$.card_choices"))))
    return read_elements(offers, (("card_id", "$.card.id", "string"), ("was_picked", "$.was_picked", "bool")))


def relics_of(doc: str = "doc") -> Column:
    """(relic_id, floor_added_to_deck) of every relic that any player held at the end."""
    held = F.flatten(F.transform(elements(J.get(doc, "$.players")), lambda p: elements(J.get(p, "$.relics"))))
    return read_elements(held, (("relic_id", "$.id", "string"),
                                ("floor_added_to_deck", "$.floor_added_to_deck", "long")))


FLOOR_STATE_COLUMNS = ("path", "act", "floor", "floor_in_act", "map_point_type", "player_id",
                       *MEASURES)

_STATE_FIELDS = (("player_id", "$.player_id", "long"),
                 *[(m, f"$.{m}", "long") for m in MEASURES])
_STATE = f"struct<player_id: variant, {', '.join(f'{m}: variant' for m in MEASURES)}>"


def _floor_with(state_type: str) -> str:
    return f"struct<map_point_type: variant, player_stats: array<{state_type}>>"


def floor_state(docs: DataFrame, keep: Iterable[str] = ("path",),
                previous: Sequence[str] = ()) -> DataFrame:
    """One row per floor with the first player's state after it.

    A floor that is not an object, or has no first player state, still gets a
    row, with NULL measures.  ``previous`` names state fields (player_id,
    map_point_type or a measure) to also read from floor ``floor - 1`` of the
    same run, as ``prev_<name>``.
    """
    keep = _keep(keep)
    fl = floors(docs, keep, with_previous=bool(previous), floor_type=_floor_with(_STATE))
    fl = fl.select(*fl.columns, F.get("node.player_stats", F.lit(0)).alias("_state"),
                   J.as_string("node.map_point_type").alias("map_point_type"))
    typed = member_fields(fl, "_state", _STATE_FIELDS)
    prev_cols = []
    if previous:
        typed = typed.withColumn("_prev_state", F.get("prev_node.player_stats", F.lit(0)))
        for name in previous:
            source, kind = ("prev_node", "string") if name == "map_point_type" else ("_prev_state", "long")
            typed = member_fields(typed, source, ((f"prev_{name}", f"$.{name}", kind),))
        prev_cols = [f"prev_{name}" for name in previous]
    out = ("act", "floor", "floor_in_act", "map_point_type", "player_id", *MEASURES)
    return typed.select(*keep, *[c for c in out if c not in keep], *prev_cols)


def player_states(docs: DataFrame, keep: Iterable[str] = ("path",), state_type: str = "variant") -> DataFrame:
    """One row per element of each floor's player_stats: floor columns,
    map_point_type, player_idx and ``state`` (of ``state_type``)."""
    keep = _keep(keep)
    fl = floors(docs, keep, floor_type=_floor_with(state_type))
    fl = fl.select(*fl.columns, J.as_string("node.map_point_type").alias("map_point_type"),
                   F.col("node.player_stats").alias("_states"))
    return fl.select(*keep, "act", "floor", "floor_in_act", "map_point_type",
                     F.posexplode("_states").alias("player_idx", "state"))


def floor_state_all_players(docs: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    keep = _keep(keep)
    ps = player_states(docs, keep, _STATE)
    typed = member_fields(ps, "state", _STATE_FIELDS)
    cols = ("act", "floor", "floor_in_act", "map_point_type", "player_id", *MEASURES)
    return typed.select(*keep, *[c for c in cols if c not in keep],
                        F.col("player_idx").cast("int").alias("player_idx"))


def card_choices(docs: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    """One row per card offered to a player on a floor."""
    keep = _keep(keep)
    ps = player_states(docs, keep, "struct<player_id: variant, card_choices: array<"
                                   "struct<card: struct<id: variant, floor_added_to_deck: variant>, was_picked: variant>>>")
    ps = member_fields(ps, "state", (("player_id", "$.player_id", "long"),))
    ex = ps.select(*keep, "act", "floor", "player_idx", "player_id",
                   F.posexplode("state.card_choices").alias("choice_idx", "_c"))
    typed = member_fields(ex, "_c", (("card_id", "$.card.id", "string"),
                                     ("was_picked", "$.was_picked", "bool"),
                                     ("floor_added_to_deck", "$.card.floor_added_to_deck", "long")))
    cols = ("act", "floor", "player_idx", "player_id", "choice_idx", "card_id", "was_picked",
            "floor_added_to_deck")
    return typed.select(*keep, *[F.col(c).cast("int").alias(c) if c in ("player_idx", "choice_idx")
                                 else F.col(c) for c in cols if c not in keep])


def cards_gained(docs: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    """One row per card a player gained on a floor."""
    keep = _keep(keep)
    ps = player_states(docs, keep, "struct<player_id: variant, cards_gained: array<"
                                   "struct<id: variant>>>")
    ps = member_fields(ps, "state", (("player_id", "$.player_id", "long"),))
    ex = ps.select(*keep, "act", "floor", "player_idx", "player_id",
                   F.posexplode("state.cards_gained").alias("gain_idx", "_g"))
    typed = member_fields(ex, "_g", (("card_id", "$.id", "string"),))
    cols = ("act", "floor", "player_idx", "player_id", "gain_idx", "card_id")
    return typed.select(*keep, *[F.col(c).cast("int").alias(c) if c in ("player_idx", "gain_idx")
                                 else F.col(c) for c in cols if c not in keep])


def encounters(docs: DataFrame, keep: Iterable[str] = ("path",),
               floor_fields: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """One row per room entered on each floor.

    ``floor_fields`` holds ``(name, json_path, kind)`` read from the floor (for
    instance the first player's damage on it) and carried onto its rooms.
    """
    keep = _keep(keep)
    rooms = "array<struct<room_type: variant, model_id: variant, turns_taken: variant, monster_ids: variant>>"
    if floor_fields:
        fl = typed_fields(floors(docs, keep), "node", floor_fields)
        fl = fl.withColumn("_rooms", F.try_variant_get("node", "$.rooms", rooms))
    else:
        fl = floors(docs, keep, floor_type=f"struct<rooms: {rooms}>").withColumn("_rooms", F.col("node.rooms"))
    carried = [name for name, _, _ in floor_fields]
    ex = fl.select(*keep, *carried, "act", "floor", F.posexplode("_rooms").alias("room_idx", "_r"))
    typed = member_fields(ex, "_r", (("room_type", "$.room_type", "string"),
                                     ("model_id", "$.model_id", "string"),
                                     ("turns_taken", "$.turns_taken", "long")))
    cols = ("act", "floor", "room_idx", "room_type", "model_id")
    return typed.select(*keep, *[F.col(c).cast("int").alias(c) if c == "room_idx" else F.col(c)
                                 for c in cols if c not in keep],
                        J.string_elements("_r.monster_ids").alias("monster_ids"), "turns_taken", *carried)


# -------------------------------------------------------------- player level

def players(docs: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    """One row per element of ``players``: player_idx, player_id, character, ``player``."""
    keep = _keep(keep)
    ex = docs.select(*keep, F.posexplode(J.as_array(J.get("doc", "$.players")))
                     .alias("player_idx", "player"))
    typed = typed_fields(ex, "player", (("player_id", "$.id", "long"),
                                        ("character", "$.character", "string")))
    return typed.select(*keep, F.col("player_idx").cast("int").alias("player_idx"),
                        "player_id", "character", "player")


def _player_items(docs: DataFrame, keep, array_key: str, idx_name: str, id_name: str) -> DataFrame:
    keep = _keep(keep)
    player = f"struct<id: variant, character: variant, {array_key}: array<struct<id: variant, floor_added_to_deck: variant>>>"
    pl = docs.select(*keep, F.posexplode(F.try_variant_get("doc", "$.players", f"array<{player}>")).alias("player_idx", "player"))
    pl = member_fields(pl, "player", (("player_id", "$.id", "long"), ("character", "$.character", "string")))
    ex = pl.select(*keep, "player_idx", "player_id", "character",
                   F.posexplode(f"player.{array_key}").alias(idx_name, "_it"))
    typed = member_fields(ex, "_it", ((id_name, "$.id", "string"),
                                      ("floor_added_to_deck", "$.floor_added_to_deck", "long")))
    return typed.select(*keep, F.col("player_idx").cast("int").alias("player_idx"), "player_id", "character",
                        F.col(idx_name).cast("int").alias(idx_name), id_name, "floor_added_to_deck")


def relics(docs: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    """One row per relic each player held at the end of the run."""
    return _player_items(docs, keep, "relics", "relic_idx", "relic_id")


def decks(docs: DataFrame, keep: Iterable[str] = ("path",)) -> DataFrame:
    """One row per card in each player's final deck (copies are separate rows)."""
    return _player_items(docs, keep, "deck", "card_idx", "card_id")
