"""Content ids used in run documents, checked against the content catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import json as J

NONE_ID = "NONE.NONE"


def _arr(v) -> Column:
    return F.coalesce(J.as_array(v), J.as_array(F.parse_json(F.lit("[]"))))


def _strings(arr: Column) -> Column:
    return F.transform(arr, lambda x: J.as_string(x))


def content_ids(doc: Column) -> Column:
    """Every content id string a run document uses, with repeats, as an array.

    Read from rooms (encounter and monster ids), card offers and gains, each
    player's deck, relics, potions and character, the act list and modifiers.
    """
    hist = _arr(J.get(doc, "$.map_point_history"))
    floors = F.flatten(F.transform(hist, lambda act: _arr(act)))
    rooms = F.flatten(F.transform(floors, lambda f: _arr(J.get(f, "$.rooms"))))
    states = F.flatten(F.transform(floors, lambda f: _arr(J.get(f, "$.player_stats"))))
    players = _arr(J.get(doc, "$.players"))
    parts = [
        F.transform(rooms, lambda r: J.as_string(J.get(r, "$.model_id"))),
        F.flatten(F.transform(rooms, lambda r: _strings(_arr(J.get(r, "$.monster_ids"))))),
        F.flatten(F.transform(states, lambda s: F.transform(
            _arr(J.get(s, "$.card_choices")), lambda c: J.as_string(J.get(c, "$.card.id"))))),
        F.flatten(F.transform(states, lambda s: F.transform(
            _arr(J.get(s, "$.cards_gained")), lambda c: J.as_string(J.get(c, "$.id"))))),
        F.flatten(F.transform(players, lambda p: F.transform(
            _arr(J.get(p, "$.deck")), lambda c: J.as_string(J.get(c, "$.id"))))),
        F.flatten(F.transform(players, lambda p: F.transform(
            _arr(J.get(p, "$.relics")), lambda c: J.as_string(J.get(c, "$.id"))))),
        F.flatten(F.transform(players, lambda p: _strings(_arr(J.get(p, "$.potions"))))),
        F.transform(players, lambda p: J.as_string(J.get(p, "$.character"))),
        _strings(_arr(J.get(doc, "$.acts"))),
        _strings(_arr(J.get(doc, "$.modifiers"))),
    ]
    return F.filter(F.concat(*parts), lambda x: x.isNotNull() & (x != F.lit(NONE_ID)))


def unknown_content_ids(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids used in accepted runs that the catalogue lacks, with usage and first build.

    A run's distinct ids are found inside its row, so only tallies by id are
    shuffled, and the anti-join sees one row per distinct id.
    """
    used = docs.select(J.as_string(J.get("doc", "$.build_id")).alias("build_id"),
                       content_ids(F.col("doc")).alias("_ids"))
    rows = used.select("build_id", F.inline(F.concat(
        F.transform("_ids", lambda i: F.struct(i.alias("content_id"), F.lit(1).alias("_use"), F.lit(0).alias("_run"))),
        F.transform(F.array_distinct("_ids"),
                    lambda i: F.struct(i.alias("content_id"), F.lit(0).alias("_use"), F.lit(1).alias("_run"))))))
    per_id = rows.groupBy("content_id").agg(F.sum("_use").alias("occurrences"), F.sum("_run").alias("runs"),
                                            F.min("build_id").alias("first_build"))
    return per_id.join(catalog.select("content_id"), "content_id", "left_anti")
