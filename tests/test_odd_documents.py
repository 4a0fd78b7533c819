"""Hand-made values for rules that the test tables do not exercise."""

from pyspark.sql import functions as F

from runlens.functions import json as J
from runlens.operators import itemsets


def test_exactly_one_json_value(spark):
    texts = {'{"a":1}': True, ' [1, 2] ': True, "null": True, '{"a":1}] x': False, '{"a":1}] , "x"]': False,
             '{"a":1}, 2': False, '{"a":1} x': False, "": False, '{"a":1}, "end of text"': False, "NaN": False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", J.parse_single_value("text").alias("parsed")).select("text", J.is_single("parsed").alias("single"))
    assert {r.text: r.single for r in rows.collect()} == texts


def test_decks_without_character_count(spark):
    # The decks are made up for the test.
    decks = spark.createDataFrame([(None, True, ["a", "b"])] * 3 + [(None, False, [])] + [("C", True, ["a"])] * 2,
                                  "character string, win boolean, items array<string>")
    sets = itemsets.frequent_itemsets(decks, "character", 0.5, 2).where(F.col("character").isNull()).collect()
    assert {tuple(r["items"]): (r.support_count, r.support) for r in sets} == {
        ("a",): (3, 0.75), ("b",): (3, 0.75), ("a", "b"): (3, 0.75)}
    lift = itemsets.pair_lift(decks, "character", 2).collect()
    assert [(r.character, r.card_a, r.card_b, r.decks, r.wins) for r in lift] == [(None, "a", "b", 3, 3)]
