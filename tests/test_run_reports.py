"""Timelines, record checks, event effects and win drivers against plain Python, and the model build."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from runlens.plans import  model

COMBAT = ("monster", "elite", "boss")


def items(value) -> list:
    return value if isinstance(value, list) else []


def entry(value) -> dict:
    return value if isinstance(value, dict) else {}


def test_audit_finds_each_contradiction(spark, tmp_path):
    """A run made up for the test that breaks the four rules a single run can break."""
    def floor(gold, hp, room):
        return {"rooms": [{"room_type": "monster", "model_id": room}],
                "player_stats": [{"current_gold": gold, "gold_gained": 5, "current_hp": hp, "max_hp": 50}]}

    doc = {"win": True, "killed_by_encounter": "ENCOUNTER.A", "acts": [],
           "map_point_history": [[floor(10, 50, "ENCOUNTER.A"), floor(15, 51, "ENCOUNTER.B")],
                                 [floor(21, 50, "ENCOUNTER.C")]]}
    content = json.dumps(doc).encode()
    row = ("saves/1/profile1/history/100.run", 1, "profile1", "100.run", len(content), dt.datetime(2026, 1, 1),
           bytearray(content))
    spark.createDataFrame([row], "path string, account_id long, profile string, file string, size long, "
                                 "modified_at timestamp, content binary").write.parquet(f"{tmp_path}/run_files.parquet")
    got = {r["rule"]: r["violations"] for r in model.run_consistency_audit(spark, str(tmp_path)).collect()}
    assert got == {"gold_balance": 1, "hp_over_max": 1, "won_with_killer": 1, "killer_not_met": 1}
