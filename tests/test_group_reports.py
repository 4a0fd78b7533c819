"""United co-op saves, notable groups of runs and activity in periods, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from runlens.operators.daily_activity import activity_in_periods, daily_summaries
from runlens.operators.segments import win_rate_segments
from runlens.operators.shared_runs import unite_saves


def test_saves_of_one_run_are_united(spark):
    """Made-up saves: three players of one run, a rematch, a chain of late starts, other players, no seed."""
    saves = [("S", [3, 1, 2], 1, 100, False, 5), ("S", [1, 2, 3], 2, 149, True, 6), ("S", [2, 1, 3], 3, 209, None, None),
             ("S", [1, 2, 3], 1, 270, None, 2), ("s", [1, 2, 3], 1, 100, False, 1), ("S", [1, 2], 1, 100, False, 1),
             ("S", [1, 2], 1, 100, False, 1), (None, [1, 2], 1, 100, True, 1), ("S", [1, 2], 2, None, True, 1)]
    found = unite_saves(spark.createDataFrame(saves, "seed string, player_ids array<long>, saved_by long, start_time long, "
                                                     "win boolean, floors_reached int"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("S", [1, 2], 100, 2, 1, False, 1), ("S", [1, 2, 3], 100, 3, 3, True, 6), ("S", [1, 2, 3], 270, 1, 1, False, 2),
        ("s", [1, 2, 3], 100, 1, 1, False, 1)]


def expected_groups(runs, names, least):
    total, won = len(runs), sum(r[-1] is True for r in runs)
    share, rows = won / total, {}
    for size in range(1, len(names) + 1):
        for chosen in combinations(range(len(names)), size):
            for values in {tuple(r[i] for i in chosen) for r in runs}:
                held = [r for r in runs if tuple(r[i] for i in chosen) == values]
                if None in values or len(held) < least:
                    continue
                key = tuple(dict(zip(chosen, values)).get(i) for i in range(len(names)))
                n, wins = len(held), sum(r[-1] is True for r in held)
                root = math.sqrt(n * share * (1 - share) * (total - n) / (total - 1))
                rows[key] = (n, wins, (wins - n * share) / root if root else 0.0)
    chances = sorted(math.erfc(abs(z) / math.sqrt(2)) for *_, z in rows.values())
    limit = max([p for k, p in enumerate(chances, 1) if p <= 0.05 * k / len(chances)], default=-1)
    return {k: (n, w, pytest.approx(z), math.erfc(abs(z) / math.sqrt(2)) <= limit) for k, (n, w, z) in rows.items()}


@pytest.mark.parametrize("planted", [True, False])
def test_notable_groups(spark, planted):
    rng = random.Random(6)
    runs = [(rng.choice(["A", "B", None]), rng.randrange(4), rng.choice(["x", "y", "z"])) for _ in range(1500)]
    runs = [(*r, rng.random() < (0.8 if planted and r[0] == "A" and r[1] == 2 else 0.4) or None) for r in runs]
    names = ("character", "ascension", "mode")
    frame = spark.createDataFrame(runs, "character string, ascension long, mode string, win boolean")
    found = {tuple(r)[:3]: (r.runs, r.wins, r.z, r.notable) for r in win_rate_segments(frame, names).collect()}
    assert found == expected_groups(runs, names, 30)
    assert found["A", 2, None][3] is planted
    assert planted or not any(row[3] for row in found.values())
    assert win_rate_segments(frame.limit(0), names).count() == 0


def test_activity_in_periods(spark):
    rng = random.Random(9)
    start = dt.date(2026, 1, 1)
    runs = [(start + dt.timedelta(int(60 * rng.random() ** 2)), int(3000 * rng.random() ** 3),
             None if rng.random() < 0.1 else rng.randrange(60, 9000)) for _ in range(20000)]
    runs += [(dt.date(2026, 6, 1), 1, None), (None, 2, 5)]
    stored = daily_summaries(spark.createDataFrame(runs, "day date, account_id long, run_time long")).cache()
    periods = [(start + dt.timedelta(a), start + dt.timedelta(b)) for a, b in ((0, 0), (3, 30), (0, 200), (40, 41), (151, 151), (90, 99))]
    rows = {(r.first_day, r.last_day): r for r in activity_in_periods(
        stored, spark.createDataFrame(periods, "first_day date, last_day date")).collect()}
    assert len(rows) == 5
    for (first, last), row in rows.items():
        held = [r for r in runs if r[0] and first <= r[0] <= last]
        accounts = len({r[1] for r in held})
        assert row.runs == len(held) and abs(row.approx_accounts - accounts) <= max(1, 0.05 * accounts)
        times = [r[2] for r in held if r[2] is not None]
        if times:
            assert sum(t <= row.approx_median_run_time for t in times) >= 0.48 * len(times)
            assert sum(t >= row.approx_median_run_time for t in times) >= 0.48 * len(times)
        else:
            assert row.approx_median_run_time is None
