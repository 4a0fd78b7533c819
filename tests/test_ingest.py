"""Candidate scan, failure reasons and the run summary.

Hand-built files cover each loading rule; the test tables are checked
against the plain-Python loader in ``brute``.
"""

from __future__ import annotations

import datetime as dt

import pytest
from table_files import table_rows
from runlens.plans import ingest as plans
from runlens.sources import run_files as rf

H = '"map_point_history"'

# (file name, text or bytes, expected reason); the documents are made up for the test.
CASES = [
    ("100.run", "{}", None),
    ("101.run", '{"acts":"abc"}', None),
    ("102.run", '{"acts":null}', "bad_acts"),
    ("103.run", '{"acts":5}', "bad_acts"),
    ("104.run", '{"acts":{"a":1,"b":2}}', None),
    ("105.run", '{%s:[[{"player_stats":[{"current_gold":5},{"current_gold":9}]}]]}' % H, None),
    ("106.run", '{%s:[[{"player_stats":[{"current_gold":5}]}],[]]}' % H, None),
    ("107.run", '{%s:null}' % H, None),
    ("108.run", '{%s:[{}]}' % H, None),
    ("109.run", '{%s:[[{"player_stats":[]}]]}' % H, None),
    ("110.run", '{%s:[[null]]}' % H, "bad_history"),
    ("111.run", '{%s:{"a":1}}' % H, "bad_history"),
    ("112.run", '{%s:[[{"player_stats":[1]}]]}' % H, "bad_history"),
    ("113.run", '{%s:"abc"}' % H, None),
    ("114.run", '{%s:0}' % H, None),
    ("115.run", '{%s:true}' % H, "bad_history"),
    ("116.run", '{%s:[[{"player_stats":"x"}]]}' % H, "bad_history"),
    ("117.run", '{%s:[[{"player_stats":{}}]]}' % H, None),
    ("118.run", '{%s:[[{"player_stats":[{"current_gold":110.0}]}]]}' % H, None),
    ("119.run", '[{"a":1}]', "root_not_object"),
    ("120.run", "null", "root_not_object"),
    ("121.run", '{"a":', "bad_json"),
    ("122.run", '{"a":1} x', "bad_json"),
    ("123.run", "", "bad_json"),
    ("124.run", "﻿{}", "bad_json"),
    ("125.run", '{"a":NaN}', "bad_json"),
    ("126.run", '{"a":1,"a":2}', "bad_json"),
    ("127.run", '{"a":1}\n{}', "bad_json"),
    ("128.run", b'{"a":"\xff"}', "bad_encoding"),
    ("abc.run", "{}", "bad_file_name"),
    ("99999999999999.run", "{}", "bad_file_name"),
    ("1_2.run", "{}", "bad_file_name"),
    ("130 (1).run", "{}", "bad_file_name"),
    ("-5.run", '{"ascension":"7","game_mode":null}', None),
    ("131.run", '{"ascension":1.7,"killed_by_encounter":"NONE.NONE"}', None),
    ("132.run", ' \n {"ascension":true} \n', None),
]

NOT_CANDIDATES = [
    ("saves/1/profile1/history/100.RUN", "100.RUN"),
    ("saves/1/profile1/history/100.run.bak", "100.run.bak"),
    ("saves/1/profile1/history/old/100.run", "100.run"),
    ("saves/1/profile1/history_backup/100.run", "100.run"),
    ("saves/1/profile1/history/desktop.ini", "desktop.ini"),
]


def _rows(cases=CASES, extra=NOT_CANDIDATES):
    rows = []
    for i, (name, text, _) in enumerate(cases):
        content = text if isinstance(text, bytes) else text.encode("utf-8")
        rows.append({"path": f"saves/1/profile{i % 3 + 1}/history/{name}", "account_id": 1,
                     "profile": f"profile{i % 3 + 1}", "file": name, "size": len(content),
                     "modified_at": dt.datetime(2026, 1, 1), "content": content})
    for path, name in extra:
        rows.append({"path": path, "account_id": 1, "profile": "profile1", "file": name, "size": 2,
                     "modified_at": dt.datetime(2026, 1, 1), "content": b"{}"})
    return rows


SCHEMA = ("path string, account_id bigint, profile string, file string, size bigint, "
          "modified_at timestamp, content binary")


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def test_reasons_follow_the_loader(files):
    got = {r["file"]: r["reason"] for r in rf.classify(rf.candidates(files)).collect()}
    expected = {name: reason for name, _, reason in CASES}
    assert got == expected


def test_scan_keeps_zero_byte_files_and_byte_order_marks(spark, files):
    rows = {r["file"]: r["raw"] for r in rf.candidates(files).collect()}
    assert rows["123.run"] == ""
    assert rows["124.run"].startswith("﻿")
    assert rows["128.run"] is None


def test_deaths_by_cause_order(spark, sf001):
    summ = plans.run_summary(spark, sf001).collect()
    counts = {}
    for r in summ:
        if r["killed_by"] is not None:
            counts[r["killed_by"]] = counts.get(r["killed_by"], 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = [(r["killed_by"], r["count"]) for r in plans.deaths_by_cause(spark, sf001).collect()]
    assert got == expected


def test_preview_is_the_first_five_paths(spark, sf001):
    got = [r["path"] for r in plans.run_preview(spark, sf001).collect()]
    allp = sorted(r["path"] for r in plans.run_summary(spark, sf001).collect())
    assert got == allp[:5]


def test_duplicates_group_identical_bytes(spark, sf001):
    rows = [r for r in table_rows(sf001, "run_files") if r["size"] > 0]
    by_content = {}
    for r in rows:
        by_content.setdefault(r["content"], []).append(r["path"])
    expected = {p: (min(ps), len(ps)) for ps in by_content.values() if len(ps) > 1 for p in ps}
    got = {r["path"]: (r["group_path"], r["copies"]) for r in plans.duplicate_run_files(spark, sf001).collect()}
    assert got == expected


def test_summary_plan_has_no_shuffle_and_no_python(spark, sf001):
    plan = plans.run_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan.lower() and "rangepartitioning" not in plan.lower()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_parse_runs_once_per_file(spark, sf001):
    plan = plans.run_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") + plan.count("try_parse_json") == 1
