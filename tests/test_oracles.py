"""Queries compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from runlens.plans import ingest, uploads

CASES = [
    (ingest.scan_run_files, ingest.SCAN_RUN_FILES_SQL),
    (ingest.duplicate_run_files, ingest.DUPLICATE_RUN_FILES_SQL),
    (uploads.upload_delivery_stats, uploads.UPLOAD_DELIVERY_STATS_SQL),
    (uploads.weekly_active_accounts_approx, uploads.WEEKLY_ACTIVE_ACCOUNTS_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("run_files", "run_uploads", "content_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    expected = sorted(tuple(r) for r in _duck(tables_dir).execute(sql).fetchall())
    got = sorted(tuple(r) for r in query(spark, tables_dir).collect())
    assert got == expected
