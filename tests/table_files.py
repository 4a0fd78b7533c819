"""The test tables as plain Python rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
