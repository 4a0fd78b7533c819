"""Loading run files from real folders, against the same files as table rows."""

from __future__ import annotations

import csv
from runlens.sources import run_files as rf


def test_no_folders(spark, tmp_path):
    assert rf.history_folder_files(spark, str(tmp_path / "nowhere")).count() == 0
