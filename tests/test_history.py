"""Corrections of the stored history: only what they concern is written anew."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from accessatlas.sources import store as st
from tests.conftest import data_dir
from tests.test_jobs import new_store, rows


def files_by_day(spark, root: str, table: str) -> dict:
    found = defaultdict(set)
    for day, file in st.read_table(spark, root, table).select("snapshot_date", F.input_file_name()).distinct().collect():
        found[day].add(file)
    return found


def test_deleting_rows_leaves_other_days_alone(spark):
    """Made-up log rows, one of them without a step."""
    root = new_store()
    log = [("2026-01-01", "a"), ("2026-01-01", None), ("2026-01-01", "bad"), ("2026-01-02", "a"), ("2026-01-03", "bad")]
    st.write_days(spark.createDataFrame(log, "snapshot_date string, step string"), root, "log")
    before = files_by_day(spark, root, "log")
    assert st.delete_rows(spark, root, "log", F.col("step") == "bad") == {
        "2026-01-01": (1, 2), "2026-01-02": (0, 1), "2026-01-03": (1, 0)}
    assert rows(st.read_table(spark, root, "log").select("snapshot_date", "step")) == Counter(
        {("2026-01-01", "a"): 1, ("2026-01-01", None): 1, ("2026-01-02", "a"): 1})
    assert files_by_day(spark, root, "log")["2026-01-02"] == before["2026-01-02"] != set()
