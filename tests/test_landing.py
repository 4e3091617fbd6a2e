"""The latest-landing rule under skew, copies and NULL keys."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from accessatlas.sources.raw import keep_first, latest_landing

DDL = "k string, v string, snapshot_date string, landed_at timestamp"


def test_hot_key_with_copies(spark):
    t0 = dt.datetime(2026, 5, 1, 8, 0)
    t1 = dt.datetime(2026, 5, 2, 9, 0)
    rows = []
    # Made-up landings: key "hot" holds a third of the rows, mostly retried
    # copies of one late landing, plus an earlier landing that must lose.
    rows += [("hot", "late", "2026-05-01", t1)] * 300
    rows += [("hot", "early", "2026-05-01", t0)] * 50
    rows += [(f"k{i}", f"v{i}", "2026-05-01", t0) for i in range(600)]
    rows += [(None, "no key", "2026-05-01", t0), (None, "no key later", "2026-05-01", t1)]
    rows += [("HOT", "upper", "2026-05-01", t0)]
    df = spark.createDataFrame(rows, DDL).repartition(7)
    latest = latest_landing(df, F.lower("k"), ["k", "landed_at", "snapshot_date"])
    got = sorted((r.k or "", r.v) for r in latest.collect())
    assert ("hot", "late") in got and ("hot", "early") not in got and ("HOT", "upper") not in got
    assert got.count(("hot", "late")) == 1
    assert ("", "no key later") in got and ("", "no key") not in got
    assert len(got) == 600 + 2
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_keep_first_orders_nulls_last(spark):
    rows = [("a", None, "x"), ("a", "b", "y"), ("a", "b", None), ("c", None, None)]
    df = spark.createDataFrame(rows, "k string, o string, r string")
    got = {r.k: (r.o, r.r) for r in keep_first(df, ["k"], [(F.col("o"), True)], ["k", "o", "r"]).collect()}
    assert got == {"a": ("b", "y"), "c": (None, None)}


def test_wide_rows_are_shuffled_once(spark):
    """Made-up landings: the second of day 1 counts, its copy does not."""
    first, second = dt.datetime(2026, 5, 1, 8, 0), dt.datetime(2026, 5, 1, 9, 0)
    rows = [("a", "old", "2026-05-01", first), ("A", "new", "2026-05-01", second), ("A", "new", "2026-05-01", second),
            ("a", "other", "2026-05-02", first), (None, "no key", "2026-05-01", first), ("", "blank", "2026-05-01", first),
            ("b", "never landed", "2026-05-01", None)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a table too large to be sent around
    try:
        latest = latest_landing(spark.createDataFrame(rows, DDL), F.lower("k"), ["v", "landed_at", "snapshot_date"])
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the rows, and the landing times alone
        assert sorted(r.v for r in latest.collect()) == ["blank", "new", "no key", "other"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_keep_first_carries_each_column_once(spark):
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 3, "y")], "k string, o int, r string")
    first = keep_first(rows, ["k"], [(F.col("o"), False)], ["k", "o", "r"])
    packed = re.search(r"min\((.*?)\) AS _first", first._jdf.queryExecution().optimizedPlan().toString()).group(1)
    assert len(re.findall(r", r#\d+", packed)) == 1
    assert [tuple(r) for r in first.collect()] == [("a", 3, "y")]
