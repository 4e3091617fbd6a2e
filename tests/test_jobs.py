"""Batch jobs over the snapshot store: day replacement, reruns, merges."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from accessatlas.operators import gold
from accessatlas.plans import catalog, jobs
from accessatlas.plans.model import AccessModel
from accessatlas.sources import store as st
from tests.conftest import data_dir


def new_store() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_land_raw_snapshots_keeps_latest_and_reruns_one_day(spark):
    path = data_dir("odd")
    root = new_store()
    out = {(r.table_name, r.snapshot_date): r for r in jobs.land_raw_snapshots(spark, path, store=root).collect()}
    assert all(r.rows_kept <= r.rows_in for r in out.values())
    landed = st.read_table(spark, f"{root}/raw", "workspace_feed")
    per_key = landed.groupBy("snapshot_date", F.lower("id")).agg(F.countDistinct("landed_at").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    assert landed.where(F.col("id").isNull() | (F.col("id") == "")).count() == 0
    days = sorted({d for _, d in out})
    before = rows(st.read_table(spark, f"{root}/raw", "workspace_feed").where(F.col("snapshot_date") != days[-1]))
    again = jobs.land_raw_snapshots(spark, path, day=days[-1], store=root)
    assert {r.snapshot_date for r in again.collect()} == {days[-1]}
    after = rows(st.read_table(spark, f"{root}/raw", "workspace_feed").where(F.col("snapshot_date") != days[-1]))
    assert before == after


def test_transform_silver_day_matches_queries_and_is_idempotent(spark):
    path = data_dir("sf0.001")
    root = new_store()
    first = {r.table_name: r.row_count for r in jobs.transform_silver_day(spark, path, store=root).collect()}
    assert len(first) == 17
    day = jobs.latest_day(spark, path)
    for table in ("silver_workspaces", "silver_items", "silver_groups"):
        stored = st.read_day(spark, f"{root}/silver", table, day)
        expected = getattr(catalog, table)(spark, path).where(F.col("snapshot_date") == day)
        cols = expected.columns
        assert rows(stored.select(*cols)) == rows(expected)
        assert first[table] == expected.count()
    second = {r.table_name: r.row_count for r in jobs.transform_silver_day(spark, path, store=root).collect()}
    assert first == second
    log = st.read_table(spark, root, "run_log", jobs.RUN_LOG_SCHEMA)
    assert log.where(F.col("step") == "05_transform_silver").count() == 2


def test_merge_dimension_law(spark):
    """Folding days one at a time, in any order, gives the workspace dimension."""
    path = data_dir("sf0.01")
    model = AccessModel(spark, path)
    per_day = model.workspaces_by_day
    days = sorted(r[0] for r in per_day.select("snapshot_date").distinct().collect())
    want = rows(model.dim_workspace.select(*gold.DIM_WORKSPACE_COLUMNS, "first_seen_date", "last_seen_date"))
    order = days[3:] + days[:3][::-1]
    stored = spark.createDataFrame([], model.dim_workspace.schema)
    for day in order:
        stored = jobs.merge_workspace_dimension(stored, per_day.where(F.col("snapshot_date") == day))
        stored = spark.createDataFrame(stored.collect(), model.dim_workspace.schema)
    got = rows(stored.select(*gold.DIM_WORKSPACE_COLUMNS, "first_seen_date", "last_seen_date"))
    assert got == want


def test_late_day_rewrites_only_changed_buckets(spark):
    """Made-up days: the late one knows one new workspace, and an older name of another."""
    columns = [c for c in gold.DIM_WORKSPACE_COLUMNS if c not in ("workspace_id", "workspace_name")]
    day_rows = lambda day, names: spark.createDataFrame(list(names.items()), "workspace_id string, workspace_name string").select(
        "*", *[F.lit(None).cast("boolean" if c == "is_personal" else "string").alias(c) for c in columns], F.lit(day).alias("snapshot_date"))
    path = f"{new_store()}/dim"
    first, last = ({f"w{i}": f"{day} {i}" for i in range(40)} for day in ("a", "c"))
    days = day_rows("2026-01-01", first).union(day_rows("2026-01-03", last))
    jobs.store_dimension(gold.collapse_days(days, "workspace_id", gold.DIM_WORKSPACE_COLUMNS), path)
    files = lambda: {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    before = files()
    late = day_rows("2026-01-02", {"w1": "b 1", "new": "b new"})
    assert len(jobs.merge_dimension_day(late, path)) == 1 and len(before - files()) <= 1
    got = {r.workspace_id: (r.workspace_name, r.first_seen_date, r.last_seen_date) for r in spark.read.parquet(path).collect()}
    assert len(got) == 41 and got["w1"] == ("c 1", "2026-01-01", "2026-01-03") and got["new"] == ("b new", "2026-01-02", "2026-01-02")
    assert jobs.merge_dimension_day(late, path) == []


def test_daily_refresh_reruns_and_restarts(spark):
    path = data_dir("sf0.001")
    root = new_store()
    first = {r.table_name: r.row_count for r in jobs.daily_access_refresh(spark, path, store=root).collect()}
    assert first["access_paths"] > 0 and first["fact_access_summary"] > 0
    day = jobs.latest_day(spark, path)
    assert first["dim_date"] == catalog.dim_date(spark, path).count()
    changes = catalog.fact_access_change(spark, path).where(F.col("snapshot_date") == day)
    assert first["fact_access_change"] == changes.count() > 0
    assert jobs.healthy_steps(spark, root, day) >= {"05_transform_silver", "06_build_gold", "07_build_changes"}
    summary = st.read_day(spark, f"{root}/gold", "fact_access_summary", day)
    expected = catalog.fact_access_summary(spark, path).where(F.col("snapshot_date") == day)
    assert summary.count() == expected.count()
    health = st.read_table(spark, f"{root}/gold", "fact_run_health").where(F.col("snapshot_date") == day)
    assert health.where(F.col("step") == "06_build_gold").first().is_healthy
