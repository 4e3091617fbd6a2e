"""Streams fed in several batches, in shuffled order, end equal to the batch query."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from accessatlas.plans import catalog
from accessatlas.sources.raw import raw_schema, table_path
from accessatlas.streaming import role_changes, run_health, scan_items
from tests.conftest import data_dir


def split_table(source_dir: str, table: str, parts: int, seed: int) -> str:
    """Copy one raw table into a new folder as ``parts`` files of shuffled rows."""
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = pq.read_table(table_path(source_dir, table))
    order = list(range(data.num_rows))
    random.Random(seed).shuffle(order)
    size = max(1, -(-len(order) // parts))
    for i in range(0, len(order), size):
        chunk = data.take(order[i:i + size])
        pq.write_table(chunk, os.path.join(target, f"{table}-{i // size:03d}.parquet"))
    return target


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_scan_items_stream_equals_batch(spark):
    source = data_dir("odd")
    folder = split_table(source, "scanner_payload", 5, seed=7)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scan_items.start(spark, folder, state, max_files=1).awaitTermination()
    got = scan_items.current_items(spark, state)
    want = catalog.silver_items(spark, source)
    assert rows(got.select(*want.columns)) == rows(want)


def test_run_health_stream_equals_batch(spark):
    source = data_dir("odd")
    folder = split_table(source, "run_log", 4, seed=3)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_health.start(spark, folder, state, max_files=1).awaitTermination()
    # A restart with nothing new must neither lose nor repeat rows.
    run_health.start(spark, folder, state, max_files=1).awaitTermination()
    got = spark.read.parquet(f"{state}/run_health")
    want = catalog.fact_run_health(spark, source)
    assert rows(got.select(*want.columns)) == rows(want)


def test_role_change_stream_equals_batch(spark):
    source = data_dir("sf0.01")
    folder = split_table(source, "workspace_access", 4, seed=11)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    role_changes.start(spark, folder, state, max_files=1).awaitTermination()
    got = spark.read.parquet(f"{state}/role_changes").select(*role_changes.CHANGE_COLUMNS)
    want = catalog.role_changes(spark, source).select(*role_changes.CHANGE_COLUMNS)
    assert rows(got) == rows(want)


def test_a_day_without_roles_does_not_part_its_neighbours(spark, tmp_path):
    """Made-up landings, one per batch: no role on the second day, one gone on the third."""
    at, role = dt.datetime(2026, 1, 1), lambda name: ((name, None, "User", None), ("Admin",))
    for k, roles in enumerate([[role("a"), role("b")], [], [role("a")]], 1):
        (spark.createDataFrame([("w", False, None, roles, f"2026-01-0{k}", at)], raw_schema("workspace_access"))
         .coalesce(1).write.parquet(f"{tmp_path}/in/workspace_access{k}.parquet"))
        role_changes.start(spark, f"{tmp_path}/in", f"{tmp_path}/state").awaitTermination()
    stored = spark.read.parquet(f"{tmp_path}/state/role_changes")
    assert [(r.snapshot_date, r.prev_snapshot_date, r.principal_id, r.change_type) for r in stored.collect()] == [
        ("2026-01-03", "2026-01-01", "b", "Revoked")]
