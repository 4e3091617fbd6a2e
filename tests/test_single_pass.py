"""Reports compute the large tables they are built on once, and shuffle little of them."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from accessatlas.operators import extraction, panes, paths


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_days_of_paths_are_told_without_spreading_routes(spark):
    by_workspace = spark.createDataFrame([("d1", "w"), ("d2", "gone")], "snapshot_date string, workspace_id string")
    by_item = spark.createDataFrame([("d3", "i"), ("d2", "gone")], "snapshot_date string, item_id string")
    scope = spark.createDataFrame([("d1", "w", "j"), ("d3", "w", "i"), ("d4", "w", "i")],
                                  "snapshot_date string, workspace_id string, item_id string")
    days = paths.path_days(by_workspace, by_item, scope)
    assert "Inner" not in plan_of(days)
    assert sorted(r.snapshot_date for r in days.collect()) == ["d1", "d3"]


def test_reach_of_a_workspace_shuffles_no_sketches(spark):
    rows = spark.range(600).select((F.col("id") % 2).cast("string").alias("snapshot_date"), (F.col("id") % 3).cast("string").alias("workspace_id"),
                                   (F.col("id") % 60).cast("string").alias("principal_id"))
    found = panes.approx_reach_per_workspace(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    final, partial = plan.index("approx_count_distinct"), plan.index("partial_approx_count_distinct")
    assert "Exchange" not in plan[final:partial]
    assert all(abs(r.approx_principals - 10) <= 1 and r.approx_paths == 100 for r in found.collect())


def test_referenced_users_are_read_without_shuffling_payloads(spark):
    """Made-up scans: the later landing counts, with its users at any depth."""
    scans = spark.createDataFrame(
        [("d", "2026-05-01 08:00:00", '{"id":"W","users":[{"graphId":"old"}]}'),
         ("d", "2026-05-01 09:00:00", '{"id":"w","users":[{"graphId":"a"}],"reports":[{"id":"1","users":[{"graphId":"b"}]}]}')],
        "snapshot_date string, at string, payload string").withColumn("landed_at", F.to_timestamp("at"))
    found = extraction.scan_user_refs(scans)
    assert not re.search(r"Aggregate \[[^\n]*, payload#", plan_of(found))
    assert sorted(r.u.graphId for r in found.collect()) == ["a", "b"]
