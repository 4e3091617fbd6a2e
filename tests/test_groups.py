"""Group closure, cycles and the bridge against a brute-force breadth-first search."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from accessatlas.operators.groups import bridge_group_membership, group_closure, group_nesting_cycles, silver_groups
from accessatlas.plans import catalog
from tests.conftest import data_dir

EDGE_DDL = ("snapshot_date string, group_id string, member_id string, member_name string, "
            "member_upn string, member_type string")


def bfs_closure(edges):
    """{(day, group, member): shortest depth} over an edge list."""
    adjacency = defaultdict(set)
    for day, g, m in edges:
        adjacency[(day, g)].add(m)
    out = {}
    for day, g in list(adjacency):
        seen = {}
        queue = deque((m, 1) for m in adjacency[(day, g)])
        while queue:
            node, depth = queue.popleft()
            if node in seen:
                continue
            seen[node] = depth
            for nxt in adjacency.get((day, node), ()):
                if nxt not in seen:
                    queue.append((nxt, depth + 1))
        for node, depth in seen.items():
            if node != g:
                out[(day, g, node)] = depth
    return out


def bfs_cycles(edges):
    closure = bfs_closure(edges)
    best = {}
    for day, g, m in edges:
        if g == m:
            best[(day, g)] = 1
    for (day, g, m), depth in closure.items():
        if (day, m, g) in {(d, a, b) for d, a, b in edges}:
            cur = best.get((day, g))
            best[(day, g)] = min(cur, depth + 1) if cur else depth + 1
    return best


def test_closure_with_cycles_and_self_loops(spark):
    # Made-up membership graph: a -> b -> c -> a (cycle), c -> u1, d -> d (self loop), e -> a.
    rows = [("2026-05-01", g, m, None, None, "Group") for g, m in
            [("a", "b"), ("b", "c"), ("c", "a"), ("c", "u1"), ("d", "d"), ("e", "a")]]
    rows.append(("2026-05-02", "a", "u2", None, None, "User"))
    members = spark.createDataFrame(rows, EDGE_DDL)
    closure = group_closure(members)
    got = {(r.snapshot_date, r.group_id, r.member_id): r.depth for r in closure.collect()}
    edges = [(r[0], r[1], r[2]) for r in rows]
    assert got == bfs_closure(edges)
    assert got[("2026-05-01", "e", "u1")] == 4
    assert ("2026-05-01", "a", "a") not in got
    cycles = {(r.snapshot_date, r.group_id): r.cycle_length
              for r in group_nesting_cycles(members, closure).collect()}
    assert cycles == {("2026-05-01", "a"): 3, ("2026-05-01", "b"): 3, ("2026-05-01", "c"): 3,
                      ("2026-05-01", "d"): 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closure_matches_bfs_on_data(spark, folder):
    path = data_dir(folder)
    members = catalog.silver_group_members(spark, path)
    edges = [(r[0], r[1], r[2]) for r in members.where(F.col("member_id") != "")
             .select("snapshot_date", "group_id", "member_id").collect()]
    got = {(r.snapshot_date, r.group_id, r.member_id): r.depth
           for r in catalog.group_closure(spark, path).collect()}
    assert got == bfs_closure(edges)
    cycles = {(r.snapshot_date, r.group_id): r.cycle_length
              for r in catalog.group_nesting_cycles(spark, path).collect()}
    assert cycles == bfs_cycles(edges)


def test_closure_is_idempotent_and_contains_edges(spark):
    path = data_dir("sf0.01")
    members = catalog.silver_group_members(spark, path)
    closure = catalog.group_closure(spark, path)
    direct = members.where((F.col("member_id") != "") & (F.col("member_id") != F.col("group_id")))
    missing = direct.select("snapshot_date", "group_id", "member_id").subtract(
        closure.select("snapshot_date", "group_id", "member_id"))
    assert missing.count() == 0
    # Closing the closure again adds nothing.
    as_edges = closure.select("snapshot_date", "group_id", "member_id", F.lit(None).cast("string").alias("member_name"),
                              F.lit(None).cast("string").alias("member_upn"), "member_type")
    again = group_closure(as_edges).select("snapshot_date", "group_id", "member_id")
    assert again.subtract(closure.select("snapshot_date", "group_id", "member_id")).count() == 0


def test_broad_groups_are_not_expanded(spark):
    # Made-up group with three members and a threshold of two: broad.
    rows = [("2026-05-01", "big", f"u{i}", None, None, "User") for i in range(3)]
    rows += [("2026-05-01", "small", "u0", None, None, "User")]
    members = spark.createDataFrame(rows, EDGE_DDL)
    pages = spark.createDataFrame(
        [("BIG", 1, None, None, "2026-05-01", None), ("small", 1, None, None, "2026-05-01", None),
         ("failed", 1, "HTTP 403 for x", None, "2026-05-01", None)],
        "groupId string, page int, error string, members array<struct<id:string,displayName:string,"
        "userPrincipalName:string,type:string>>, snapshot_date string, landed_at timestamp")
    closure = group_closure(members)
    groups = silver_groups(pages, closure, threshold=2)
    by_id = {r.group_id: r for r in groups.collect()}
    assert by_id["big"].is_broad and by_id["big"].member_count == 3
    assert not by_id["small"].is_broad
    assert by_id["failed"].member_count == 0 and by_id["failed"].error == "HTTP 403 for x"
    bridge = bridge_group_membership(closure, groups, members)
    assert {(r.group_id, r.principal_id) for r in bridge.collect()} == {("small", "u0")}
