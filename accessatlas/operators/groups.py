"""Transitive group membership, nesting cycles and broad groups.

Closure is a breadth-first expansion over the direct membership edges of
each day, run as distributed joins until no new (group, member) pair
appears. Each round joins the frontier (pairs first reached in the previous
round) to the edges and removes pairs already reached, so a cycle stops
producing rows once its members are reached and the number of rounds is the
longest shortest path, not the number of paths. Every round's result is
materialized to cut lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessatlas.functions.scales import BROAD_GROUP_THRESHOLD
from accessatlas.sources.raw import keep_first
from accessatlas.sources.store import materialize


def membership_edges(group_members: DataFrame) -> DataFrame:
    """Direct edges group -> member per day (non-empty member ids)."""
    return (group_members.where(F.col("member_id") != "")
            .select("snapshot_date", "group_id", "member_id"))


def closure_pairs(edges: DataFrame) -> DataFrame:
    """All (snapshot_date, group_id, member_id, depth) reachable pairs with
    the shortest depth, member != group.
    """
    # The edges are read by every round: materialize them once.
    edges = materialize(edges.select("snapshot_date", "group_id", "member_id"))
    step = edges.select("snapshot_date", F.col("group_id").alias("_via"),
                        F.col("member_id").alias("_next"))
    first = (edges.where(F.col("member_id") != F.col("group_id"))
             .select("snapshot_date", "group_id", "member_id", F.lit(1).alias("depth"))
             .dropDuplicates(["snapshot_date", "group_id", "member_id"]))
    reached = materialize(first)
    frontier = reached
    for depth in count(2):
        candidates = (frontier.alias("f")
                      .join(step.alias("e"),
                            (F.col("f.snapshot_date") == F.col("e.snapshot_date"))
                            & (F.col("f.member_id") == F.col("e._via")))
                      .select(F.col("f.snapshot_date").alias("snapshot_date"),
                              F.col("f.group_id").alias("group_id"),
                              F.col("e._next").alias("member_id"))
                      .where(F.col("member_id") != F.col("group_id"))
                      .dropDuplicates())
        fresh = materialize(candidates
                            .join(reached.select("snapshot_date", "group_id", "member_id"),
                                  ["snapshot_date", "group_id", "member_id"], "left_anti")
                            .withColumn("depth", F.lit(depth)))
        if fresh.isEmpty():
            return reached
        # Every part of the reached set is a materialized round, so the union
        # stays a shallow plan of file reads however many rounds run.
        reached = reached.unionByName(fresh)
        frontier = fresh


def group_closure(group_members: DataFrame) -> DataFrame:
    """Every principal reachable from each group per day, with shortest depth
    and the smallest member type any edge into the member carries."""
    edges = membership_edges(group_members)
    pairs = closure_pairs(edges)
    member_types = (group_members.where(F.col("member_id") != "")
                    .groupBy("snapshot_date", "member_id")
                    .agg(F.min("member_type").alias("member_type")))
    return (pairs.join(member_types, ["snapshot_date", "member_id"], "left")
            .select("snapshot_date", "group_id", "member_id", "depth", "member_type"))


def group_nesting_cycles(group_members: DataFrame, closure: DataFrame) -> DataFrame:
    """Groups that reach themselves, with the length of the shortest cycle.

    The shortest cycle through g is min over edges m -> g of dist(g, m) + 1,
    with a self edge g -> g giving 1.
    """
    edges = membership_edges(group_members)
    back = (closure.alias("c")
            .join(edges.alias("e"),
                  (F.col("c.snapshot_date") == F.col("e.snapshot_date"))
                  & (F.col("c.member_id") == F.col("e.group_id"))
                  & (F.col("e.member_id") == F.col("c.group_id")))
            .select(F.col("c.snapshot_date").alias("snapshot_date"),
                    F.col("c.group_id").alias("group_id"),
                    (F.col("c.depth") + 1).alias("cycle_length")))
    loops = (edges.where(F.col("group_id") == F.col("member_id"))
             .select("snapshot_date", "group_id", F.lit(1).alias("cycle_length")))
    return (back.unionByName(loops)
            .groupBy("snapshot_date", "group_id")
            .agg(F.min("cycle_length").cast("int").alias("cycle_length")))


def silver_groups(member_pages: DataFrame, closure: DataFrame,
                  threshold: int = BROAD_GROUP_THRESHOLD) -> DataFrame:
    """Group metadata per day: transitive member count, broad flag, listing error.

    A group whose listing failed has count 0 and an error: unknown, not empty.
    """
    listed = (member_pages
              .groupBy("snapshot_date", F.lower("groupId").alias("group_id"))
              .agg(F.min(F.when(F.col("error") != "", F.col("error"))).alias("_error")))
    counts = closure.groupBy("snapshot_date", "group_id").agg(F.count(F.lit(1)).alias("_n"))
    return (listed.join(counts, ["snapshot_date", "group_id"], "left")
            .select("snapshot_date", "group_id",
                    F.coalesce("_n", F.lit(0)).cast("int").alias("member_count"),
                    (F.coalesce("_n", F.lit(0)) > threshold).alias("is_broad"),
                    F.substring("_error", 1, 400).alias("error")))


def member_attributes(group_members: DataFrame) -> DataFrame:
    """Per day and member id: the smallest (name, upn, type) any listing gives."""
    return keep_first(
        group_members.select("snapshot_date", F.col("member_id").alias("principal_id"),
                             "member_name", "member_upn", "member_type"),
        ["snapshot_date", "principal_id"],
        [(F.col("member_name"), True), (F.col("member_upn"), True), (F.col("member_type"), True)],
        ["snapshot_date", "principal_id", "member_name", "member_upn", "member_type"])


def bridge_group_membership(closure: DataFrame, groups: DataFrame,
                            group_members: DataFrame) -> DataFrame:
    """Group-to-member pairs used to expand group grants; broad groups stay whole."""
    broad = groups.where(F.col("is_broad")).select("snapshot_date", "group_id")
    kept = (closure.where(F.col("member_id") != "")
            .join(broad, ["snapshot_date", "group_id"], "left_anti")
            .select("snapshot_date", "group_id", F.col("member_id").alias("principal_id")))
    return (kept.join(member_attributes(group_members), ["snapshot_date", "principal_id"], "left")
            .select("snapshot_date", "group_id", "principal_id", "member_name", "member_upn",
                    "member_type"))
