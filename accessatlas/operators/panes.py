"""Report panes over the star: concentration, 360 views, graph, comparisons,
filters and collapsed display rows.

Default parameters (the latest day, the busiest principal, the largest
group) are one-row frames joined into the plan rather than values fetched
to the driver, so each pane is a single lazy plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessatlas.functions.scales import ONELAKE_ROLE, RISK_FLAGS, level_name
from accessatlas.operators.gold import UNKNOWN_PRINCIPAL, UNKNOWN_WORKSPACE
from accessatlas.operators.paths import PAIR_KEY, PATH_KEY
from accessatlas.operators.topk import at_least_kth_largest, top_k_per_group

# ---------------------------------------------------------------------------
# Parameter helpers
# ---------------------------------------------------------------------------


def day_param(days: DataFrame, day: str | None) -> DataFrame:
    """One-row frame holding the chosen day (default: the greatest)."""
    if day is not None:
        return days.sparkSession.createDataFrame([(day,)], "snapshot_date string")
    return days.agg(F.max("snapshot_date").alias("snapshot_date"))


def with_name(df: DataFrame, dim_principal: DataFrame, col: str = "principal_id") -> DataFrame:
    names = dim_principal.select(F.col("principal_id").alias(col), F.col("display_name").alias("_dn"))
    return (df.join(names, [col], "left")
            .withColumn("display_name", F.coalesce("_dn", F.lit(UNKNOWN_PRINCIPAL))).drop("_dn"))


# ---------------------------------------------------------------------------
# Concentration
# ---------------------------------------------------------------------------


def top_principals(paths: DataFrame, dim_principal: DataFrame, k: int = 5) -> DataFrame:
    """Per day, principals with the most paths; ties at the k-th place kept."""
    counts = paths.groupBy("snapshot_date", "principal_id").agg(F.count(F.lit(1)).alias("paths"))
    top = at_least_kth_largest(counts, ["snapshot_date"], "paths", k)
    return with_name(top, dim_principal).select("snapshot_date", "principal_id", "display_name", "paths", "rank")


def item_blast_radius(summary: DataFrame, dim_principal: DataFrame, dim_item: DataFrame,
                      k: int = 20) -> DataFrame:
    """Items reachable by the most principals per day, with writers and guests."""
    guests = dim_principal.select("principal_id", F.col("is_guest").alias("_guest"))
    per_item = (summary.join(guests, ["principal_id"], "left")
                .groupBy("snapshot_date", "item_id")
                .agg(F.count(F.lit(1)).alias("principals"),
                     F.count_if(F.col("max_permission_level") >= 3).alias("writers"),
                     F.count_if(F.coalesce("_guest", F.lit(False))).alias("guests")))
    top = at_least_kth_largest(per_item, ["snapshot_date"], "principals", k)
    items = dim_item.select("item_id", "item_name", "item_type", "workspace_name")
    return (top.join(items, ["item_id"], "left")
            .select("snapshot_date", "item_id", "item_name", "item_type", "workspace_name",
                    "principals", "writers", "guests"))


def paths_by_grant_source(paths: DataFrame) -> DataFrame:
    return (paths.groupBy("snapshot_date", "grant_source", "is_via_group")
            .agg(F.count(F.lit(1)).alias("paths"),
                 F.countDistinct("principal_id").cast("bigint").alias("principals"),
                 F.countDistinct("item_id").cast("bigint").alias("items"),
                 F.max("permission_level").cast("int").alias("max_level")))


def capacity_rollup(paths: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Paths and principals per workspace, capacity subtotal and day total."""
    caps = workspaces.select("snapshot_date", "workspace_id", "capacity_id")
    rows = paths.select("snapshot_date", "workspace_id", "principal_id").join(
        caps, ["snapshot_date", "workspace_id"], "left")
    rolled = (rows.rollup("snapshot_date", "capacity_id", "workspace_id")
              .agg(F.count(F.lit(1)).alias("paths"),
                   F.countDistinct("principal_id").cast("bigint").alias("principals"),
                   F.grouping("snapshot_date").alias("_gd"),
                   F.grouping("capacity_id").alias("_gc"),
                   F.grouping("workspace_id").alias("_gw")))
    return (rolled.where(F.col("_gd") == 0)
            .select("snapshot_date", (F.col("_gc") + F.col("_gw")).cast("int").alias("level"),
                    "capacity_id", "workspace_id", "paths", "principals"))


def approx_reach_per_workspace(paths: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct principals per workspace (HyperLogLog++, ~1% error).

    A sketch takes kilobytes however few principals it has seen. Paths are first
    counted per principal and brought together by workspace, so that there is one
    sketch per workspace and not one per workspace and task, which would be shuffled.
    """
    place = ["snapshot_date", "workspace_id"]
    return (paths.groupBy(*place, "principal_id").agg(F.count(F.lit(1)).alias("_n")).repartition(*place)
            .groupBy(*place)
            .agg(F.approx_count_distinct("principal_id", rsd).cast("double").alias("approx_principals"),
                 F.sum("_n").alias("approx_paths")))


def approx_path_quantiles(paths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90, p99 of paths per principal; exact max and count."""
    per = paths.groupBy("snapshot_date", "principal_id").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    agg = per.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("principals"), q.alias("_q"),
                                           F.max("c").alias("max_paths"))
    return agg.select("snapshot_date", "principals", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"),
                      F.col("max_paths").cast("bigint").alias("max_paths"))


# ---------------------------------------------------------------------------
# 360 views and comparisons
# ---------------------------------------------------------------------------


def choose(rows: DataFrame, day: DataFrame, key: str, given: str | None) -> DataFrame:
    """One-row frame (snapshot_date, key): the given key on the chosen day, or
    the key with the most rows that day (smallest id on ties)."""
    if given is not None:
        return day.withColumn(key, F.lit(given.lower()))
    counts = (rows.join(F.broadcast(day), ["snapshot_date"])
              .groupBy("snapshot_date", key).agg(F.count(F.lit(1)).alias("_n")))
    best = counts.agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(key).alias("k"),
                                     F.col("snapshot_date").alias("d"))).alias("_b"))
    return best.select(F.col("_b.d").alias("snapshot_date"), F.col("_b.k").alias(key))


def principal_360(paths: DataFrame, flagged: DataFrame, dim_item: DataFrame, dim_workspace: DataFrame,
                  principal: str | None = None, day: str | None = None) -> DataFrame:
    """Everything one identity reaches on one day, path by path.

    ``flagged`` are the flagged paths keeping workspace_id and granted_via_name.
    """
    chosen = F.broadcast(choose(paths, day_param(paths, day), "principal_id", principal))
    rows = flagged.drop("item_type").join(chosen, ["snapshot_date", "principal_id"])
    items = dim_item.select("item_id", "item_name", "item_type")
    ws = dim_workspace.select("workspace_id", F.col("workspace_name").alias("_ws"))
    return (rows.join(items, ["item_id"], "left").join(ws, ["workspace_id"], "left")
            .select("item_id", "item_name", "item_type",
                    F.coalesce("_ws", F.lit(UNKNOWN_WORKSPACE)).alias("workspace_name"),
                    "permission_level", level_name(F.col("permission_level")).alias("permission_name"),
                    "grant_source", "granted_via_id", "granted_via_name", "is_via_group",
                    "data_plane_restricted", "risk_flags"))


def item_360(summary: DataFrame, flags: DataFrame, dim_principal: DataFrame, paths: DataFrame,
             item: str | None = None, day: str | None = None) -> DataFrame:
    """Everyone who reaches one item on one day, at what level and how."""
    chosen = F.broadcast(choose(summary, day_param(paths, day), "item_id", item))
    rows = summary.join(chosen, ["snapshot_date", "item_id"])
    risk = (flags.join(chosen, ["snapshot_date", "item_id"])
            .groupBy("principal_id").agg(F.max("is_risk").alias("has_risk")))
    attrs = dim_principal.select("principal_id", F.col("display_name").alias("_dn"), "principal_type",
                                 F.col("is_guest").alias("_g"), "is_orphaned")
    return (rows.join(attrs, ["principal_id"], "left").join(risk, ["principal_id"], "left")
            .select("principal_id", F.coalesce("_dn", F.lit(UNKNOWN_PRINCIPAL)).alias("display_name"),
                    "principal_type", F.coalesce("_g", F.lit(False)).alias("is_guest"), "is_orphaned",
                    "max_permission_level", "max_permission_name", "path_count", "is_direct",
                    F.coalesce("has_risk", F.lit(False)).alias("has_risk")))


def compare_principals(summary: DataFrame, dim_item: DataFrame, paths: DataFrame,
                       principal_a: str | None = None, principal_b: str | None = None,
                       day: str | None = None) -> DataFrame:
    """Item-level permissions of two identities side by side on one day."""
    d = day_param(paths, day)
    given = [(p.lower(), pos) for pos, p in ((1, principal_a), (2, principal_b)) if p is not None]
    pair = summary.sparkSession.createDataFrame(given, "principal_id string, _pos int")
    if len(given) < 2:
        # The identities that reach the most items take the places left open.
        left_open = F.array(*[F.lit(pos) for pos in (1, 2) if pos not in [g[1] for g in given]])
        counts = (summary.join(F.broadcast(d), ["snapshot_date"])
                  .where(~F.col("principal_id").isin([g[0] for g in given]))
                  .groupBy("principal_id").agg(F.count(F.lit(1)).alias("_n")))
        top = counts.orderBy(F.col("_n").desc(), "principal_id").limit(2 - len(given))
        rank = F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col("principal_id")))
        pair = pair.union(top.select("principal_id", F.element_at(left_open, rank)))
    rows = (summary.join(F.broadcast(d), ["snapshot_date"]).join(F.broadcast(pair), ["principal_id"])
            .select("item_id", "_pos", "max_permission_level", "max_permission_name"))
    a = rows.where(F.col("_pos") == 1).select("item_id", F.col("max_permission_level").alias("level_a"),
                                                F.col("max_permission_name").alias("name_a"))
    b = rows.where(F.col("_pos") == 2).select("item_id", F.col("max_permission_level").alias("level_b"),
                                                F.col("max_permission_name").alias("name_b"))
    both = a.join(b, ["item_id"], "full_outer")
    side = (F.when(F.col("level_a").isNotNull() & F.col("level_b").isNotNull(), F.lit("both"))
            .when(F.col("level_a").isNotNull(), F.lit("only_a")).otherwise(F.lit("only_b")))
    return (both.join(dim_item.select("item_id", "item_name"), ["item_id"], "left")
            .select("item_id", "item_name", "level_a", "level_b", "name_a", "name_b", side.alias("side")))


def compare_dates(summary: DataFrame, paths: DataFrame, principal: str | None = None,
                  day_1: str | None = None, day_2: str | None = None) -> DataFrame:
    """One identity's access on two days side by side. A missing second day is
    the last one, a missing first day the one before the second."""
    p = choose(paths, day_param(paths, None), "principal_id", principal).select("principal_id")
    spark = summary.sparkSession
    known = summary.select("snapshot_date").distinct()
    if day_2 is None:
        later = known if day_1 is None else known.where(F.col("snapshot_date") > day_1)
        day_2 = later.agg(F.max("snapshot_date")).first()[0]
    if day_1 is None:
        day_1 = known.where(F.col("snapshot_date") < F.lit(day_2)).agg(F.max("snapshot_date")).first()[0]
    days = spark.createDataFrame([(day_1, 1), (day_2, 2)], "snapshot_date string, _pos int")
    rows = (summary.join(F.broadcast(p), ["principal_id"]).join(F.broadcast(days), ["snapshot_date"])
            .select("item_id", "_pos", "max_permission_level"))
    one = rows.where(F.col("_pos") == 1).select("item_id", F.col("max_permission_level").alias("_l1"))
    two = rows.where(F.col("_pos") == 2).select("item_id", F.col("max_permission_level").alias("_l2"))
    both = one.join(two, ["item_id"], "full_outer")
    change = (F.when(F.col("_l1").isNull(), F.lit("Granted")).when(F.col("_l2").isNull(), F.lit("Revoked"))
              .when(F.col("_l2") > F.col("_l1"), F.lit("Elevated"))
              .when(F.col("_l2") < F.col("_l1"), F.lit("Reduced")).otherwise(F.lit("Unchanged")))
    return both.select("item_id", F.coalesce("_l1", F.lit(0)).cast("int").alias("level_1"),
                       F.coalesce("_l2", F.lit(0)).cast("int").alias("level_2"), change.alias("change"))


# ---------------------------------------------------------------------------
# Graph, filters, collapsed rows
# ---------------------------------------------------------------------------


def access_graph_links(paths: DataFrame) -> DataFrame:
    """Weighted links principal -> group/role -> workspace -> item per day."""
    via_kind = F.when(F.col("grant_source") == ONELAKE_ROLE, F.lit("role")).otherwise(F.lit("group"))

    def link(src, src_kind, dst, dst_kind):
        return F.struct(src.alias("source_id"), src_kind.alias("source_kind"),
                        dst.alias("target_id"), dst_kind.alias("target_kind"))

    principal, ws, item = F.col("principal_id"), F.col("workspace_id"), F.col("item_id")
    via = F.col("granted_via_id")
    links = F.when(F.col("is_via_group"), F.array(
        link(principal, F.lit("principal"), via, via_kind),
        link(via, via_kind, ws, F.lit("workspace")),
        link(ws, F.lit("workspace"), item, F.lit("item")))).otherwise(F.array(
            link(principal, F.lit("principal"), ws, F.lit("workspace")),
            link(ws, F.lit("workspace"), item, F.lit("item"))))
    return (paths.select("snapshot_date", F.explode(links).alias("l"))
            .groupBy("snapshot_date", "l.source_id", "l.source_kind", "l.target_id", "l.target_kind")
            .agg(F.count(F.lit(1)).alias("weight")))


# Filter names accepted by ``filter_access_paths``.
PANE_FILTERS = ("principal_id", "principal_type", "principal_name", "item_id", "item_type", "item_name",
                "workspace_id", "capacity_id", "permission_name", "grant_source", "risk_flag",
                "is_via_group", "restricted")


def filter_access_paths(flagged: DataFrame, dim_principal: DataFrame, dim_item: DataFrame,
                        dim_workspace: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """Path keys that satisfy every given pane filter (absent filters hold).

    ``flagged`` are the flagged paths keeping workspace_id. A dimension is
    joined only when a filter on it is given, so an unfiltered call is a
    plain projection and unmatched paths survive unfiltered dimensions.
    """
    filters = dict(filters or {})
    unknown = set(filters) - set(PANE_FILTERS)
    if unknown:
        raise ValueError(f"unknown filters: {sorted(unknown)}")
    rows = flagged
    conds: list[Column] = []
    if any(k in filters for k in ("principal_type", "principal_name")):
        rows = rows.join(dim_principal.select("principal_id", F.col("principal_type").alias("_ptype"),
                                              F.col("display_name").alias("_pname")), ["principal_id"])
    if "item_name" in filters or "item_type" in filters:
        rows = rows.join(dim_item.select("item_id", F.col("item_name").alias("_iname"),
                                         F.col("item_type").alias("_itype")), ["item_id"])
    if "capacity_id" in filters:
        rows = rows.join(dim_workspace.select("workspace_id", F.col("capacity_id").alias("_cap")), ["workspace_id"])
    for key, value in filters.items():
        if key == "principal_id":
            conds.append(F.col("principal_id") == str(value).lower())
        elif key == "principal_type":
            conds.append(F.col("_ptype") == value)
        elif key == "principal_name":
            conds.append(F.lower("_pname").contains(str(value).lower()))
        elif key == "item_id":
            conds.append(F.col("item_id") == str(value).lower())
        elif key == "item_type":
            conds.append(F.col("_itype") == value)
        elif key == "item_name":
            conds.append(F.lower("_iname").contains(str(value).lower()))
        elif key == "workspace_id":
            conds.append(F.col("workspace_id") == str(value).lower())
        elif key == "capacity_id":
            conds.append(F.col("_cap") == str(value).lower())
        elif key == "permission_name":
            conds.append(level_name(F.col("permission_level")) == value)
        elif key == "grant_source":
            conds.append(F.col("grant_source") == value)
        elif key == "risk_flag":
            conds.append(F.lower("risk_flags").contains(str(value).lower()))
        elif key == "is_via_group":
            conds.append(F.col("is_via_group") == bool(value))
        elif key == "restricted":
            restricted = (F.col("data_plane_restricted") | (F.col("rls_rule_count") > 0)
                          | (F.col("cls_rule_count") > 0))
            conds.append(restricted == bool(value))
    for cond in conds:
        rows = rows.where(cond)
    return rows.select(*PATH_KEY)


def collapse_access_rows(flagged: DataFrame) -> DataFrame:
    """One display row per principal, item and day; routes conserved.

    Each flagged path brings its own texts, so texts and flags need no join. The
    lists collected per pair are bounded by the routes of one pair.
    """
    tuples = F.transform("route_texts", lambda text: F.struct("permission_level", "granted_via_name", text.alias("text")))
    agg = flagged.groupBy(*PAIR_KEY).agg(
        F.array_sort(F.collect_set(F.col("permission_level"))).alias("_levels"),
        F.sum(F.size("route_texts")).alias("routes"),
        F.size(F.array_distinct(F.flatten(F.collect_list(tuples)))).cast("bigint").alias("route_tuples"),
        F.array_sort(F.collect_set("granted_via_name")).alias("_groups"),
        F.collect_set("risk_flags").alias("_flags"),
        F.max("data_plane_restricted").alias("restricted"))
    names = F.array_distinct(F.transform(F.reverse("_levels"), lambda lv: level_name(lv)))
    present = F.flatten(F.transform("_flags", lambda s: F.split(s, ";")))
    present = F.transform(present, lambda x: F.trim(x))
    ordered = F.filter(F.array(*[F.lit(n) for n in RISK_FLAGS]), lambda n: F.array_contains(present, n))
    extra = F.array_sort(F.array_distinct(F.filter(present, lambda x: (x != "") & ~F.array_contains(
        F.array(*[F.lit(n) for n in RISK_FLAGS]), x))))
    return agg.select(*PAIR_KEY, F.array_join(names, ";").alias("permissions"), "routes", "route_tuples",
                      F.array_join("_groups", ";").alias("groups"),
                      F.array_join(F.concat(ordered, extra), ";").alias("flags"), "restricted")


# ---------------------------------------------------------------------------
# Groups, admins, orphans, data-access security, peers
# ---------------------------------------------------------------------------


def group_roster(closure: DataFrame, groups: DataFrame, dim_principal: DataFrame, group_members: DataFrame,
                 group: str | None = None, day: str | None = None) -> DataFrame:
    """Who is in one group on one day, nested members included."""
    chosen = F.broadcast(choose(closure, day_param(group_members, day), "group_id", group))
    rows = closure.join(chosen, ["snapshot_date", "group_id"])
    broad = (groups.join(chosen, ["snapshot_date", "group_id"])
             .groupBy("snapshot_date").agg(F.max("is_broad").alias("is_broad")))
    named = with_name(rows.select("snapshot_date", F.col("member_id").alias("principal_id"), "depth",
                                  "member_type"), dim_principal)
    return (named.join(F.broadcast(broad), ["snapshot_date"], "left")
            .select("principal_id", "depth", "member_type", "display_name",
                    F.coalesce("is_broad", F.lit(False)).alias("is_broad")))


def workspace_admins_expanded(workspace_roles: DataFrame, bridge: DataFrame, groups: DataFrame) -> DataFrame:
    admins = workspace_roles.where(F.col("workspace_role") == "Admin")
    is_group = F.coalesce(F.col("principal_type") == "Group", F.lit(False))
    direct = admins.where(~is_group).select("snapshot_date", "workspace_id", "principal_id",
                                            F.lit(1).alias("_src"))
    via = (admins.where(is_group).select("snapshot_date", "workspace_id", F.col("principal_id").alias("group_id"))
           .join(bridge.select("snapshot_date", "group_id", "principal_id"), ["snapshot_date", "group_id"])
           .select("snapshot_date", "workspace_id", "principal_id", F.lit(2).alias("_src")))
    broad = (admins.join(groups.where(F.col("is_broad")).select("snapshot_date", F.col("group_id").alias("principal_id")),
                         ["snapshot_date", "principal_id"])
             .groupBy("snapshot_date", "workspace_id").agg(F.count(F.lit(1)).alias("broad_admin_groups")))
    counts = (direct.unionByName(via).groupBy("snapshot_date", "workspace_id")
              .agg(F.countDistinct(F.when(F.col("_src") == 1, F.col("principal_id"))).cast("bigint").alias("direct_admins"),
                   F.countDistinct(F.when(F.col("_src") == 2, F.col("principal_id"))).cast("bigint").alias("group_admins"),
                   F.countDistinct("principal_id").cast("bigint").alias("total_admins")))
    having = admins.select("snapshot_date", "workspace_id").distinct()
    out = having.join(counts, ["snapshot_date", "workspace_id"], "left").join(broad, ["snapshot_date", "workspace_id"], "left")
    return out.select("snapshot_date", "workspace_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("direct_admins", "group_admins", "total_admins", "broad_admin_groups")])


def orphaned_access(flags: DataFrame, dim_principal: DataFrame, principals_by_day: DataFrame,
                    directory_objects: DataFrame) -> DataFrame:
    """Deleted or disabled principals that still reach items, per day."""
    orphan = flags.where(F.lower("risk_flags").contains("orphanedprincipal"))
    per = (orphan.groupBy("snapshot_date", "principal_id")
           .agg(F.countDistinct("item_id").cast("bigint").alias("items"), F.count(F.lit(1)).alias("paths"),
                F.max("permission_level").cast("int").alias("max_level")))
    seen = directory_objects.select(F.lower("id").alias("principal_id"),
                                    F.col("snapshot_date").alias("_seen")).distinct()
    last = (per.select("snapshot_date", "principal_id").join(seen, ["principal_id"])
            .where(F.col("_seen") <= F.col("snapshot_date"))
            .groupBy("snapshot_date", "principal_id").agg(F.max("_seen").alias("last_in_directory")))
    day_attrs = principals_by_day.select("snapshot_date", "principal_id", "is_resolved", "account_enabled")
    names = dim_principal.select("principal_id", "display_name")
    return (per.join(names, ["principal_id"], "left").join(day_attrs, ["snapshot_date", "principal_id"], "left")
            .join(last, ["snapshot_date", "principal_id"], "left")
            .select("snapshot_date", "principal_id", "display_name", "is_resolved", "account_enabled",
                    "items", "paths", "max_level", "last_in_directory"))


def onelake_security_pane(coverage: DataFrame, latest_landings: DataFrame, roles: DataFrame, rules: DataFrame,
                          constraints: DataFrame, members: DataFrame) -> DataFrame:
    names = (latest_landings.groupBy("snapshot_date", F.lower("itemId").alias("item_id"))
             .agg(F.min("itemName").alias("item_name")))
    key = ["snapshot_date", "item_id"]
    r = roles.groupBy(*key).agg(F.count(F.lit(1)).alias("roles"),
                                F.count_if(~F.col("is_default")).alias("custom_roles"))
    u = rules.groupBy(*key).agg(F.count(F.lit(1)).alias("rules"))
    c = constraints.groupBy(*key).agg(F.count_if(F.col("constraint_type") == "Column").alias("column_constraints"),
                                      F.count_if(F.col("constraint_type") == "Row").alias("row_constraints"))
    m = members.groupBy(*key).agg(F.count(F.lit(1)).alias("members"),
                                  F.countDistinct(F.when(F.col("principal_id") != "", F.col("principal_id")))
                                  .alias("principals"))
    out = coverage.join(names, key, "left")
    for frame in (r, u, c, m):
        out = out.join(frame, key, "left")
    counts = ["roles", "custom_roles", "rules", "column_constraints", "row_constraints", "members", "principals"]
    return out.select("snapshot_date", "item_id", "workspace_id", "item_name", "item_type", "coverage_status",
                      "access_denied", *[F.coalesce(c_, F.lit(0)).cast("bigint").alias(c_) for c_ in counts])


def peer_access_outliers(summary: DataFrame, principals_by_day: DataFrame, rare_share: float = 0.1) -> DataFrame:
    """Principals whose items few department peers reach, as review candidates.

    For each department and day, an item's peer share is the fraction of the
    department's principals (with any access) that reach it. A principal's
    outlier score is the fraction of its items whose peer share is below
    ``rare_share``. All steps are grouped aggregates and equi-joins on (day, department, item);
    no pairs of principals are formed.
    """
    dept = (principals_by_day.where(F.length("department") > 0)
            .select("snapshot_date", "principal_id", "department"))
    reach = summary.select("snapshot_date", "principal_id", "item_id").join(dept, ["snapshot_date", "principal_id"])
    sizes = (reach.groupBy("snapshot_date", "department").agg(F.countDistinct("principal_id").alias("peer_count")))
    share = (reach.groupBy("snapshot_date", "department", "item_id").agg(F.count(F.lit(1)).alias("_reach"))
             .join(sizes, ["snapshot_date", "department"])
             .select("snapshot_date", "department", "item_id", "peer_count",
                     (F.col("_reach") / F.col("peer_count")).alias("_share")))
    scored = (reach.join(share, ["snapshot_date", "department", "item_id"])
              .groupBy("snapshot_date", "principal_id", "department")
              .agg(F.count(F.lit(1)).alias("items"),
                   F.count_if(F.col("_share") < rare_share).alias("rare_items"),
                   F.first("peer_count").alias("peer_count")))
    return (scored.where(F.col("rare_items") > 0)
            .select("snapshot_date", "principal_id", "department", "peer_count", "items", "rare_items",
                    (F.col("rare_items") / F.col("items")).alias("outlier_score")))

