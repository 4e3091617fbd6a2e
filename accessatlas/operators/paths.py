"""Effective-access resolution: every route from a principal to an item.

Six route families share one shape:

    A  workspace role holder          x every item of the workspace
    B  members of a role-holding group x every item of the workspace
    C  direct item grant holder        x that item
    D  members of a grant-holding group x that item
    E  data-access role member         x the role's item (level 1)
    F  members of a role-member group  x the role's item

Routes are made distinct where they are few, per workspace (A, B) or per item
(C to F), and spread over the items of their workspace last. As an item lies in
one workspace a day, the spread rows are distinct too and are never shuffled.
What is known of single pairs of principal and item (item grants, security
rules) is joined to the routes of the workspace, and the spreading leaves those
pairs out. Broad groups are absent from the membership bridge, which bounds the
fan-out of a single grant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessatlas.functions.scales import (
    DIRECT_ITEM_GRANT,
    ONELAKE_ROLE,
    RISK_FLAGS,
    WORKSPACE_ROLE,
    level_name,
)
from accessatlas.operators.gold import UNKNOWN_PRINCIPAL, UNKNOWN_WORKSPACE

PATH_KEY = ["snapshot_date", "principal_id", "item_id", "grant_source", "granted_via_id",
            "is_via_group", "permission_level"]
PAIR_KEY = ["snapshot_date", "principal_id", "item_id"]


def _q(col: Column) -> Column:
    """A name in single quotes (NULL stays NULL)."""
    return F.concat(F.lit("'"), col, F.lit("'"))


def item_scope(items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Items of the day with their workspace's name that day, '(unknown)' when the
    workspace is not listed."""
    names = workspaces.select("snapshot_date", "workspace_id", F.col("workspace_name").alias("_wn"),
                              F.lit(True).alias("_listed"))
    return (items.select("snapshot_date", "item_id", "workspace_id", "item_type", "item_name")
            .join(names, ["snapshot_date", "workspace_id"], "left")
            .select("snapshot_date", "item_id", "workspace_id", "item_type", "item_name",
                    F.when(F.col("_listed"), F.col("_wn")).otherwise(F.lit(UNKNOWN_WORKSPACE)).alias("ws_name")))


def principal_labels(resolved: DataFrame, workspace_roles: DataFrame, item_permissions: DataFrame) -> DataFrame:
    """Display name and UPN per principal and day as the principal dimension
    gives them: the directory's value, else the smallest value a grant row
    carries; a missing name reads '(unknown principal)'.

    Every grant holder and role member is referenced by the grant or role it
    holds, so each has a principal row that day; this frame needs only the
    directory and the grant rows, not the full principal dimension.
    """
    hints = (workspace_roles.select("snapshot_date", "principal_id", "principal_name", "principal_upn")
             .unionByName(item_permissions.select("snapshot_date", "principal_id", "principal_name",
                                                  "principal_upn"))
             .where(F.col("principal_id").isNotNull())
             .groupBy("snapshot_date", "principal_id")
             .agg(F.min("principal_name").alias("_hint"), F.min("principal_upn").alias("_hint_upn")))
    directory = resolved.select("snapshot_date", "principal_id", F.col("display_name").alias("_dir"),
                                F.col("upn").alias("_dir_upn"))
    return (hints.join(directory, ["snapshot_date", "principal_id"], "full_outer")
            .select("snapshot_date", "principal_id",
                    F.coalesce("_dir", "_hint", F.lit(UNKNOWN_PRINCIPAL)).alias("display_name"),
                    F.coalesce("_dir_upn", "_hint_upn").alias("upn")))


def _has_principal() -> Column:
    return F.col("principal_id").isNotNull() & (F.col("principal_id") != "")


def _steps(group: Column, right: Column) -> Column:
    """What the texts of one route differ in: groups it leads through, and roles or rights held."""
    return F.collect_set(F.struct(group.alias("group"), right.alias("right"))).alias("steps")


def _through_groups(holders: DataFrame, bridge: DataFrame, names: DataFrame) -> DataFrame:
    """Members of holder groups in place of the holder, with the group's id and name."""
    named = holders.withColumnRenamed("principal_id", "_group").join(
        names.select("snapshot_date", F.col("principal_id").alias("_group"), F.col("display_name").alias("_group_name")),
        ["snapshot_date", "_group"], "left")
    members = bridge.select("snapshot_date", F.col("group_id").alias("_group"), "principal_id")
    return named.join(members, ["snapshot_date", "_group"]).where(_has_principal())


def _held(holders: DataFrame, scope: str, source: str, bridge: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct routes of grants on ``scope``: of their holders, and of the members of holder groups."""
    def routes(rows: DataFrame, via: Column, via_name: Column, through_group: bool, steps: Column) -> DataFrame:
        return rows.select("snapshot_date", scope, "principal_id", F.lit(source).alias("grant_source"),
                           via.cast("string").alias("granted_via_id"), via_name.cast("string").alias("granted_via_name"),
                           F.lit(through_group).alias("is_via_group"), "permission_level", steps.alias("steps"))

    # A member has one route through each group, so these stay distinct when groups are expanded.
    holders = (holders.where(_has_principal())
               .groupBy("snapshot_date", scope, "principal_id", F.col("permission_level").cast("int").alias("permission_level"))
               .agg(_steps(F.lit(None).cast("string"), F.col("right"))))
    group = F.col("_group_name")
    return routes(holders, F.lit(None), F.lit(None), False, F.col("steps")).unionByName(
        routes(_through_groups(holders, bridge, names), F.col("_group"), group, True,
               F.transform("steps", lambda s: F.struct(group.alias("group"), s["right"].alias("right")))))


def workspace_routes(workspace_roles: DataFrame, bridge: DataFrame, names: DataFrame) -> DataFrame:
    """Families A and B, one row per distinct route into a workspace.

    ``names`` gives each group's display name per day (``principal_labels``).
    """
    return _held(workspace_roles.withColumn("right", F.col("workspace_role")), "workspace_id", WORKSPACE_ROLE, bridge, names)


def item_routes(item_permissions: DataFrame, onelake_roles: DataFrame, onelake_members: DataFrame,
                bridge: DataFrame, names: DataFrame) -> DataFrame:
    """Families C to F, one row per distinct route to a single item."""
    grants = _held(item_permissions.withColumn("right", F.coalesce(F.col("access_right"), F.lit("n/a"))),
                   "item_id", DIRECT_ITEM_GRANT, bridge, names)
    members = (onelake_members.where(_has_principal())
               .select("snapshot_date", "item_id", "role_id", "principal_id").distinct()
               .join(onelake_roles.select("snapshot_date", "item_id", "role_id", "role_name"),
                     ["snapshot_date", "item_id", "role_id"]))
    both = (members.withColumn("_group_name", F.lit(None).cast("string")).withColumn("is_via_group", F.lit(False))
            .unionByName(_through_groups(members, bridge, names).drop("_group").withColumn("is_via_group", F.lit(True))))
    roles = (both.groupBy("snapshot_date", "item_id", "principal_id", F.col("role_id").alias("granted_via_id"), "is_via_group")
             .agg(F.min("role_name").alias("granted_via_name"), _steps(F.col("_group_name"), F.col("role_name")))
             .withColumn("grant_source", F.lit(ONELAKE_ROLE)).withColumn("permission_level", F.lit(1)))
    return grants.unionByName(roles)


def route_text(step: Column) -> Column:
    """The route in words, NULL when a part that it names is NULL."""
    source, right = F.col("grant_source"), step["right"]
    held = (F.when(source == WORKSPACE_ROLE, F.concat(F.lit("Workspace "), _q(F.col("ws_name")), F.lit(" ("), right, F.lit(")")))
            .when(source == ONELAKE_ROLE, F.concat(F.lit("OneLake role "), _q(right)))
            .otherwise(F.concat(F.when(F.col("is_via_group"), F.lit("grant (")).otherwise(F.lit("Direct grant (")),
                                right, F.lit(")"))))
    group = F.when(F.col("is_via_group"), F.concat(F.lit("Group "), _q(F.coalesce(step["group"], F.lit("(group)"))),
                                                   F.lit(" -> "))).otherwise(F.lit(""))
    return F.concat(group, held, F.lit(" -> "), F.col("item_type"), F.lit(" "), _q(F.col("item_name")))


def spread(routes: DataFrame, scope: DataFrame, apart: DataFrame | None = None) -> DataFrame:
    """Routes into workspaces with every item there, but without the pairs of
    principal and item in ``apart`` (snapshot_date, workspace_id, principal_id, item_id).

    A principal's pairs to leave out travel with the routes as one list per
    workspace, so the spread rows need no further join.
    """
    key = ["snapshot_date", "workspace_id"]
    if apart is None:
        return routes.join(scope, key)
    lists = apart.groupBy(*key, "principal_id").agg(F.collect_set("item_id").alias("_apart"))
    return (routes.join(lists, [*key, "principal_id"], "left").join(scope, key)
            .where(~F.coalesce(F.array_contains("_apart", F.col("item_id")), F.lit(False))).drop("_apart"))


def path_rows(by_workspace: DataFrame, by_item: DataFrame, scope: DataFrame) -> DataFrame:
    """One row per distinct path, with its steps and the names its texts show."""
    return spread(by_workspace, scope).unionByName(by_item.join(scope, ["snapshot_date", "item_id"]))


def path_days(by_workspace: DataFrame, by_item: DataFrame, scope: DataFrame) -> DataFrame:
    """Days that have a path: those on which a route leads to a known item or to the
    workspace of one. No route is spread over items for it."""
    found = [routes.select("snapshot_date", place).distinct()
             .join(scope.select("snapshot_date", place), ["snapshot_date", place], "left_semi").select("snapshot_date")
             for routes, place in ((by_workspace, "workspace_id"), (by_item, "item_id"))]
    return found[0].union(found[1]).distinct()


ACCESS_PATH_COLUMNS = ["snapshot_date", "principal_id", "item_id", "workspace_id", "item_type",
                       "grant_source", "granted_via_id", "granted_via_name", "is_via_group",
                       "permission_level"]


def access_paths(paths: DataFrame) -> DataFrame:
    return paths.select(*ACCESS_PATH_COLUMNS)


def access_path_text(paths: DataFrame) -> DataFrame:
    """One row per path and distinct text of it."""
    return paths.select(*PATH_KEY, F.explode(F.array_distinct(F.transform("steps", route_text))).alias("access_path"))


def first_text() -> Column:
    """Of several texts of a path, the first in order."""
    return F.array_min(F.transform("steps", route_text))


def fact_access_summary(by_workspace: DataFrame, by_item: DataFrame, scope: DataFrame) -> DataFrame:
    """Strongest permission per principal, item and day, with one strongest route.

    The route kept is the first at the greatest level, direct before group,
    then by grant source and route id, so reruns pick the same one. Routes are
    summed up per workspace and per item before they are spread over items.
    """
    best = F.min(F.struct((-F.col("permission_level")).alias("neg_level"),
                          F.col("is_via_group").alias("via"),
                          F.col("grant_source").alias("grant_source"),
                          F.col("granted_via_id").isNotNull().alias("via_set"),
                          F.col("granted_via_id").alias("granted_via_id"),
                          F.col("steps").alias("steps")))
    # The level stands apart from the route, which readers of levels alone then never carry.
    whole = (by_workspace.groupBy("snapshot_date", "workspace_id", "principal_id")
             .agg(F.count(F.lit(1)).alias("path_count"), F.max("permission_level").alias("_level"), best.alias("_best")))
    single = (by_item.groupBy(*PAIR_KEY)
              .agg(F.count(F.lit(1)).alias("_n"), F.max("permission_level").alias("_own_level"), best.alias("_own"))
              .join(scope, ["snapshot_date", "item_id"]))
    merged = (single.join(whole, ["snapshot_date", "workspace_id", "principal_id"], "left")
              .withColumn("path_count", F.col("_n") + F.coalesce("path_count", F.lit(0)))
              .withColumn("_level", F.greatest("_own_level", "_level"))
              .withColumn("_best", F.least("_own", "_best")).drop("_n", "_own_level", "_own"))
    rows = merged.unionByName(spread(whole, scope, apart=single))
    level = F.col("_level")
    route = rows.select("*", F.col("_best.via").alias("is_via_group"), "_best.grant_source", "_best.granted_via_id", "_best.steps")
    return route.select(
        *PAIR_KEY, "workspace_id", "item_type",
        level.alias("max_permission_level"),
        level_name(level).alias("max_permission_name"),
        "path_count",
        (~F.col("is_via_group")).alias("is_direct"),
        "grant_source", "granted_via_id",
        first_text().alias("primary_access_path"))


def restricted_items(onelake_roles: DataFrame) -> DataFrame:
    """Items with a custom (non-default) data-access role, per day."""
    return (onelake_roles.where(~F.col("is_default"))
            .select("snapshot_date", "item_id").distinct()
            .withColumn("data_plane_restricted", F.lit(True)))


def risk_flags_column(level: Column, grant_source: Column, is_via_group: Column,
                      principal_type: Column, is_guest: Column, is_orphaned: Column,
                      is_broad: Column, restricted: Column, rls_count: Column) -> Column:
    """';'-joined risk flags in their fixed order; NULL conditions do not hold."""
    conditions = {
        "GuestAccess": is_guest,
        "OrphanedPrincipal": is_orphaned,
        "ServicePrincipalWriteAccess": (principal_type == "ServicePrincipal") & (level >= 3),
        "ItemResharePrivilege": (grant_source == DIRECT_ITEM_GRANT) & (level >= 4),
        "BroadGroupGrant": is_broad,
        "GroupGrantOnSecuredData": is_via_group & restricted,
        "RlsBypassedByWriteAccess": (level >= 3) & (rls_count > 0),
    }
    return F.concat_ws(";", *[F.when(F.coalesce(conditions[name], F.lit(False)), F.lit(name))
                              for name in RISK_FLAGS])


PATH_RISK_COLUMNS = [*PATH_KEY, "data_plane_restricted", "rls_rule_count", "cls_rule_count",
                     "risk_flags", "is_risk"]


def path_risk_flags(by_workspace: DataFrame, by_item: DataFrame, scope: DataFrame, principals_by_day: DataFrame,
                    onelake_roles: DataFrame, rule_counts: DataFrame) -> DataFrame:
    """Every access path with its risk flags, and the restriction and rule counts behind them."""
    attrs = principals_by_day.select("snapshot_date", "principal_id", "principal_type", "is_guest",
                                     "is_orphaned", F.col("is_broad_group").alias("is_broad"))
    counts = rule_counts.select("snapshot_date", "item_id", "principal_id",
                                F.col("rls_rule_count").alias("_rls"),
                                F.col("cls_rule_count").alias("_cls"),
                                "data_security_roles")
    scope = scope.join(restricted_items(onelake_roles), ["snapshot_date", "item_id"], "left")
    by_workspace, by_item = (r.join(attrs, ["snapshot_date", "principal_id"], "left") for r in (by_workspace, by_item))
    ruled = counts.join(scope, ["snapshot_date", "item_id"])
    joined = (spread(by_workspace, scope, apart=ruled)
              .unionByName(ruled.join(by_workspace, ["snapshot_date", "workspace_id", "principal_id"]), allowMissingColumns=True)
              .unionByName(by_item.join(counts, PAIR_KEY, "left").join(scope, ["snapshot_date", "item_id"])))
    restricted = F.coalesce(F.col("data_plane_restricted"), F.lit(False))
    rls = F.coalesce(F.col("_rls"), F.lit(0)).cast("bigint")
    cls = F.coalesce(F.col("_cls"), F.lit(0)).cast("bigint")
    flags = risk_flags_column(F.col("permission_level"), F.col("grant_source"), F.col("is_via_group"),
                              F.col("principal_type"), F.col("is_guest"), F.col("is_orphaned"),
                              F.col("is_broad"), restricted, rls)
    out = joined.select(*PATH_KEY, "workspace_id", "item_type", "granted_via_name", first_text().alias("access_path"),
                        F.array_distinct(F.transform("steps", route_text)).alias("route_texts"), restricted.alias("data_plane_restricted"),
                        rls.alias("rls_rule_count"), cls.alias("cls_rule_count"),
                        flags.alias("risk_flags"), "data_security_roles")
    return out.withColumn("is_risk", F.length("risk_flags") > 0)


FACT_EFFECTIVE_ACCESS_COLUMNS = [
    "snapshot_date", "principal_id", "item_id", "workspace_id", "item_type", "grant_source",
    "granted_via_id", "granted_via_name", "is_via_group", "is_direct", "permission_level",
    "permission_name", "access_path", "data_plane_restricted", "has_rls", "has_cls",
    "rls_rule_count", "cls_rule_count", "data_security_roles", "risk_flags", "is_risk"]


def fact_effective_access(flagged: DataFrame) -> DataFrame:
    """Path-grain fact: one row per access path, with flags and rules.

    Of several route texts of a path, the first in order stands. ``flagged`` is
    the result of ``path_risk_flags``.
    """
    return (flagged
            .select("snapshot_date", "principal_id", "item_id", "workspace_id", "item_type",
                    "grant_source", "granted_via_id", "granted_via_name", "is_via_group",
                    (~F.col("is_via_group")).alias("is_direct"), "permission_level",
                    level_name(F.col("permission_level")).alias("permission_name"),
                    "access_path", "data_plane_restricted",
                    (F.col("rls_rule_count") > 0).alias("has_rls"),
                    (F.col("cls_rule_count") > 0).alias("has_cls"),
                    "rls_rule_count", "cls_rule_count", "data_security_roles", "risk_flags",
                    "is_risk"))
