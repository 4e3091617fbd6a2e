"""Gold dimensions and base facts.

Dimensions are built per day first (the per-day rows feed the path facts of
that day), then collapsed over all days: first and last day seen, attributes
of the latest day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessatlas.functions.scales import access_right_level, workspace_role_level
from accessatlas.sources.raw import keep_first

UNKNOWN_WORKSPACE = "(unknown)"
NO_CAPACITY = "(none)"
UNKNOWN_PRINCIPAL = "(unknown principal)"


def collapse_days(per_day: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: first/last day seen, attributes of the latest day.

    A single aggregate (max of a struct led by the day) replaces a
    row_number window: it combines map-side, so a key present on every day
    costs one record per map task.
    """
    attrs = [c for c in columns if c not in (key, "snapshot_date")]
    latest = F.max(F.struct(F.col("snapshot_date").alias("_day"), *[F.col(c) for c in attrs]))
    out = (per_day.groupBy(key)
           .agg(F.min("snapshot_date").alias("first_seen_date"), latest.alias("_latest")))
    return out.select(key, *[F.col("_latest")[c].alias(c) for c in attrs],
                      "first_seen_date", F.col("_latest._day").alias("last_seen_date"))


DIM_CAPACITY_COLUMNS = ["capacity_id", "capacity_name", "sku", "region", "state"]


def dim_capacity(capacities: DataFrame) -> DataFrame:
    return collapse_days(capacities, "capacity_id", DIM_CAPACITY_COLUMNS)


DIM_WORKSPACE_COLUMNS = ["workspace_id", "workspace_name", "workspace_type", "state", "is_personal",
                         "capacity_id", "capacity_name", "capacity_sku"]


def workspace_day(workspaces: DataFrame, capacities: DataFrame) -> DataFrame:
    """Per-day workspace rows with capacity name and SKU ('(none)' unmatched)."""
    cap = capacities.select("snapshot_date", "capacity_id",
                            F.col("capacity_name").alias("_cap_name"),
                            F.col("sku").alias("_cap_sku"), F.lit(True).alias("_matched"))
    joined = workspaces.join(cap, ["snapshot_date", "capacity_id"], "left")
    return joined.select(
        "snapshot_date", "workspace_id", "workspace_name", "workspace_type", "state", "is_personal",
        "capacity_id",
        F.when(F.col("_matched"), F.col("_cap_name")).otherwise(F.lit(NO_CAPACITY)).alias("capacity_name"),
        F.when(F.col("_matched"), F.col("_cap_sku")).otherwise(F.lit(NO_CAPACITY)).alias("capacity_sku"))


def dim_workspace(workspaces: DataFrame, capacities: DataFrame) -> DataFrame:
    return collapse_days(workspace_day(workspaces, capacities), "workspace_id", DIM_WORKSPACE_COLUMNS)


DIM_ITEM_COLUMNS = ["item_id", "workspace_id", "workspace_name", "item_type", "item_name",
                    "description", "created_by", "created_by_id", "created_date", "modified_date",
                    "endorsement", "sensitivity_label_id", "state", "is_personal_workspace",
                    "onelake_role_count", "has_onelake_security", "rls_rule_count",
                    "cls_rule_count", "has_rls", "has_cls", "has_dynamic_rls"]


def item_day(items: DataFrame, workspaces: DataFrame, onelake_roles: DataFrame,
             model_rules: DataFrame, onelake_constraints: DataFrame) -> DataFrame:
    """Per-day item rows with workspace name and security posture of both planes."""
    ws = workspaces.select("snapshot_date", "workspace_id",
                           F.col("workspace_name").alias("_ws_name"),
                           F.col("is_personal").alias("_ws_personal"), F.lit(True).alias("_ws_found"))
    roles = (onelake_roles.where(~F.col("is_default"))
             .groupBy("snapshot_date", "item_id")
             .agg(F.countDistinct("role_id").cast("int").alias("_roles")))
    model = (model_rules.groupBy("snapshot_date", "item_id")
             .agg(F.count_if(F.col("rule_type") == "RLS").alias("_m_rls"),
                  F.count_if(F.col("rule_type") == "CLS").alias("_m_cls"),
                  F.max(F.when(F.col("rule_type") == "RLS", F.col("is_dynamic"))).alias("_dyn")))
    lake = (onelake_constraints.groupBy("snapshot_date", "item_id")
            .agg(F.count_if(F.col("constraint_type") == "Row").alias("_o_rls"),
                 F.count_if(F.coalesce(F.col("constraint_type") != "Row", F.lit(True))).alias("_o_cls")))
    rls = (F.coalesce("_m_rls", F.lit(0)) + F.coalesce("_o_rls", F.lit(0))).cast("int")
    cls = (F.coalesce("_m_cls", F.lit(0)) + F.coalesce("_o_cls", F.lit(0))).cast("int")
    roles_n = F.coalesce("_roles", F.lit(0)).cast("int")
    joined = (items.join(ws, ["snapshot_date", "workspace_id"], "left")
              .join(roles, ["snapshot_date", "item_id"], "left")
              .join(model, ["snapshot_date", "item_id"], "left")
              .join(lake, ["snapshot_date", "item_id"], "left"))
    return joined.select(
        "snapshot_date", "item_id", "workspace_id",
        F.when(F.col("_ws_found"), F.col("_ws_name")).otherwise(F.lit(UNKNOWN_WORKSPACE)).alias("workspace_name"),
        "item_type", "item_name", "description", "created_by", "created_by_id", "created_date",
        "modified_date", "endorsement", "sensitivity_label_id", "state",
        F.coalesce(F.col("_ws_personal"), F.lit(False)).alias("is_personal_workspace"),
        roles_n.alias("onelake_role_count"),
        (roles_n > 0).alias("has_onelake_security"),
        rls.alias("rls_rule_count"), cls.alias("cls_rule_count"),
        (rls > 0).alias("has_rls"), (cls > 0).alias("has_cls"),
        F.coalesce(F.col("_dyn"), F.lit(False)).alias("has_dynamic_rls"))


def dim_item(item_rows_by_day: DataFrame) -> DataFrame:
    return collapse_days(item_rows_by_day, "item_id", DIM_ITEM_COLUMNS)


DIM_PRINCIPAL_COLUMNS = ["principal_id", "display_name", "upn", "principal_type", "account_enabled",
                         "department", "job_title", "is_guest", "app_id", "is_resolved",
                         "group_member_count", "is_broad_group", "is_orphaned"]


def principal_day(principals: DataFrame, workspace_roles: DataFrame, item_permissions: DataFrame,
                  groups: DataFrame) -> DataFrame:
    """Per-day principal rows: directory first, then names seen on grants."""
    hints = (workspace_roles.select("snapshot_date", "principal_id", "principal_name",
                                    "principal_upn", "principal_type")
             .unionByName(item_permissions.select("snapshot_date", "principal_id", "principal_name",
                                                  "principal_upn", "principal_type"))
             .where(F.col("principal_id").isNotNull())
             .groupBy("snapshot_date", "principal_id")
             .agg(F.min("principal_name").alias("_h_name"), F.min("principal_upn").alias("_h_upn"),
                  F.min("principal_type").alias("_h_type")))
    grp = groups.select("snapshot_date", F.col("group_id").alias("principal_id"),
                        F.col("member_count").alias("_g_count"), F.col("is_broad").alias("_g_broad"))
    joined = (principals.join(hints, ["snapshot_date", "principal_id"], "full_outer")
              .join(grp, ["snapshot_date", "principal_id"], "left"))
    resolved = F.coalesce(F.col("is_resolved"), F.lit(False))
    return joined.select(
        "snapshot_date", "principal_id",
        F.coalesce("display_name", "_h_name", F.lit(UNKNOWN_PRINCIPAL)).alias("display_name"),
        F.coalesce("upn", "_h_upn").alias("upn"),
        F.coalesce("principal_type", "_h_type", F.lit("Unknown")).alias("principal_type"),
        "account_enabled", "department", "job_title",
        F.coalesce(F.col("is_guest"), F.lit(False)).alias("is_guest"),
        "app_id",
        resolved.alias("is_resolved"),
        F.coalesce(F.col("_g_count"), F.lit(0)).cast("int").alias("group_member_count"),
        F.coalesce(F.col("_g_broad"), F.lit(False)).alias("is_broad_group"),
        ((~resolved) | (F.col("account_enabled") == F.lit(False))).alias("is_orphaned"))


def dim_principal(principal_rows_by_day: DataFrame) -> DataFrame:
    return collapse_days(principal_rows_by_day, "principal_id", DIM_PRINCIPAL_COLUMNS)


def dim_date(days: DataFrame) -> DataFrame:
    """Snapshot calendar with the latest day marked.

    ``days`` holds the distinct snapshot dates: one row per calendar day, so
    the unpartitioned window below sees at most a few thousand rows.
    """
    d = days.select("snapshot_date").distinct()
    key = F.to_date("snapshot_date")
    return d.select(
        "snapshot_date", key.alias("date_key"),
        F.year(key).alias("year"), F.month(key).alias("month"), F.dayofmonth(key).alias("day"),
        F.date_format(key, "MMM yyyy").alias("month_name"),
        (F.col("snapshot_date") == F.max("snapshot_date").over(Window.partitionBy())).alias("is_latest"))


# --------------------------------------------------------------------------
# Base facts
# --------------------------------------------------------------------------

def valid_principal(col: str = "principal_id"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def fact_workspace_role(workspace_roles: DataFrame) -> DataFrame:
    """Workspace role grants per day with their level."""
    return (workspace_roles.where(valid_principal())
            .groupBy("snapshot_date", "workspace_id", "principal_id", "workspace_role")
            .agg(F.min("principal_type").alias("principal_type"))
            .select("snapshot_date", "workspace_id", "principal_id", "principal_type",
                    "workspace_role", workspace_role_level(F.col("workspace_role")).alias("permission_level")))


def fact_item_permission(item_permissions: DataFrame) -> DataFrame:
    """Direct item grants per day with the access right on the common scale."""
    return (item_permissions.where(valid_principal())
            .groupBy("snapshot_date", "item_id", "principal_id", "access_right")
            .agg(F.min("workspace_id").alias("workspace_id"), F.min("item_type").alias("item_type"),
                 F.min("principal_type").alias("principal_type"))
            .select("snapshot_date", "item_id", "workspace_id", "item_type", "principal_id",
                    "principal_type", "access_right",
                    access_right_level(F.col("access_right")).alias("permission_level")))


FACT_DATA_SECURITY_COLUMNS = ["snapshot_date", "item_id", "workspace_id", "role_name",
                              "security_type", "rule_type", "plane", "scope_table", "scope_column",
                              "rule_expression", "is_dynamic", "principal_id", "principal_upn",
                              "member_type", "rule_summary", "has_member"]
FACT_DATA_SECURITY_KEY = ["snapshot_date", "item_id", "role_name", "rule_type", "scope_table",
                          "scope_column", "rule_expression", "principal_id"]


def fact_data_security(model_rules: DataFrame, rls_members: DataFrame, onelake_constraints: DataFrame,
                       onelake_roles: DataFrame, onelake_members: DataFrame,
                       principal_upns: DataFrame) -> DataFrame:
    """Every row and column rule of both planes with the people it applies to.

    ``principal_upns`` gives each principal's UPN per day as the principal
    dimension does (snapshot_date, principal_id, upn).
    """
    members = rls_members.select("snapshot_date", "item_id", F.col("rls_role").alias("role_name"),
                                 "principal_id", "principal_upn", "member_type")
    model = (model_rules.join(members, ["snapshot_date", "item_id", "role_name"], "left")
             .select("snapshot_date", "item_id", "workspace_id", "role_name",
                     F.concat(F.lit("Model"), F.col("rule_type")).alias("security_type"),
                     "rule_type", F.lit("SemanticModel").alias("plane"),
                     F.col("table_name").alias("scope_table"),
                     F.col("column_name").alias("scope_column"),
                     "rule_expression", "is_dynamic", "principal_id", "principal_upn", "member_type"))
    role_names = (onelake_roles.groupBy("snapshot_date", "item_id", "role_id")
                  .agg(F.min("role_name").alias("_role_name")))
    lake_members = onelake_members.select("snapshot_date", "item_id", "role_id", "principal_id",
                                          F.col("principal_type").alias("member_type"))
    upns = principal_upns.select("snapshot_date", "principal_id", F.col("upn").alias("principal_upn"))
    is_row = F.col("constraint_type") == "Row"
    lake = (onelake_constraints
            .join(role_names, ["snapshot_date", "item_id", "role_id"], "left")
            .join(lake_members, ["snapshot_date", "item_id", "role_id"], "left")
            .join(upns, ["snapshot_date", "principal_id"], "left")
            .select("snapshot_date", "item_id", "workspace_id",
                    F.coalesce("_role_name", "role_id").alias("role_name"),
                    F.when(is_row, F.lit("OneLakeRowLS")).otherwise(F.lit("OneLakeColumnLS")).alias("security_type"),
                    F.when(is_row, F.lit("RLS")).otherwise(F.lit("CLS")).alias("rule_type"),
                    F.lit("OneLake").alias("plane"),
                    F.col("table_path").alias("scope_table"),
                    F.col("columns").alias("scope_column"),
                    "rule_expression", F.lit(False).alias("is_dynamic"),
                    "principal_id", "principal_upn", "member_type"))
    both = model.unionByName(lake)
    has_table = F.length("scope_table") > 0
    summary = (F.when(F.col("rule_type") == "CLS",
                      F.concat(F.lit("hides "), F.col("scope_column"),
                               F.when(has_table, F.concat(F.lit(" on "), F.col("scope_table")))
                               .otherwise(F.lit(""))))
               .otherwise(F.concat(F.when(has_table, F.concat(F.col("scope_table"), F.lit(": ")))
                                   .otherwise(F.lit("")),
                                   F.coalesce(F.col("rule_expression"), F.lit("(filter)")))))
    rows = both.select(*[c for c in both.columns], summary.alias("rule_summary"),
                       F.col("principal_id").isNotNull().alias("has_member"))
    rest = [c for c in FACT_DATA_SECURITY_COLUMNS if c not in FACT_DATA_SECURITY_KEY]
    return keep_first(rows, FACT_DATA_SECURITY_KEY, [(F.col(c), True) for c in rest],
                      FACT_DATA_SECURITY_COLUMNS).select(*FACT_DATA_SECURITY_COLUMNS)


def principal_rule_counts(data_security: DataFrame) -> DataFrame:
    """Per item and principal: row and column rules and the roles they come from.

    The role list is bounded by the roles defined on one item.
    """
    return (data_security.where(F.col("principal_id").isNotNull())
            .groupBy("snapshot_date", "item_id", "principal_id")
            .agg(F.count_if(F.col("rule_type") == "RLS").alias("rls_rule_count"),
                 F.count_if(F.col("rule_type") == "CLS").alias("cls_rule_count"),
                 F.concat_ws(";", F.array_sort(F.collect_set("role_name"))).alias("data_security_roles")))
