"""Every query of the library as a function of (spark, data_dir).

``data_dir`` is a folder holding the raw landings as ``<table>.parquet``.
Each function returns a lazy DataFrame over all days found there; the
optional keyword arguments choose days, principals or thresholds. All
functions of one session share the folder's model (``AccessModel.shared``),
so the silver tables and routes are computed once per session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.operators import changes, extraction, health, kpis, measures, panes, reviews, validation
from accessatlas.operators.silver import latest_onelake_security
from accessatlas.plans.model import AccessModel
from accessatlas.plans.star import with_dimensions
from accessatlas.sources.raw import COPY_COLUMNS, latest_landing


def _m(spark: SparkSession, data_dir: str) -> AccessModel:
    return AccessModel.shared(spark, data_dir)


# -- silver -----------------------------------------------------------------

def silver_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed capacity rows per snapshot day."""
    return _m(spark, data_dir).silver_capacities


def silver_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed workspace rows per snapshot day."""
    return _m(spark, data_dir).silver_workspaces


def silver_workspace_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workspace role assignments per day, flattened."""
    return _m(spark, data_dir).silver_workspace_roles


def silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of every collection type found in scan payloads, per day."""
    return _m(spark, data_dir).silver_items


def silver_item_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct item grants per day."""
    return _m(spark, data_dir).silver_item_permissions


def silver_rls_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of semantic-model security roles per day, from both sources."""
    return _m(spark, data_dir).silver_rls_members


def silver_onelake_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_onelake_coverage


def silver_onelake_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_onelake_roles


def silver_onelake_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_onelake_rules


def silver_onelake_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_onelake_constraints


def silver_onelake_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_onelake_members


def silver_model_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_model_rules


def silver_model_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_model_roles


def silver_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_model_coverage


def silver_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_principals


def silver_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_group_members


def silver_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).silver_groups


# -- extraction checks -------------------------------------------------------

def referenced_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).referenced_principals


def unresolved_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).unresolved_principals


def scannable_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.scannable_workspaces(_m(spark, data_dir).silver_workspaces)


def security_scan_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return extraction.security_scan_targets(m.silver_items, m.raw("scanner_payload"))


def missing_security_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    targets = extraction.security_scan_targets(m.silver_items, m.raw("scanner_payload"))
    return extraction.missing_security_scans(targets, m.raw("onelake_security"), m.raw("model_security"))


def classify_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.classify_coverage(_m(spark, data_dir).raw("onelake_security"))


def group_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).group_closure


def group_nesting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).group_nesting_cycles


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: denials, coverage gaps, expanded and broad groups, unresolved ids."""
    m = _m(spark, data_dir)
    c = kpis.count_where
    n = F.count(F.lit(1))
    ws = m.silver_workspaces.groupBy("snapshot_date").agg(n.alias("workspaces"))
    denied = (latest_landing(m.raw("workspace_access"), F.lower("workspaceId"), COPY_COLUMNS["workspace_access"])
              .groupBy("snapshot_date").agg(c(F.col("accessDenied")).alias("workspaces_denied")))
    lake = m.silver_onelake_coverage.groupBy("snapshot_date").agg(
        n.alias("onelake_items"), c(F.col("access_denied")).alias("onelake_denied"),
        c(F.col("coverage_status") == "FeatureDisabled").alias("onelake_feature_disabled"),
        c(F.col("role_count") > 0).alias("onelake_with_roles"))
    models = m.silver_model_coverage.groupBy("snapshot_date").agg(
        n.alias("models"), c(F.col("role_count") > 0).alias("models_with_roles"))
    grp = m.silver_groups.groupBy("snapshot_date").agg(
        n.alias("groups"), c(F.col("error").isNotNull()).alias("groups_failed"),
        c(F.col("is_broad")).alias("broad_groups"))
    mem = m.group_closure.groupBy("snapshot_date").agg(n.alias("memberships"))
    unres = m.unresolved_principals.groupBy("snapshot_date").agg(n.alias("unresolved"))
    days = m.raw("workspace_feed").select("snapshot_date").distinct()
    return extraction.extraction_summary(days, [ws, denied, lake, models, grp, mem, unres])


def decode_model_definition(spark: SparkSession, definitions: DataFrame) -> DataFrame:
    """Role and table counts decoded from base64 model definition parts."""
    return extraction.decode_model_definition(definitions)


# -- gold ---------------------------------------------------------------------

def dim_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dim_capacity


def dim_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dim_workspace


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dim_item


def dim_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dim_principal


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dim_date


def bridge_group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).bridge_group_membership


def fact_workspace_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).fact_workspace_role


def fact_item_permission(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).fact_item_permission


def fact_data_security(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).fact_data_security


def principal_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).principal_rule_counts


def access_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route by which each principal reaches each item per day."""
    return _m(spark, data_dir).access_paths


def access_path_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).access_path_text


def path_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).path_risk_flags


def fact_effective_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).fact_effective_access


def fact_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).fact_access_summary


def fact_access_change(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return changes.fact_access_change(m.fact_access_summary, m.path_days())


def _validation(m: AccessModel) -> DataFrame:
    listed = m.raw("access_entities")
    return validation.fact_validation(m.silver_principals, listed, m.summary_of(validation.listed_people(listed)))


def fact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validation(_m(spark, data_dir))


def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validation_sample(_m(spark, data_dir).silver_principals)


def fact_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.fact_run_health(_m(spark, data_dir).raw("run_log"))


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.incident_report(fact_run_health(spark, data_dir))


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.resume_point(fact_run_health(spark, data_dir))


def role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return changes.role_changes(m.fact_workspace_role, m.raw("workspace_access"))


def new_risk_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return changes.new_risk_exposures(m.path_risk_flags, m.path_days())


# -- KPIs ---------------------------------------------------------------------

def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return kpis.overview_kpis(m.flagged_paths)


def risk_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.risk_flag_counts(_m(spark, data_dir).path_risk_flags)


def restriction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.restriction_kpis(_m(spark, data_dir).path_risk_flags)


def grant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return kpis.grant_kpis(m.path_days(), m.fact_workspace_role, m.fact_item_permission,
                           m.fact_access_summary)


def onelake_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return kpis.onelake_kpis(m.silver_onelake_coverage, m.silver_onelake_roles, m.silver_onelake_members,
                             m.silver_onelake_rules)


def data_security_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.data_security_kpis(_m(spark, data_dir).fact_data_security)


def model_coverage_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return kpis.model_coverage_kpis(m.silver_model_coverage, m.silver_rls_members)


def change_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return kpis.change_kpis(m.dim_date, changes.fact_access_change(m.fact_access_summary, m.path_days()))


def membership_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return kpis.membership_kpis(m.silver_groups, m.bridge_group_membership, m.group_nesting_cycles)


def health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return kpis.health_kpis(health.fact_run_health(m.raw("run_log")), _validation(m))


# -- star and measures ---------------------------------------------------------

def star_facts(m: AccessModel) -> dict[str, DataFrame]:
    """The fact tables of the star, under their model names."""
    return {
        "fact_effective_access": m.fact_effective_access,
        "fact_access_summary": m.fact_access_summary,
        "fact_workspace_role": m.fact_workspace_role,
        "fact_item_permission": m.fact_item_permission,
        "fact_rls_role_member": m.silver_rls_members,
        "fact_onelake_role": m.silver_onelake_roles,
        "fact_onelake_role_member": m.silver_onelake_members,
        "fact_onelake_rule": m.silver_onelake_rules,
        "fact_onelake_coverage": m.silver_onelake_coverage,
        "fact_data_security": m.fact_data_security,
        "fact_data_security_coverage": m.silver_model_coverage,
        "fact_access_change": changes.fact_access_change(m.fact_access_summary, m.path_days()),
        "bridge_group_membership": m.bridge_group_membership,
        "fact_validation": _validation(m),
        "fact_pipeline_run": health.fact_run_health(m.raw("run_log")),
    }


def measures_by_dimension(spark: SparkSession, data_dir: str, table: str = "fact_effective_access",
                          group_by: Sequence[str] = ("snapshot_date", "item_type", "grant_source"),
                          measure_names: Sequence[str] | None = None,
                          filters: Mapping[str, object] | None = None) -> DataFrame:
    """Any measures grouped by any fact or dimension columns.

    Measures may come from several facts; those of a fact without rows in a
    group are null there. Without names, all measures of ``table`` are given.
    ``filters`` maps a column to a value (equality); groups whose measures
    are all blank are dropped. A filter on ``snapshot_date`` leaves the days
    before it to measures over trailing windows.
    """
    m, filters = _m(spark, data_dir), dict(filters or {})
    day, names = filters.pop("snapshot_date", None), measure_names or measures.measures_of(table)
    conds: list[Column] = [F.col(k) == v for k, v in filters.items()]
    facts, results = star_facts(m), []
    for name in dict.fromkeys(measures.MEASURES[n].table for n in names):
        rows = with_dimensions(facts[name], m, [*group_by, *filters])
        own = [n for n in names if measures.MEASURES[n].table == name]
        results.append(measures.evaluate(rows, name, group_by, own, conds, day=day))
    if len(results) == 1:
        return results[0]
    every = results[0]
    for rows in results[1:]:
        every = every.unionByName(rows, allowMissingColumns=True)
    return every.groupBy(*group_by).agg(*[F.max(c).alias(c) for c in map(measures.measure_key, names)])


# -- panes ---------------------------------------------------------------------

def top_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.top_principals(m.access_paths, m.dim_principal)


def item_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.item_blast_radius(m.fact_access_summary, m.dim_principal, m.dim_item)


def paths_by_grant_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return panes.paths_by_grant_source(_m(spark, data_dir).access_paths)


def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.capacity_rollup(m.access_paths, m.silver_workspaces)


def approx_reach_per_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    return panes.approx_reach_per_workspace(_m(spark, data_dir).access_paths)


def approx_path_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return panes.approx_path_quantiles(_m(spark, data_dir).access_paths)


def principal_360(spark: SparkSession, data_dir: str, principal: str | None = None,
                  day: str | None = None) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.principal_360(m.access_paths, m.flagged_paths, m.dim_item, m.dim_workspace, principal, day)


def item_360(spark: SparkSession, data_dir: str, item: str | None = None, day: str | None = None) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.item_360(m.fact_access_summary, m.path_risk_flags, m.dim_principal, m.access_paths, item, day)


def compare_principals(spark: SparkSession, data_dir: str, principal_a: str | None = None,
                       principal_b: str | None = None, day: str | None = None) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.compare_principals(m.fact_access_summary, m.dim_item, m.access_paths, principal_a,
                                    principal_b, day)


def compare_dates(spark: SparkSession, data_dir: str, principal: str | None = None,
                  day_1: str | None = None, day_2: str | None = None) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.compare_dates(m.fact_access_summary, m.access_paths, principal, day_1, day_2)


def access_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return panes.access_graph_links(_m(spark, data_dir).access_paths)


def filter_access_paths(spark: SparkSession, data_dir: str,
                        filters: Mapping[str, object] | None = None) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.filter_access_paths(m.flagged_paths, m.dim_principal, m.dim_item, m.dim_workspace, filters)


def collapse_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panes.collapse_access_rows(_m(spark, data_dir).flagged_paths)


def group_roster(spark: SparkSession, data_dir: str, group: str | None = None,
                 day: str | None = None) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.group_roster(m.group_closure, m.silver_groups, m.dim_principal, m.silver_group_members,
                              group, day)


def workspace_admins_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.workspace_admins_expanded(m.fact_workspace_role, m.bridge_group_membership, m.silver_groups)


def orphaned_access(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.orphaned_access(m.path_risk_flags, m.dim_principal, m.principals_by_day,
                                 m.raw("directory_objects"))


def onelake_security_pane(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.onelake_security_pane(m.silver_onelake_coverage, latest_onelake_security(m.raw("onelake_security")),
                                       m.silver_onelake_roles, m.silver_onelake_rules,
                                       m.silver_onelake_constraints, m.silver_onelake_members)


def peer_access_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return panes.peer_access_outliers(m.fact_access_summary, m.principals_by_day)


# -- reviews -------------------------------------------------------------------

def access_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when and until when each principal reached each item, and at what level."""
    return reviews.access_periods(_m(spark, data_dir).fact_access_summary)


def grant_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access that would vanish, weaken or stay if a group or data-access role lost its grants."""
    return reviews.grant_removal_impact(_m(spark, data_dir).access_paths)


def secured_item_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row and column rules apply to everyone who reaches a secured item."""
    m = _m(spark, data_dir)
    return reviews.secured_item_readers(m.fact_access_summary, m.fact_data_security, m.group_closure)


def access_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workspaces, items and groups whose permissions could not be fully read."""
    m = _m(spark, data_dir)
    return reviews.access_blind_spots(
        m.raw("workspace_access"), extraction.scannable_workspaces(m.silver_workspaces), m.raw("scanner_payload"),
        m.silver_onelake_coverage, m.silver_model_coverage, m.silver_groups)


def access_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each access change happened: the item, a membership, a grant, or a source that could not be read."""
    m = _m(spark, data_dir)
    return reviews.access_change_causes(
        changes.fact_access_change(m.fact_access_summary, m.path_days()), access_blind_spots(spark, data_dir), m.silver_items,
        m.group_closure.withColumnRenamed("member_id", "principal_id"), m.bridge_group_membership, m.fact_access_summary)


def workspace_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths, principals and risky paths from workspace to item type to item."""
    return reviews.workspace_drilldown(_m(spark, data_dir).flagged_paths)


def item_360_risk(spark: SparkSession, data_dir: str, item: str | None = None, day: str | None = None) -> DataFrame:
    """The paths behind each risk flag, of all items and days or of one."""
    m = _m(spark, data_dir)
    return reviews.item_360_risk(m.fact_effective_access, m.dim_principal, item, day)


def validation_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that only the platform's listing or only the computed access contains."""
    m = _m(spark, data_dir)
    listed = m.raw("access_entities")
    return reviews.validation_differences(m.silver_principals, listed, m.summary_of(validation.listed_people(listed)), m.silver_items)


def dormant_access(spark: SparkSession, data_dir: str, day: str | None = None, idle_days: int = 7) -> DataFrame:
    """Access that is granted but not used; the platform's listing stands in for an activity log."""
    m = _m(spark, data_dir)
    return reviews.dormant_access(m.fact_access_summary, m.raw("access_entities"), day, idle_days)
