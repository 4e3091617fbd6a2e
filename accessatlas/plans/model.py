"""The access model over one folder of raw landings.

``AccessModel`` wires the operators into one lazy graph of DataFrames: each
property is built once per model and shared by everything downstream, so a
report that needs paths, flags and dimensions gets one plan in which Spark
can reuse exchanges. Nothing is computed until an action runs, except the
group closure, whose rounds are materialized as they are found.
"""

from __future__ import annotations

import os
from functools import cached_property
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.functions.scales import BROAD_GROUP_THRESHOLD
from accessatlas.operators import extraction, gold, groups, paths, silver
from accessatlas.session import apply_runtime_conf
from accessatlas.sources.raw import read_raw
from accessatlas.sources.store import materialize

# Materialized group closures shared by the models of one session, keyed by
# the application, the data folder and the member listing file's identity.
# The closure is the one iterative job of the model; every report built on
# the same landed data reuses its result instead of rerunning the rounds.
_CLOSURES: dict[tuple, DataFrame] = {}

# One shared model per session and data folder (see AccessModel.shared).
_MODELS: dict[tuple, "AccessModel"] = {}


def _data_stamp(spark: SparkSession, data_dir: str, names) -> tuple:
    """The files of the raw tables as Spark lists them now, on any store and
    for tables of many part files; local ones with size and modification time."""
    stamp = []
    for name in names:
        for file in sorted(read_raw(spark, data_dir, name).inputFiles()):
            try:
                info = os.stat(unquote(urlparse(file).path))
                stamp.append((file, info.st_size, info.st_mtime_ns))
            except OSError:
                stamp.append((file,))
    return tuple(stamp)


class AccessModel:
    """Silver, gold and path tables of every day found in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 broad_group_threshold: int = BROAD_GROUP_THRESHOLD,
                 raw: dict[str, DataFrame] | None = None,
                 tables: dict[str, DataFrame] | None = None):
        """``raw`` replaces raw tables (for example one day of the landed
        store); ``tables`` replaces derived tables by property name (for
        example silver tables read back from the snapshot store)."""
        self.spark = spark
        self.data_dir = data_dir
        self.threshold = broad_group_threshold
        self._raw = dict(raw or {})
        self._shared = not raw and not tables
        self._persist = False
        self.__dict__.update(tables or {})
        apply_runtime_conf(spark)

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str) -> "AccessModel":
        """The session's model of ``data_dir``, with its core tables persisted.

        Reports over one folder of landings all start from the same silver
        tables and routes. The shared model persists those (memory,
        spilling to disk) the first time an action computes them, so a
        session serving many reports resolves access once, the way stored
        gold tables serve every report pane. New or changed raw files give a
        new model.
        """
        from accessatlas.sources.raw import RAW_TABLES
        key = (spark.sparkContext.applicationId, data_dir, _data_stamp(spark, data_dir, RAW_TABLES))
        model = _MODELS.get(key)
        if model is None:
            model = cls(spark, data_dir)
            model._persist = True
            _MODELS[key] = model
        return model

    @staticmethod
    def release_shared() -> None:
        """Unpersist and forget every shared model and closure of this process."""
        for model in list(_MODELS.values()):
            model.release()
        _MODELS.clear()
        _CLOSURES.clear()

    def keeping(self) -> "AccessModel":
        """This model, which from now on persists the tables that others are built
        from, so that a job writing many of them resolves access once."""
        self._persist = True
        return self

    def release(self) -> None:
        for value in list(self.__dict__.values()):
            if isinstance(value, DataFrame) and value.is_cached:
                value.unpersist()

    def _keep(self, df: DataFrame) -> DataFrame:
        """Persist a core table of a shared model (lazily, on first action)."""
        return df.persist() if self._persist else df

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.data_dir, name)
        return self._raw[name]

    # -- silver ----------------------------------------------------------
    @cached_property
    def silver_capacities(self) -> DataFrame:
        return silver.silver_capacities(self.raw("capacity_feed"))

    @cached_property
    def silver_workspaces(self) -> DataFrame:
        return self._keep(silver.silver_workspaces(self.raw("workspace_feed")))

    @cached_property
    def silver_workspace_roles(self) -> DataFrame:
        return self._keep(silver.silver_workspace_roles(self.raw("workspace_access")))

    @cached_property
    def scan_elements(self) -> DataFrame:
        """Item elements of the latest scans, parsed once for three tables."""
        return self._keep(silver.scan_item_elements(self.raw("scanner_payload")))

    @cached_property
    def silver_items(self) -> DataFrame:
        return self._keep(silver.silver_items(self.raw("scanner_payload"), self.scan_elements))

    @cached_property
    def silver_item_permissions(self) -> DataFrame:
        return self._keep(silver.silver_item_permissions(self.raw("scanner_payload"), self.scan_elements))

    @cached_property
    def silver_rls_members(self) -> DataFrame:
        return silver.silver_rls_members(self.raw("scanner_payload"), self.raw("model_security"),
                                         self.scan_elements)

    @cached_property
    def silver_onelake_coverage(self) -> DataFrame:
        return silver.silver_onelake_coverage(self.raw("onelake_security"))

    @cached_property
    def silver_onelake_roles(self) -> DataFrame:
        return self._keep(silver.silver_onelake_roles(self.raw("onelake_security")))

    @cached_property
    def silver_onelake_rules(self) -> DataFrame:
        return silver.silver_onelake_rules(self.raw("onelake_security"))

    @cached_property
    def silver_onelake_constraints(self) -> DataFrame:
        return silver.silver_onelake_constraints(self.raw("onelake_security"))

    @cached_property
    def silver_onelake_members(self) -> DataFrame:
        return self._keep(silver.silver_onelake_members(self.raw("onelake_security")))

    @cached_property
    def silver_model_rules(self) -> DataFrame:
        return silver.silver_model_rules(self.raw("model_security"))

    @cached_property
    def silver_model_roles(self) -> DataFrame:
        return silver.silver_model_roles(self.raw("model_security"))

    @cached_property
    def silver_model_coverage(self) -> DataFrame:
        return silver.silver_model_coverage(self.raw("model_security"))

    @cached_property
    def referenced_principals(self) -> DataFrame:
        return self._keep(extraction.referenced_principals(
            self.raw("workspace_access"), self.raw("scanner_payload"), self.raw("onelake_security")))

    @cached_property
    def unresolved_principals(self) -> DataFrame:
        return extraction.unresolved_principals(self.referenced_principals,
                                                self.raw("directory_objects"))

    @cached_property
    def silver_principals(self) -> DataFrame:
        return self._keep(silver.silver_principals(self.raw("directory_objects"), self.referenced_principals))

    @cached_property
    def silver_group_members(self) -> DataFrame:
        return self._keep(silver.silver_group_members(self.raw("member_pages")))

    @cached_property
    def group_closure(self) -> DataFrame:
        key = self._closure_key()
        if key is not None and key in _CLOSURES:
            return _CLOSURES[key]
        closure = materialize(groups.group_closure(self.silver_group_members))
        if key is not None:
            _CLOSURES[key] = closure
        return closure

    def _closure_key(self) -> tuple | None:
        if not self._shared:
            return None
        return (self.spark.sparkContext.applicationId, self.data_dir,
                _data_stamp(self.spark, self.data_dir, ["member_pages"]), self.threshold)

    @cached_property
    def group_nesting_cycles(self) -> DataFrame:
        return groups.group_nesting_cycles(self.silver_group_members, self.group_closure)

    @cached_property
    def silver_groups(self) -> DataFrame:
        return self._keep(groups.silver_groups(self.raw("member_pages"), self.group_closure, self.threshold))

    @cached_property
    def bridge_group_membership(self) -> DataFrame:
        return self._keep(groups.bridge_group_membership(self.group_closure, self.silver_groups,
                                              self.silver_group_members))

    # -- dimensions ------------------------------------------------------
    @cached_property
    def workspaces_by_day(self) -> DataFrame:
        return self._keep(gold.workspace_day(self.silver_workspaces, self.silver_capacities))

    @cached_property
    def items_by_day(self) -> DataFrame:
        return self._keep(gold.item_day(self.silver_items, self.silver_workspaces, self.silver_onelake_roles,
                             self.silver_model_rules, self.silver_onelake_constraints))

    @cached_property
    def principals_by_day(self) -> DataFrame:
        return self._keep(gold.principal_day(self.silver_principals, self.silver_workspace_roles,
                                  self.silver_item_permissions, self.silver_groups))

    @cached_property
    def dim_capacity(self) -> DataFrame:
        return gold.dim_capacity(self.silver_capacities)

    @cached_property
    def dim_workspace(self) -> DataFrame:
        return self._keep(gold.collapse_days(self.workspaces_by_day, "workspace_id", gold.DIM_WORKSPACE_COLUMNS))

    @cached_property
    def dim_item(self) -> DataFrame:
        return self._keep(gold.dim_item(self.items_by_day))

    @cached_property
    def dim_principal(self) -> DataFrame:
        return self._keep(gold.dim_principal(self.principals_by_day))

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.path_days())

    # -- base facts ------------------------------------------------------
    @cached_property
    def fact_workspace_role(self) -> DataFrame:
        return self._keep(gold.fact_workspace_role(self.silver_workspace_roles))

    @cached_property
    def fact_item_permission(self) -> DataFrame:
        return self._keep(gold.fact_item_permission(self.silver_item_permissions))

    @cached_property
    def fact_data_security(self) -> DataFrame:
        return self._keep(gold.fact_data_security(
            self.silver_model_rules, self.silver_rls_members, self.silver_onelake_constraints,
            self.silver_onelake_roles, self.silver_onelake_members, self.principal_labels))

    @cached_property
    def principal_rule_counts(self) -> DataFrame:
        return self._keep(gold.principal_rule_counts(self.fact_data_security))

    # -- paths -----------------------------------------------------------
    @cached_property
    def resolved_principals(self) -> DataFrame:
        return silver.resolved_principals(self.raw("directory_objects"))

    @cached_property
    def principal_labels(self) -> DataFrame:
        return paths.principal_labels(self.resolved_principals, self.silver_workspace_roles,
                                 self.silver_item_permissions)

    @cached_property
    def item_scope(self) -> DataFrame:
        return self._keep(paths.item_scope(self.silver_items, self.silver_workspaces))

    # Routes are kept as they enter a workspace or reach a single item. The paths
    # over all items are many times as many, so they are made anew by each reader.
    @cached_property
    def workspace_routes(self) -> DataFrame:
        return self._keep(paths.workspace_routes(
            self.fact_workspace_role, self.bridge_group_membership, self.principal_labels))

    @cached_property
    def item_routes(self) -> DataFrame:
        return self._keep(paths.item_routes(
            self.fact_item_permission, self.silver_onelake_roles, self.silver_onelake_members,
            self.bridge_group_membership, self.principal_labels))

    @cached_property
    def path_rows(self) -> DataFrame:
        return paths.path_rows(self.workspace_routes, self.item_routes, self.item_scope)

    @cached_property
    def access_paths(self) -> DataFrame:
        return paths.access_paths(self.path_rows)

    @cached_property
    def access_path_text(self) -> DataFrame:
        return paths.access_path_text(self.path_rows)

    @cached_property
    def fact_access_summary(self) -> DataFrame:
        return paths.fact_access_summary(self.workspace_routes, self.item_routes, self.item_scope)

    def summary_of(self, people: DataFrame) -> DataFrame:
        """``fact_access_summary`` of some people a day (snapshot_date, principal_id):
        only their routes are summed up and spread over items."""
        own = [routes.join(people, ["snapshot_date", "principal_id"], "left_semi")
               for routes in (self.workspace_routes, self.item_routes)]
        return paths.fact_access_summary(*own, self.item_scope)

    @cached_property
    def flagged_paths(self) -> DataFrame:
        """Path risk flags with the path's descriptive columns."""
        return paths.path_risk_flags(
            self.workspace_routes, self.item_routes, self.item_scope, self.principals_by_day,
            self.silver_onelake_roles, self.principal_rule_counts)

    @cached_property
    def path_risk_flags(self) -> DataFrame:
        return self.flagged_paths.select(*paths.PATH_RISK_COLUMNS)

    @cached_property
    def fact_effective_access(self) -> DataFrame:
        return paths.fact_effective_access(self.flagged_paths)

    # -- days ------------------------------------------------------------
    def latest_day(self, table: str = "workspace_feed") -> str | None:
        """Greatest snapshot_date of a raw table (one small aggregate)."""
        row = self.raw(table).agg(F.max("snapshot_date")).first()
        return row[0] if row else None

    def path_days(self) -> DataFrame:
        """The days that path tables and the access summary have rows for."""
        return paths.path_days(self.workspace_routes, self.item_routes, self.item_scope)
