"""Routes of a small made-up tenant: results, and how they are computed."""

from __future__ import annotations

import pytest

from accessatlas.plans.model import AccessModel

DAY = "2026-05-01"


@pytest.fixture(scope="module")
def model(spark):
    """Group g (u1, u2) is a member of workspace w with items i1 and i2; u1 may also read i1."""
    def rows(schema, *values):
        return spark.createDataFrame([(DAY, *v) for v in values], f"snapshot_date string, {schema}")

    return AccessModel(spark, "/nowhere", tables={
        "silver_items": rows("item_id string, workspace_id string, item_type string, item_name string",
                             ("i1", "w", "Report", "One"), ("i2", "w", "Report", "Two")),
        "silver_workspaces": rows("workspace_id string, workspace_name string", ("w", "Sales")),
        "fact_workspace_role": rows("workspace_id string, principal_id string, workspace_role string, permission_level int",
                                    ("w", "g", "Member", 4)),
        "fact_item_permission": rows("item_id string, principal_id string, access_right string, permission_level int",
                                     ("i1", "u1", "Read", 1)),
        "silver_onelake_roles": rows("item_id string, role_id string, role_name string, is_default boolean"),
        "silver_onelake_members": rows("item_id string, role_id string, principal_id string"),
        "bridge_group_membership": rows("group_id string, principal_id string", ("g", "u1"), ("g", "u2")),
        "principal_labels": rows("principal_id string, display_name string", ("g", "Team")),
        "principals_by_day": rows("principal_id string, principal_type string, is_guest boolean, is_orphaned boolean, "
                                  "is_broad_group boolean", ("u2", "User", True, False, False)),
        "principal_rule_counts": rows("item_id string, principal_id string, rls_rule_count long, cls_rule_count long, "
                                      "data_security_roles string", ("i2", "u2", 2, 0, "r"), ("i1", "u1", 1, 0, "r")),
    })


def test_paths_are_not_shuffled_after_they_are_spread_over_items(model):
    plan = model.access_paths._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" not in plan
    assert not model.path_rows.is_cached
    assert model.access_paths.count() == 7


def test_summary_of_some_people_spreads_their_routes_only(model, spark):
    people = spark.createDataFrame([(DAY, "u1")], "snapshot_date string, principal_id string")
    whole = model.fact_access_summary.where("principal_id = 'u1'")
    assert sorted(model.summary_of(people).collect()) == sorted(whole.collect()) and whole.count() == 2


def test_summary_merges_routes_of_workspace_and_item(model):
    found = {(r.principal_id, r.item_id): (r.path_count, r.max_permission_level, r.is_direct, r.primary_access_path)
             for r in model.fact_access_summary.collect()}
    assert len(found) == model.fact_access_summary.count() == 6
    assert found["u1", "i1"] == (2, 4, False, "Group 'Team' -> Workspace 'Sales' (Member) -> Report 'One'")
    assert found["u1", "i2"][0] == found["u2", "i1"][0] == 1


def test_rules_reach_the_routes_of_their_pair_only(model):
    flags = {(r.principal_id, r.item_id, r.grant_source): (r.rls_rule_count, r.risk_flags) for r in model.path_risk_flags.collect()}
    assert len(flags) == 7
    assert flags["u2", "i2", "WorkspaceRole"] == (2, "GuestAccess;RlsBypassedByWriteAccess")
    assert flags["u2", "i1", "WorkspaceRole"] == (0, "GuestAccess")
    assert flags["u1", "i1", "WorkspaceRole"][0] == flags["u1", "i1", "DirectItemGrant"][0] == 1


def test_collapsed_rows_count_every_text(model):
    from accessatlas.operators.panes import collapse_access_rows
    found = {(r.principal_id, r.item_id): (r.permissions, r.routes, r.route_tuples) for r in collapse_access_rows(model.flagged_paths).collect()}
    assert found["u1", "i1"] == ("Reshare;Read", 2, 2) and found["u1", "i2"] == ("Reshare", 1, 1)
