"""Dimension columns reach every related fact."""

from __future__ import annotations

from collections import Counter

import pytest

from accessatlas.plans import catalog
from accessatlas.plans.model import AccessModel
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return AccessModel.shared(spark, data_dir("sf0.001"))


def test_measures_by_far_dimensions(spark, model):
    path = data_dir("sf0.001")
    sku = {r.workspace_id: r.capacity_sku for r in model.dim_workspace.collect()}
    workspace = {r.item_id: r.workspace_id for r in model.dim_item.collect()}
    grants = Counter(sku.get(workspace.get(r.item_id)) for r in model.fact_item_permission.collect())
    roles = Counter(sku.get(r.workspace_id) for r in model.fact_workspace_role.collect())
    got = catalog.measures_by_dimension(spark, path, group_by=["capacity_sku"],
                                        measure_names=["Item Grants", "Workspace Role Assignments"]).collect()
    assert {r.capacity_sku: (r.item_grants or 0, r.workspace_role_assignments or 0) for r in got} == {
        k: (grants[k], roles[k]) for k in grants | roles}
