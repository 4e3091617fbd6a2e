"""Every query that has reference SQL equals it on the small data folders."""

from __future__ import annotations

import pytest

from accessatlas.operators.reference import reference_sql
from accessatlas.plans import catalog
from tests.conftest import assert_same, data_dir, duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(catalog, name)(spark, path)
    assert_same(df, duck(path), reference_sql()[name])
