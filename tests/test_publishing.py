"""The published star: its audit against a plain count, and what stops it."""

from __future__ import annotations

from collections import Counter

import pytest

from accessatlas.plans import catalog, publishing
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    return root, publishing.publish_star_model(spark, data_dir("sf0.001"), root).collect()


def test_audit_equals_a_plain_count(spark, published):
    root, audit = published
    tables = {name: publishing.read_published(spark, root, name) for name in publishing.DIMENSIONS + publishing.FACTS}
    related = publishing.relationships(tables)
    assert len(tables) == 20 and len(audit) == len(related) == 41
    got = {(r.from_table, r.from_column, r.to_table): tuple(r)[3:] for r in audit}
    for table, column, to, key in related:
        keys = Counter(r[0] for r in tables[to].select(key).collect() if r[0] is not None)
        values = [r[0] for r in tables[table].select(column).collect()]
        assert got[table, column, to] == (len(values), values.count(None), sum(v is not None and v not in keys for v in values),
                                          sum(n > 1 for n in keys.values())), (table, column)


def test_a_repeated_dimension_key_publishes_nothing(spark, published):
    root, _ = published
    tables = {name: publishing.read_published(spark, root, name) for name in publishing.DIMENSIONS + publishing.FACTS}
    before = spark.read.parquet(f"{root}/star/published").collect()
    items = tables["dim_item"]
    audit = publishing.publish_tables({**tables, "dim_item": items.union(items.limit(1))}, root)
    assert {r.repeated_keys for r in audit.where("to_table = 'dim_item'").collect()} == {1}
    assert spark.read.parquet(f"{root}/star/published").collect() == before
    assert publishing.read_published(spark, root, "dim_item").count() == items.count()
    publishing.publish_tables({**tables, "dim_item": items.limit(3)}, root)
    assert publishing.read_published(spark, root, "dim_item").count() == 3
    assert catalog.dim_item(spark, data_dir("sf0.001")).count() == items.count()
