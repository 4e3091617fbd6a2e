"""Laws of the path facts and the reports built on them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accessatlas.functions.scales import RISK_FLAGS
from accessatlas.operators.paths import PATH_KEY
from accessatlas.plans import catalog
from accessatlas.plans.model import AccessModel
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def model(request, spark):
    return AccessModel(spark, data_dir(request.param))


def test_summary_laws(model):
    paths = model.access_paths.collect()
    summary = model.fact_access_summary.collect()
    per_pair = defaultdict(list)
    for p in paths:
        per_pair[(p.snapshot_date, p.principal_id, p.item_id)].append(p)
    assert len(summary) == len(per_pair)
    assert sum(r.path_count for r in summary) == len(paths)
    for r in summary:
        rows = per_pair[(r.snapshot_date, r.principal_id, r.item_id)]
        top = max(p.permission_level for p in rows)
        assert r.path_count == len(rows) >= 1
        assert r.max_permission_level == top
        assert r.is_direct == any(p.permission_level == top and not p.is_via_group for p in rows)
        chosen = [p for p in rows if p.grant_source == r.grant_source and p.granted_via_id == r.granted_via_id
                  and p.permission_level == top]
        assert chosen, "primary route must be a path at the greatest level"


def test_text_rows_cover_paths(model):
    keys = Counter(tuple(r) for r in model.access_paths.select(*PATH_KEY).collect())
    text_keys = {tuple(r) for r in model.access_path_text.select(*PATH_KEY).collect()}
    assert set(keys) == text_keys
    assert all(n == 1 for n in keys.values())


def test_flags_one_row_per_path(model):
    flags = model.path_risk_flags
    assert flags.count() == model.access_paths.count()
    for r in flags.select("risk_flags", "is_risk").collect():
        parts = [p for p in r.risk_flags.split(";") if p]
        assert parts == [f for f in RISK_FLAGS if f in parts]
        assert r.is_risk == bool(parts)


def test_validation_sample_laws(spark):
    path = data_dir("sf0.01")
    sample = catalog.validation_sample(spark, path).collect()
    cands = {(r.snapshot_date, r.principal_id, r.upn) for r in catalog.silver_principals(spark, path)
             .where("principal_type = 'User' and is_resolved and upn is not null").collect()}
    per_day = Counter(r.snapshot_date for r in sample)
    cand_days = Counter(d for d, _, _ in cands)
    for day, n in cand_days.items():
        assert per_day[day] == min(25, n)
    assert all((r.snapshot_date, r.principal_id, r.upn) in cands for r in sample)
    assert len({(r.snapshot_date, r.principal_id) for r in sample}) == len(sample)
    # The same sample under a different shuffle layout.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {tuple(r) for r in catalog.validation_sample(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {tuple(r) for r in sample}


def test_top_principals_ties(spark):
    path = data_dir("sf0.01")
    top = catalog.top_principals(spark, path).collect()
    counts = defaultdict(Counter)
    for r in catalog.access_paths(spark, path).select("snapshot_date", "principal_id").collect():
        counts[r.snapshot_date][r.principal_id] += 1
    for day, c in counts.items():
        values = sorted(c.values(), reverse=True)
        threshold = values[min(4, len(values) - 1)]
        want = {p for p, n in c.items() if n >= threshold}
        got = {r.principal_id: r for r in top if r.snapshot_date == day}
        assert set(got) == want
        for p, r in got.items():
            assert r.rank == 1 + sum(1 for n in c.values() if n > c[p])


def test_graph_link_weights(spark):
    path = data_dir("sf0.01")
    links = catalog.access_graph_links(spark, path)
    ws_item = (links.where((F.col("source_kind") == "workspace") & (F.col("target_kind") == "item"))
               .groupBy("snapshot_date").agg(F.sum("weight").alias("w")))
    paths = catalog.access_paths(spark, path).groupBy("snapshot_date").count()
    assert {tuple(r) for r in ws_item.collect()} == {tuple(r) for r in paths.collect()}


def test_collapse_conserves_routes(spark):
    path = data_dir("sf0.01")
    collapsed = catalog.collapse_access_rows(spark, path)
    total = collapsed.agg(F.sum("routes")).first()[0]
    assert total == catalog.access_path_text(spark, path).count()
    for r in collapsed.limit(200).collect():
        names = r.permissions.split(";")
        order = ["Admin", "Reshare", "Write", "Build", "Read", "None"]
        assert names == sorted(names, key=order.index)


def test_approximations_within_bounds(spark):
    path = data_dir("sf0.01")
    approx = {(r.snapshot_date, r.workspace_id): r for r in catalog.approx_reach_per_workspace(spark, path).collect()}
    exact = (catalog.access_paths(spark, path).groupBy("snapshot_date", "workspace_id")
             .agg(F.countDistinct("principal_id").alias("n"), F.count(F.lit(1)).alias("p")).collect())
    for r in exact:
        a = approx[(r.snapshot_date, r.workspace_id)]
        assert a.approx_paths == r.p
        bound = 0.05 * r.n if r.n >= 1000 else 50
        assert abs(a.approx_principals - r.n) <= bound
    quant = {r.snapshot_date: r for r in catalog.approx_path_quantiles(spark, path).collect()}
    per = defaultdict(list)
    for r in catalog.access_paths(spark, path).groupBy("snapshot_date", "principal_id").count().collect():
        per[r.snapshot_date].append(r["count"])
    for day, cs in per.items():
        cs.sort()
        q = quant[day]
        n = len(cs)
        assert q.principals == n and q.max_paths == cs[-1]
        for value, frac in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, c in enumerate(cs) if c == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_principal_360_law(spark):
    path = data_dir("sf0.01")
    view = catalog.principal_360(spark, path)
    top = catalog.top_principals(spark, path)
    latest = catalog.access_paths(spark, path).agg(F.max("snapshot_date")).first()[0]
    first = (top.where((F.col("snapshot_date") == latest) & (F.col("rank") == 1))
             .orderBy("principal_id").first().principal_id)
    summary = catalog.fact_access_summary(spark, path).where(
        (F.col("snapshot_date") == latest) & (F.col("principal_id") == first))
    assert view.select("item_id").distinct().count() == summary.count() > 0
