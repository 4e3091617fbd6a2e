"""Access reviews against brute force over the tables they start from."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accessatlas.operators import extraction
from accessatlas.plans import catalog
from accessatlas.plans.model import AccessModel
from accessatlas.sources.raw import raw_schema
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def model(spark, folder):
    return AccessModel.shared(spark, folder)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def levels_of(summary) -> dict:
    out = defaultdict(dict)
    for r in summary.collect():
        out[r.principal_id, r.item_id][r.snapshot_date] = r.max_permission_level
    return out


def test_periods_are_the_longest_runs(spark, folder, model):
    levels = levels_of(model.fact_access_summary)
    days = sorted({d for pair in levels.values() for d in pair})
    expected = Counter()
    for pair, of_day in levels.items():
        start = None
        for k, day in enumerate(days):
            if day in of_day:
                start = start if k and start and of_day.get(days[k - 1]) == of_day[day] else day
                if k + 1 == len(days) or of_day.get(days[k + 1]) != of_day[day]:
                    expected[*pair, start, day, of_day[day], k - days.index(start) + 1, k + 1 == len(days)] += 1
    got = catalog.access_periods(spark, folder)
    assert rows(got.drop("permission_name")) == expected
    starts = rows(got.where(F.col("start_date") > days[0]).select("start_date", "principal_id", "item_id"))
    changes = catalog.fact_access_change(spark, folder).where("change_type <> 'Revoked'")
    assert starts == rows(changes.select("snapshot_date", "principal_id", "item_id"))


def test_removal_impact_equals_removing_each_grantor(spark, folder, model):
    pairs = defaultdict(lambda: defaultdict(int))
    names = defaultdict(set)
    for r in model.access_paths.collect():
        pair = pairs[r.snapshot_date, r.principal_id, r.item_id]
        pair[r.granted_via_id] = max(pair[r.granted_via_id], r.permission_level)
        names[r.snapshot_date, r.granted_via_id].add(r.granted_via_name)
    counts, lost = defaultdict(Counter), defaultdict(set)
    for (day, principal, _), grantors in pairs.items():
        for via in filter(None, grantors):
            rest = [level for other, level in grantors.items() if other != via]
            kind = "lost" if not rest else "weak" if max(rest) < max(grantors.values()) else "kept"
            counts[day, via][kind] += 1
            if kind == "lost":
                lost[day, via].add(principal)
    assert rows(catalog.grant_removal_impact(spark, folder)) == Counter(
        (day, via, min(filter(None, names[day, via]), default=None), c.total(), c["lost"], c["weak"], c["kept"], len(lost[day, via]))
        for (day, via), c in counts.items())


def test_rules_reach_readers_through_nested_groups(spark, folder, model):
    groups, rules, secured = defaultdict(set), defaultdict(set), set()
    for r in model.group_closure.collect():
        groups[r.snapshot_date, r.member_id].add(r.group_id)
    for r in model.fact_data_security.collect():
        secured.add((r.snapshot_date, r.item_id))
        rules[r.snapshot_date, r.item_id, r.principal_id].add(
            (r.rule_type, r.role_name, r.scope_table, r.scope_column, r.rule_expression))
    expected = Counter()
    for r in model.fact_access_summary.collect():
        if (r.snapshot_date, r.item_id) in secured:
            own = rules.get((r.snapshot_date, r.item_id, r.principal_id), set())
            every = own.union(*[rules.get((r.snapshot_date, r.item_id, g), set()) for g in groups[r.snapshot_date, r.principal_id]])
            effect = "Bypassed" if r.max_permission_level >= 3 else "Restricted" if every else "NotInRole"
            expected[r.snapshot_date, r.principal_id, r.item_id, r.max_permission_level, sum(x[0] == "RLS" for x in every),
                     sum(x[0] == "CLS" for x in every), ";".join(sorted({x[1] for x in every if x[1] is not None})),
                     bool(every) and not own, effect] += 1
    got = catalog.secured_item_readers(spark, folder)
    assert rows(got) == expected and expected
    counted = model.principal_rule_counts.join(got, ["snapshot_date", "item_id", "principal_id"])
    assert counted.where("row_rules < rls_rule_count").count() == 0


def test_drilldown_totals(spark, folder, model):
    got, expected = catalog.workspace_drilldown(spark, folder).collect(), defaultdict(lambda: [0, set(), 0])
    for r in model.flagged_paths.collect():
        place = (r.workspace_id, r.item_type, r.item_id)
        for level in range(4):
            total = expected[r.snapshot_date, level, *[*place[: 3 - level], *[None] * level]]
            total[0] += 1
            total[1].add(r.principal_id)
            total[2] += r.is_risk
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {k: (n, len(p), risky) for k, (n, p, risky) in expected.items()}
    assert len(got) == len(expected)


def test_risky_paths_of_items(spark, folder, model):
    got = catalog.item_360_risk(spark, folder)
    flags = catalog.risk_flag_counts(spark, folder).where("paths > 0")
    assert rows(got.groupBy("snapshot_date", "risk_flag").count()) == rows(flags.select("snapshot_date", "risk_flag", "paths"))
    one = got.orderBy("item_id", "snapshot_date").first()
    some = catalog.item_360_risk(spark, folder, item=one.item_id.upper(), day=one.snapshot_date)
    assert rows(some) == rows(got.where((F.col("item_id") == one.item_id) & (F.col("snapshot_date") == one.snapshot_date)))


def test_listing_differences_add_up(spark, folder):
    got = Counter((r.snapshot_date, r.principal_id, r.side) for r in catalog.validation_differences(spark, folder).collect())
    expected = Counter()
    for r in catalog.fact_validation(spark, folder).collect():
        expected[r.snapshot_date, r.principal_id, "OnlyListed"] = r.api_item_count - r.matched_count
        expected[r.snapshot_date, r.principal_id, "OnlyComputed"] = r.model_item_count - r.matched_count
    assert got == +expected


def test_dormant_access(spark, folder, model):
    levels, used = levels_of(model.fact_access_summary), defaultdict(set)
    for r in model.raw("access_entities").where("entity_id is not null").collect():
        used[r.principal_id.lower(), r.entity_id.lower()].add(r.snapshot_date)
    last = max(d for pair in levels.values() for d in pair)
    since = str(dt.date.fromisoformat(last) - dt.timedelta(7))
    logged = {p for p, _ in used}
    expected = Counter()
    for (principal, item), of_day in levels.items():
        if last in of_day:
            uses = used.get((principal, item), set())
            status = ("Unknown" if principal not in logged else "Active" if uses and max(uses) > since
                      else "New" if min(of_day) > since else "Dormant")
            expected[principal, item, of_day[last], max(uses, default=None), len(uses), status] += 1
    assert rows(catalog.dormant_access(spark, folder)) == expected


def test_user_lists_are_found_at_any_depth(spark):
    """A made-up scan with lists four levels down, one of them inside another's entry."""
    user = lambda name, **more: {"graphId": name, "principalType": "User", **more}
    scan = {"id": "W", "users": [user("A")], "users2": [user("no")], "note": 'not "users": [{"graphId": "no"}]',
            "datasets": [{"users": [user("B", via={"users": [user("C")]}), user("D")], "tables": [{"parts": [{"users": [user("E")]}]}]},
                         {"users": {"graphId": "no"}}, {"users": None}, {"users": []}]}
    table = spark.createDataFrame([("s", json.dumps(scan, indent=1), "2026-01-01", dt.datetime(2026, 1, 1))],
                                  "scan_id string, payload string, snapshot_date string, landed_at timestamp")
    none = [spark.createDataFrame([], raw_schema(name)) for name in ("workspace_access", "onelake_security")]
    got = extraction.referenced_principals(none[0], table, none[1]).collect()
    assert sorted(r.principal_id for r in got) == ["a", "b", "c", "d", "e"]


def test_change_causes_equal_brute_force(spark, folder, model):
    changes = catalog.fact_access_change(spark, folder).collect()
    gaps, items, holders, joined = defaultdict(set), set(), defaultdict(set), defaultdict(set)
    for r in catalog.access_blind_spots(spark, folder).collect():
        gaps[r.snapshot_date].add((r.gap, r.object_id))
    for r in model.silver_items.collect():
        items.add((r.snapshot_date, r.item_id))
    for r in model.group_closure.collect():
        holders[r.snapshot_date, r.member_id].add(r.group_id)
    for r in model.bridge_group_membership.collect():
        joined[r.snapshot_date, r.principal_id].add(r.group_id)
    levels = levels_of(model.fact_access_summary)
    expected = Counter()
    for r in changes:
        days = [r.snapshot_date, r.prev_snapshot_date]
        high, low = days if r.new_permission_level > r.prev_permission_level else days[::-1]
        level = max(r.new_permission_level, r.prev_permission_level)
        unread = [i for gap, i in gaps[low] - gaps[high] if
                  (gap == "OneLakeRoles" and i == r.item_id) or (gap in ("WorkspaceRoles", "ItemGrants") and i == r.workspace_id)
                  or (gap == "GroupMembers" and i in holders[high, r.principal_id])]
        groups = [g for g in joined[high, r.principal_id] - joined[low, r.principal_id]
                  if all(levels.get((g, r.item_id), {}).get(day, -1) >= level for day in days)]
        cause = ("Unread", min(unread)) if unread else ("Item", None) if (low, r.item_id) not in items else (
            "Membership", min(groups)) if groups else ("Grant", None)
        expected[r.snapshot_date, r.principal_id, r.item_id, r.change_type, *cause] += 1
    assert rows(catalog.access_change_causes(spark, folder)) == expected
