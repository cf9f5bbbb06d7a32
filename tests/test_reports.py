"""Reports checked against brute-force Python versions on small tables."""

import datetime as dt
from cotrade.operators.graph import connected_components
from cotrade.plans import reports
from cotrade.sources.tables import US_TRADE_COLUMNS


def test_components_match_union_find(spark):
    # made-up memberships: chains and a star spread over several groups
    edges = [("D", 1), ("C", 1), ("C", 2), ("B", 2), ("B", 3), ("A", 3), ("X", 4), ("Y", 4),
             ("Z", 5), ("Y", 5), ("Q", 6)]
    df = spark.createDataFrame(edges, "party string, group_id int")
    got = {r.party: (r.component, r.size) for r in connected_components(spark, df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for p, g in edges:
        by_group.setdefault(g, []).append(p)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for p, _ in edges:
        comps.setdefault(find(p), set()).add(p)
    want = {p: (min(c), len(c)) for c in comps.values() for p in c}
    assert got == want


def test_top_issuers_is_a_ranking(spark, small_dir):
    out = reports.top_issuers_by_buyers(spark, small_dir, k=5).collect()
    assert [r.rank for r in out] == list(range(1, len(out) + 1))
    keys = [(-r.parties, -r.buy_rows, r.issuer) for r in out]
    assert keys == sorted(keys)


def test_weekly_rollup_totals(spark, small_dir):
    out = reports.weekly_insider_rollup(spark, small_dir).collect()
    total = [r for r in out if r.level == "total"]
    weeks = [r for r in out if r.level == "week"]
    issuers = [r for r in out if r.level == "issuer"]
    assert len(total) == 1
    assert total[0].buys == sum(r.buys for r in weeks) == sum(r.buys for r in issuers)
    assert all(r.week.weekday() == 0 for r in weeks)
