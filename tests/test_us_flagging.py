"""US coordination flags: golden cases, laws, and a brute-force comparison."""

import math
import re
import statistics

import pytest
from pyspark.sql import functions as F
from cotrade.sources.tables import US_TRADE_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in US_TRADE_COLUMNS)

# (case, rows of (buyer, code, price), expected flagged, parties, span, span_pct); made-up names.
CASES = [
    ("nonbuy", [("A", "P", "10.00"), ("B", "P", "10.01"), ("C", "S", "55.00")], True, 2, 0.01, 0.001),
    ("relative", [("A", "P", "100.00"), ("B", "A", "100.25")], True, 2, 0.25, 0.002497),
    ("outlier", [("A", "P", "10.00"), ("B", "P", "10.00"), ("C", "P", "11.00")], False, 0, None, None),
    ("sameparty", [("a llc", "P", "5"), ("A LLC", "P", "5")], False, 0, None, None),
    ("fewprices", [("A", "P", "5"), ("B", "P", None)], False, 0, None, None),
    ("oneprices", [("A", "P", "5"), ("A", "P", "5"), ("B", "P", None)], True, 2, 0.0, 0.0),
    ("zeromedian", [("A", "A", "0"), ("B", "A", "0")], True, 2, 0.0, 0.0),
    ("boundary", [("A", "P", "1.00"), ("B", "P", "1.02")], False, 0, None, None),
    ("nullbuyer", [("A", "P", "5"), (None, "P", "5")], True, 2, 0.0, 0.0),
    ("sells", [("A", "S", "20.00"), ("B", "F", "20.01")], False, 0, None, None),
    ("padded", [("A", " p ", "7.00"), ("B", "c", "7.01")], True, 2, 0.01, 0.01 / 7.005),
]


def case_rows(cases, null_issuer=False):
    rows = []
    for name, trades, *_ in cases:
        for i, (buyer, code, price) in enumerate(trades):
            rows.append((f"https://x/{name}/{i}", buyer, None if null_issuer else f"Issuer {name}", "TCK",
                         "2025-08-11", "2025-08-12", price, None, None, "100", code, f"https://x/{name}/{i}.xml"))
    return rows


def _party(b):
    return "NAN" if b is None else b.strip().upper()


def _price(p):
    if p is None:
        return None
    t = p.strip()
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def _date(s):
    if s is None:
        return None
    t = s.strip()
    m = re.match(r"\d{4}-\d{2}-\d{2}", t)
    if not m:
        return None
    import datetime as dt
    try:
        return dt.date.fromisoformat(m.group(0))
    except ValueError:
        return None


def brute_force(rows, abs_tol=0.02, pct_tol=0.003, min_buyers=2):
    groups = {}
    for r in rows:
        code = (r["transaction_code"] or "").strip().upper()
        key = (r["issuer"], _date(r["filing_date"]))
        if code in ("P", "A", "C") and key[0] is not None and key[1] is not None:
            groups.setdefault(key, []).append(r)
    flags = {}
    for key, g in groups.items():
        parties = {_party(r["buyer"]) for r in g}
        prices = [p for p in (_price(r["price"]) for r in g) if p is not None and not math.isnan(p)]
        if len(parties) < min_buyers or len(prices) < min_buyers:
            continue
        span = max(prices) - min(prices)
        med = statistics.median(prices)
        if span <= abs_tol or (med != 0 and span <= pct_tol * abs(med)):
            flags[key] = (len(parties), span)
    return flags


def test_exact_median_against_python(spark):
    import random

    from cotrade.operators.coordination import exact_median

    rnd = random.Random(3)
    rows = []
    # one hot group with many repeated values, several small ones, odd and even counts
    rows += [("hot", float(rnd.randint(1, 40))) for _ in range(5001)]
    rows += [("spread", rnd.uniform(0, 1000)) for _ in range(3000)]
    for g in range(30):
        rows += [(f"g{g}", round(rnd.uniform(1, 100), 2)) for _ in range(rnd.randint(1, 9))]
    rows += [("nulls", None), ("nulls", 2.0), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: statistics.median(v) for g, v in groups.items()}
    # default accuracy ranks small groups whole; a low accuracy forces the sketch bracket
    for accuracy in (20000, 50, 10):
        got = {r.g: r.median_price for r in exact_median(df, ["g"], "v", accuracy).collect()}
        assert got == pytest.approx(want), accuracy


def test_index_manifest_days(spark):
    import datetime as dt

    from cotrade.sources.edgar_index import index_manifest

    rows = index_manifest(spark, dt.date(2025, 3, 30), dt.date(2025, 4, 2)).collect()
    assert [r.day for r in rows] == [dt.date(2025, 3, 30) + dt.timedelta(days=i) for i in range(4)]
    assert rows[0].quarter == 1 and rows[-1].quarter == 2
    assert rows[-1].url.endswith("edgar/daily-index/2025/QTR2/form.20250402.idx")
