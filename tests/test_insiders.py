"""Price clusters, realised gains, leaders and other patterns of insiders, against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotrade.functions.text import plain_decimal
from cotrade.operators import leaders
from cotrade.operators.amendments import link_amendments
from cotrade.operators.bursts import unusual_buying
from cotrade.operators.circles import circles
from cotrade.operators.holdings import realised_gains
from cotrade.operators.leaders import insider_leaders
from cotrade.operators.misspellings import misspelt_names, similar_words
from cotrade.operators.price_clusters import tight_clusters
from cotrade.operators.us import with_us_keys
from cotrade.sources.tables import US_TRADE_COLUMNS

US = ", ".join(f"{c} string" for c in US_TRADE_COLUMNS)


@pytest.fixture(scope="module")
def trades(spark):
    """Made-up trades of few insiders and issuers, with odd, missing and repeated values."""
    rng = random.Random(11)

    def day(last):
        return rng.choice([None, "soon"]) if rng.random() < 0.05 else str(dt.date(2025, 3, 1) + dt.timedelta(rng.randint(0, last)))

    rows = []
    for i in range(1500):
        price = rng.choice(["10.00", "10.01", "10.03", "10.06", "0", "0.02", "0.03", "-10", "-10.03", None, "n/a", "10.02", "41.04", "41.06", "41.16", "41.17"])
        rows.append((f"f{i % 500}", rng.choice(["Ann", "ann ", "Bob", "Cy", None, "Dee", "Eve", "Flo"]), rng.choice([*"UVWXYZ", "X", None]), "T", day(70),
                     day(12), price, None, None, rng.choice(["5", "7", "0.1", "0.2", "1e1", "0", None, "?"]), rng.choice(["P", "A", "S", " f", "s", "G", "P"]), "u"))
    rows += rows[:60]
    return spark.createDataFrame(rows, US).repartition(3).persist()


def by(rows, *keys):
    found = defaultdict(list)
    for r in rows:
        found[tuple(r[k] for k in keys)].append(r)
    return found


@pytest.mark.parametrize("abs_tol, pct_tol", [(0.02, 0.003), (0.0, 0.0), (0.05, 0.001)])
def test_tight_clusters(trades, abs_tol, pct_tol):
    keyed = with_us_keys(trades).filter("_dir = 'buy'")
    want = set()
    for (issuer, day), buys in by(keyed.collect(), "issuer", "_gdate").items():
        priced = [r for r in buys if r._price is not None]
        if issuer is None or day is None or not priced:
            continue
        clusters = []
        for p in {r._price for r in priced}:
            near = [r for r in priced if r._price >= p and (r._price - p <= abs_tol or r._price - p <= pct_tol * abs(p))]
            clusters.append((len({r._party for r in near}), len(near), -p, max(r._price for r in near)))
        parties, rows, low, high = max(clusters)
        if parties >= 2:
            want.add((issuer, day, -low, high, parties, rows, len(priced) - rows))
    got = [tuple(r) for r in tight_clusters(keyed, ["issuer", "_gdate"], abs_tol, pct_tol).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_realised_gains(trades):
    keyed = with_us_keys(trades.dropDuplicates(), "transaction").withColumn("_shares", plain_decimal("shares"))
    want = {}
    for (issuer, party), own in by([r for r in keyed.collect() if r.issuer and r.buyer and r._gdate and (r._shares or 0) > 0 and r._dir != "none"], "issuer", "_party").items():
        held, sold, matched, unpriced, gain = [], 0, 0, 0, None
        for r in sorted(own, key=lambda r: (r._gdate, r._dir == "sell", r._price is None, r._price or 0)):
            shares = Fraction(r.shares.strip())
            if r._dir == "buy":
                held.append([shares, r._price])
                continue
            sold += shares
            while shares and held:
                part = min(shares, held[0][0])
                matched += part
                if r._price is None or held[0][1] is None:
                    unpriced += part
                else:
                    gain = (gain or 0) + float(part) * (r._price - held[0][1])
                shares -= part
                held[0][0] -= part
                if not held[0][0]:
                    held.pop(0)
        if sold:
            want[issuer, party] = [float(x) if x is not None else None for x in (sold, matched, sum(s for s, _ in held), unpriced, gain)]
    got = {(r.issuer, r.party): list(r)[2:] for r in realised_gains(trades).collect()}
    assert got.keys() == want.keys() and any(g[2] for g in want.values()) and any(g[0] > g[1] for g in want.values())
    for k, values in want.items():
        assert got[k] == [None if v is None else pytest.approx(v, abs=1e-9) for v in values]


@pytest.mark.parametrize("max_days, min_issuers", [(30, 2), (7, 1), (7, 3)])
def test_leaders(trades, max_days, min_issuers):
    buys = [r for r in with_us_keys(trades, "transaction").collect() if r._dir == "buy" and r.issuer and r.buyer and r._gdate]
    entries = {k: min(r._gdate for r in rows) for k, rows in by(buys, "issuer", "_party").items()}
    parties, want = {p for _, p in entries}, {}
    for a in parties:
        for b in parties - {a}:
            gaps = [(entries[i, b] - entries[i, a]).days for i, p in entries if p == a and (i, b) in entries]
            leads, lags = [g for g in gaps if 1 <= g <= max_days], [g for g in gaps if 1 <= -g <= max_days]
            if len(leads) >= min_issuers and len(leads) > len(lags):
                want[a, b] = (len(leads), len(lags), gaps.count(0), pytest.approx(sum(leads) / len(leads)))
    got = insider_leaders(trades, max_days, min_issuers).collect()
    assert {(r.leader, r.follower): tuple(r)[2:] for r in got} == want and len(got) == len(want) > 0


@pytest.mark.parametrize("busy", [2, 6])
def test_leaders_counted_in_blocks(trades, monkeypatch, busy):
    by_row = insider_leaders(trades, 5, 2).collect()
    monkeypatch.setattr(leaders, "BUSY", busy)
    monkeypatch.setattr(leaders, "BLOCK", 2)
    assert sorted(insider_leaders(trades, 5, 2).collect()) == sorted(by_row) and by_row


@pytest.mark.parametrize("min_groups", [2, 3])
def test_circles(spark, min_groups):
    rng = random.Random(2)
    groups = {g: rng.sample("ABCDEFGH", rng.randint(1, 5)) + ["Z"] * (rng.random() < 0.8) for g in range(40)}
    groups |= {100 + g: [f"m{i}" for i in range(30)] + [f"x{g}"] for g in range(3)}  # 30 who act together
    want = set()
    # what any groups have in common, step by step
    found = {frozenset(m) for m in groups.values()}
    while more := {a & b for a, b in combinations(found, 2)} - found:
        found |= more
    for parties in found:
        common = tuple(sorted(g for g, m in groups.items() if parties <= set(m)))
        if len(parties) > 1 and len(common) >= min_groups:
            want.add((tuple(sorted(parties)), common))
    rows = [(g, p) for g, m in groups.items() for p in m] + [(1, None), (None, "A"), (3, groups[3][0])]
    got = circles(spark.createDataFrame(rows, "g int, party string"), ["g"], min_groups).collect()
    assert {(tuple(r.parties), tuple(sorted(c.g for c in r.common))) for r in got} == want and len(got) == len(want)


def test_bursts_are_found_and_shuffled_dates_are_not(spark):
    rng = random.Random(4)
    days = [dt.date(2025, 3, 3) + dt.timedelta(i) for i in range(50)]
    rows = [(f"i{i}", str(rng.choice(days)), f"f{i}-{k}") for i in range(300) for k in range(12)]
    rows += [("burst", str(days[i]), f"b{i}") for i in (2, 9, 30, 41)] + [("burst", str(days[20 + k % 3]), f"c{k}") for k in range(8)]
    rows += [("even", str(d), f"e{d}") for d in days] + [("once", str(days[0]), "o"), ("even", "soon", "x"), (None, str(days[1]), "y")]
    df = spark.createDataFrame(rows + rows[:9], "issuer string, filing_date string, accession_url string").withColumns(
        {"buyer": F.lit("A"), "transaction_code": F.lit("P")})
    got = {r.issuer: r for r in unusual_buying(df.union(df.withColumn("buyer", F.lit("B")))).collect()}
    b = got.pop("burst")
    assert (b.window_start, b.window_end, b.purchases, b.total, b.expected) == (days[20], days[22], 8, 12, 12 * 3 / 50) and b.p_value < 0.001
    e = got.pop("even")
    assert (e.window_start, e.window_end, e.purchases, e.score, e.p_value) == (days[0], days[0], 1, 0.0, 1.0)
    assert len(got) == 300
    alarms = np.mean([r.p_value < 0.05 for r in got.values()])
    assert alarms < 0.1


def test_chance_of_two_purchases(spark):
    """Two purchases on n days fall on one day with a chance of 1 in n."""
    rows = [("a", f"2025-03-{d:02}", f"f{d // 9}") for d in (3, 3)] + [("b", f"2025-03-{d:02}", f"g{d}") for d in range(1, 11)]
    rows += [("a", "2025-03-03", "f9")]
    df = spark.createDataFrame(rows, "issuer string, filing_date string, accession_url string").withColumn("buyer", F.lit("A"))
    got = {r.issuer: r for r in unusual_buying(df).collect()}["a"]
    assert (got.purchases, got.total) == (2, 2) and got.p_value == pytest.approx(0.1, abs=0.01)


def test_chain_of_amendments(spark):
    """Made-up filings: an original, its amendment, an amendment of that, and strangers."""
    day = lambda d: dt.date(2025, 3, d)
    trade = lambda d, price, code="P": (1, code, f"2025-03-{d:02}", "100", price, [])
    filings = [
        ("a/1.txt", "7", "4", day(3), [(1, "Ann", "1")], [trade(1, "10"), trade(2, "11")]),
        ("a/2.txt", "7", "4/A", day(5), [(1, " ann ", "1"), (2, "Bob", "0")], [trade(1, "10"), trade(2, "12")]),
        ("a/3.txt", "7", "4/A", day(9), [(1, "Ann", "1")], [trade(1, "10"), trade(2, "12"), trade(2, "5", "S")]),
        ("a/4.txt", "7", "4", day(4), [(1, "Cy", "1")], [trade(1, "10"), trade(2, "11")]),
        ("a/5.txt", "8", "4/A", day(9), [(1, "Ann", "1")], [trade(1, "10")]),
        ("a/6.txt", "7", "4", day(20), [(1, "Ann", "1")], [trade(1, "10"), trade(2, "12")]),
    ]
    schema = ("txt_path string, cik string, form_type string, date_filed date, owners array<struct<owner_pos:int,name:string,raw_flag:string>>, "
              "transactions array<struct<tx_pos:int,code:string,tx_date:string,shares:string,price:string,footnote_ids:array<string>>>")
    got = {r.amendment_url: r for r in link_amendments(spark.createDataFrame(filings + filings[:2], schema), "").collect()}
    assert got.keys() == {"a/2", "a/3", "a/5"}
    first, second, lost = (got[k] for k in ("a/2", "a/3", "a/5"))
    assert (first.corrects_url, first.original_url, first.shared) == ("a/1", "a/1", 2)
    assert [t.price for t in first.added] == ["12"] and [t.price for t in first.removed] == ["11"]
    assert (second.corrects_url, second.original_url) == ("a/2", "a/1") and [t.code for t in second.added] == ["S"] and second.removed == []
    assert (lost.corrects_url, lost.original_url, lost.added) == (None, None, None)


def test_planted_typing_errors_are_found(spark):
    """Made-up names; half of them also occur once with a letter changed, left out or doubled."""
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)).title()
    names = [f"{word(rng.randint(4, 7))} {rng.choice('ABC')}. {word(rng.randint(5, 10))}" for _ in range(400)]
    planted = {}
    for name in names[:200]:
        first, initial, last = name.split()
        at, kind = rng.randrange(len(last)), rng.randrange(3)
        wrong = last[:at] + ("q" if last[at].lower() != "q" else "x", "", last[at] * 2)[kind] + last[at + 1:]
        planted[f"{wrong}, {first} {initial}"] = name
    other_initials = [n.replace(" A. ", " B. ") for n in names if " A. " in n]
    df = spark.createDataFrame([(n,) for n in names * 4 + list(planted) + other_initials + [None, "", "Inc"]], "name string")
    got = {r.name: r.likely_name for r in misspelt_names(df).collect()}
    assert np.mean([got.get(wrong) == name for wrong, name in planted.items()]) > 0.95
    assert not set(got) - set(planted)


def test_similar_words(spark):
    # made-up words: pairs with one error, with two, and with too many for their length
    words = ["anders", "ander", "andres", "holmqvist", "holmkvizt", "stone", "stones", "bo", "bob"]
    got = {tuple(r) for r in similar_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert {("anders", "ander"), ("ander", "anders"), ("stone", "stones"), ("stones", "stone")} <= got
    assert not got & {("anders", "andres"), ("bo", "bob"), ("bob", "bo")} and all((b, a) in got for a, b in got)
