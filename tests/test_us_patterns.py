"""Detection lag, follow-up sales, companies and selling pressure, against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from cotrade.functions.text import leading_iso_date, plain_decimal
from cotrade.operators.us import with_us_keys
from cotrade.plans.us_patterns import detection_lag, flag_by_company, sells_after_buys
from cotrade.sources.tables import US_TRADE_COLUMNS

US = ", ".join(f"{c} string" for c in US_TRADE_COLUMNS)


@pytest.fixture(scope="module")
def trades(spark):
    """Made-up trades of few issuers and days, with odd, missing and repeated values."""
    rng = random.Random(4)

    def day(first, last):
        return rng.choice([None, "soon"]) if rng.random() < 0.05 else str(dt.date(2025, 3, 1) + dt.timedelta(rng.randint(first, last)))

    rows = []
    for i in range(900):
        price = rng.choice(["10.00", "10.01", "10.03", "10.06", "0", "-10", None, "n/a", "10.00", "10.02"])
        rows.append((f"f{i % 300}", rng.choice(["Ann", "ann ", "Bob", "Cy", None, "Dee"]), rng.choice(["X", "Y", "Z", None]), "T", day(0, 25),
                     day(20, 32), price, None, None, rng.choice(["5", "7", None, "?"]), rng.choice(["P", "A", "S", " f", "G", "P"]), "u"))
    rows += rows[:60]
    return spark.createDataFrame(rows, US).persist()


def coordinated(buys):
    prices = [r._price for r in buys if r._price is not None]
    if len({r._party for r in buys}) < 2 or len(prices) < 2:
        return False
    span, middle = max(prices) - min(prices), median(prices)
    return span <= 0.02 or (middle != 0 and span <= 0.003 * abs(middle))


def groups(rows):
    found = defaultdict(list)
    for r in rows:
        if r._dir == "buy" and r.issuer is not None and r._gdate is not None:
            found[r.issuer, r._gdate].append(r)
    return found


def test_detection_lag(trades):
    keyed = with_us_keys(trades, "transaction").withColumn("filed", leading_iso_date("filing_date")).filter("filed is not null").collect()
    want = set()
    for (issuer, day), buys in groups(keyed).items():
        states = [(d, [r for r in buys if r.filed <= d]) for d in sorted({r.filed for r in buys})]
        passing = [d for d, seen in states if coordinated(seen)]
        if passing:
            then = {r._party for r in buys if r.filed <= passing[0]}
            undone = [d for d, seen in states if d > passing[0] and not coordinated(seen)]
            want.add((issuer, day, passing[0], (passing[0] - day).days, len(then), min(undone, default=None), coordinated(buys), len({r._party for r in buys})))
    got = [tuple(r) for r in detection_lag(trades).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(r[5] for r in want) and any(not r[6] for r in want)


def test_sales_after_coordinated_buys(trades):
    keyed = with_us_keys(trades, "transaction").withColumn("_shares", plain_decimal("shares"))
    once = [r for r in keyed.dropDuplicates(trades.columns).collect() if r._gdate]
    passed = {k for k, buys in groups(keyed.collect()).items() if coordinated(buys)}
    want = {}
    for hold in (6, 30):
        for issuer, day in passed:
            for party in {r._party for r in once if r.buyer is not None}:
                mine = [r for r in once if r.issuer == issuer and r._party == party]
                bought = [r for r in mine if r._dir == "buy" and r._gdate == day and r.buyer is not None]
                sold = [r for r in mine if r._dir == "sell" and 1 <= (r._gdate - day).days <= hold]
                if bought and sold:
                    want[hold, issuer, party, day] = (min(r._gdate for r in sold), len(sold), sum(r._shares or 0 for r in bought), sum(r._shares or 0 for r in sold))
        got = {(hold, r.issuer, r.party, r.buy_date): (r.first_sale, r.sales, r.buy_shares, r.sell_shares) for r in sells_after_buys(trades, hold).collect()}
        assert got and got == {k: v for k, v in want.items() if k[0] == hold}


def test_companies_by_ticker_or_name(spark):
    rows = [  # buyer, issuer, ticker, company, found by ticker
        ("a", "Acme Corp", "acm ", "ACM", True), ("b", " ACME  corp", "N/A", "ACM", True), ("c", "Two Names", "AA", "AA", True),
        ("d", "Two Names", "BB", "BB", True), ("e", "two names", None, "TWO NAMES", False), ("f", "ACM", "BRK.B", "ACM", False),
        ("g", None, "", None, False), ("h", " ", "NONE", None, False)]
    df = spark.createDataFrame([(b, i, t, "2025-03-01", "5", "P") for b, i, t, _, _ in rows],
                               "buyer string, issuer string, ticker string, filing_date string, price string, transaction_code string")
    got = {r.buyer: r for r in flag_by_company(df).collect()}
    assert len(got) == len(rows)
    for buyer, _, _, company, by_ticker in rows:
        assert (got[buyer].company, got[buyer].coord_basis) == (company, "ticker-filing-date" if by_ticker else "issuer-filing-date")
        assert got[buyer].coordinated == (buyer in "ab")
