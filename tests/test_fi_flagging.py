"""FI dedupe and coordination flags: golden cases and laws."""

import pytest

from cotrade.operators.fi import conform_fi_trades, deduped_buys, with_fi_keys

COLS = ["line_no", "pub_date", "issuer", "pdmr", "associated", "nature", "instrument", "isin",
        "tx_date", "volume", "price", "currency", "status"]
SCHEMA = "line_no bigint, " + ", ".join(f"{c} string" for c in COLS[1:])

# Made-up register rows sharing issuer, dates and instrument.
ROWS = [
    (1, "Anna", "Acquisition", "100", "50.00", "SEK", "X", "Notification"),
    (2, "Anna", "Acquisition", "100", "50.00", "SEK", "X", "Revised"),
    (3, "Bo", "FÖRVÄRV", "200", "50,01", "SEK", "X", None),
    (4, "Cia", "Acquisition", "10", "70.00", "SEK", "X", "History"),
    (5, "Dan", "Disposal", "10", "50.00", "SEK", "X", "Notification"),
    (6, "Eva", "Purchase", "10", "4.50", "EUR", "X", "Notification"),
    (7, "Finn", "Köp", "10", "9.00", "SEK", None, "Notification"),
    (8, "Gun", "Köp", "10", "9.00", "SEK", None, "Notification"),
]


def frame(spark, rows=ROWS):
    data = [(n, "12/08/2025", "Acme AB", who, None, nature, "Acme B", isin, "11/08/2025", vol, price, cur, st)
            for n, who, nature, vol, price, cur, isin, st in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_conform_swedish_headers(spark):
    df = spark.createDataFrame([("2025-08-12", "Acme AB", "Anna", "Förvärv", "1 234,50", "SEK")],
                               "`Publiceringsdatum` string, `Emittent` string, `Person i ledande ställning` string, "
                               "`Karaktär` string, `Pris` string, `Valuta` string")
    r = conform_fi_trades(df).collect()[0]
    assert r["buyer"] == "Anna" and r["price"] == 1234.5 and str(r["pub_date"]) == "2025-08-12"


def test_dedupe_idempotent(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/fi_trades.parquet")
    once = deduped_buys(with_fi_keys(df))
    cols = [c for c in once.columns]
    twice = deduped_buys(once.select(*cols))
    assert once.count() == twice.count()
    assert set(r.line_no for r in once.select("line_no").collect()) == set(
        r.line_no for r in twice.select("line_no").collect())
