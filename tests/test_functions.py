"""Golden cases for the column expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cotrade.functions.parties import fi_party, owner_class, us_party
from cotrade.functions.prices import note_price
from cotrade.functions.text import leading_iso_date, locale_number, plain_decimal, register_date


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("text,price,lo,hi,rule", [
    ("A weighted average price of $1,234.56.", 1234.56, None, None, "average"),
    ("Weighted average price of $10.40, from $10.00 to $10.50.", 10.25, 10.0, 10.5, "range"),
    ("Under a Rule 10b5-1 plan at $7.25.", 10.0, None, None, "first"),
    ("$1234.50 per share", 123.0, None, None, "first"),
    ("No consideration.", None, None, None, None),
    ("Prices ranged from $38.28 to $38.67, inclusive.", 38.475, 38.28, 38.67, "range"),
    ("Weighted average purchase price of $5.10", 5.1, None, None, "average"),
    ("from $ 5 to $6", 5.5, 5.0, 6.0, "range"),
    ("from $$5 to $ $6", 5.0, None, None, "first"),
    ("at 4, from 1,000.5 TO 2,000", 1500.25, 1000.5, 2000.0, "range"),
    (None, None, None, None, None),
])
def test_note_price_rules(spark, text, price, lo, hi, rule):
    r = one_col(spark, [text], note_price)[0]
    got = (None, None, None, None) if r is None else (r["price"], r["price_min"], r["price_max"], r["rule"])
    assert got[0] == pytest.approx(price) if price is not None else got[0] is None
    assert (got[1], got[2], got[3]) == (lo, hi, rule)


def test_locale_numbers(spark):
    vals = ["1 234,50", "12,5", "-3.5 SEK", "n/a", "1,234", "1,234.56", "1.234,56", None, "1 234,50", ""]
    assert one_col(spark, vals, locale_number) == [1234.5, 12.5, -3.5, None, 1.234, 1.234, 1.234, None, 1234.5, None]


def test_register_dates(spark):
    vals = ["12/08/2025", "2025-08-12", "12-08-2025", "31/02/2025", "", None, "12/08/2025 10:31",
            " 1/8/2025 ", "0012/08/2025", "2025-08-12x"]
    want = [dt.date(2025, 8, 12)] * 3 + [None, None, None, dt.date(2025, 8, 12), dt.date(2025, 8, 1), None, None]
    assert one_col(spark, vals, register_date) == want
    whole = one_col(spark, ["12/08/2025 10:31", "12/08/2025"], lambda c: register_date(c, first_token=False))
    assert whole == [None, dt.date(2025, 8, 12)]


def test_us_dates_and_decimals(spark):
    assert one_col(spark, ["2025-08-12-05:00", " 2025-08-12", "2025-8-1", "2025-02-30", None], leading_iso_date) == [
        dt.date(2025, 8, 12), dt.date(2025, 8, 12), None, None, None]
    assert one_col(spark, ["21.27", " 24.8125 ", "0", "nan", "inf", "", "1.5d", "n/a", "12,50", "1e3", "-2", None],
                   plain_decimal) == [21.27, 24.8125, 0.0, None, None, None, None, None, None, 1000.0, -2.0, None]


def test_owner_classes(spark):
    names = ["Acme Holdings", "Northwind Capital LLC", "SMITH JOHN A", "Smith John", "John Q. Public",
             "Blue Harbor", "Smith John A", "SMITH JOHN", "Acme L.P.", "Acme L.P.x", "Acme Inc.", None]
    want = ["corporate", "corporate", "corporate", "individual", "individual", "individual",
            "neither", "neither", "neither", "corporate", "corporate", None]
    assert one_col(spark, names, owner_class) == want


def test_party_keys(spark):
    assert one_col(spark, [" a llc ", "A LLC", None], us_party) == ["A LLC", "A LLC", "NAN"]
    df = spark.createDataFrame([(" anna ", None), ("Anna", ""), (None, " bolag ab"), ("Bo", "  ")],
                               "pdmr string, associated string")
    got = [r[0] for r in df.select(fi_party("pdmr", "associated")).collect()]
    assert got == ["ANNA", "ANNA", " / BOLAG AB", "BO / "]
