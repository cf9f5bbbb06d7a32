"""Rows, columns and documents that must not get lost."""

from cotrade.functions.parties import owner_class
from cotrade.sources.edgar_index import scan_filing_index
from cotrade.sources.ownership import parse_ownership_xml
from cotrade.sources.tables import US_TRADE_COLUMNS, guard_output, new_work_path, write_trades_csv

import pytest


def test_documents_in_bad_encodings_are_corrupt():
    # made-up documents
    assert parse_ownership_xml(b"<ownershipDocument><remarks>caf\xe9</remarks></ownershipDocument>") == {"corrupt": True}
    assert parse_ownership_xml(b'<?xml version="1.0" encoding="no-such"?><ownershipDocument/>') == {"corrupt": True}


def test_index_line_with_a_control_character_is_kept(spark):
    line = "4  ACME\x85 NORTH  0001234567  20250602  edgar/data/1234567/0001234567-25-000001.txt  "
    decoded = spark.createDataFrame([(1, line)], "fetch_id long, text string").selectExpr("fetch_id", "'u' url", "date'2025-06-02' day", "text")
    assert [r.company_name for r in scan_filing_index(decoded).collect()] == ["ACME\x85 NORTH"]


def test_owner_classes(spark):
    names = {"Acme Inc.": "corporate", "John Q. Public": "individual", "Smith John A": "neither", "SMITH JOHN A": "corporate", "Acme L.P.": "neither"}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r.n: r.c for r in df.select("n", owner_class("n").alias("c")).collect()} == names


def test_output_may_not_lie_in_or_around_an_input(spark):
    for out in ("file:/data/x", "/data/x/y", "/data"):
        with pytest.raises(ValueError):
            guard_output(spark, out, "/data/x/")
    guard_output(spark, "/data/xy", "/data/x")


def test_company_names_keep_their_spaces(spark):
    line = "4/A       ACME   CORP    X      1234567   20250602    edgar/data/1234567/0001234567-25-000001.txt"
    decoded = spark.createDataFrame([(1, line + "\n4  1234567  20250602  edgar/data/1234567/0001234567-25-000001.txt")], "fetch_id long, text string")
    decoded = decoded.selectExpr("fetch_id", "'u' url", "date'2025-06-02' day", "text")
    assert [(r.company_name, r.form_type) for r in scan_filing_index(decoded).collect()] == [("ACME   CORP    X", "4/A")]
