"""US ingest steps on hand-built landed responses (all content made up for the tests)."""

import datetime as dt
import gzip

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cotrade.plans import us_steps
from cotrade.plans.us_ingest import ingest_counts_of, ingest_us
from cotrade.sources import edgar_index as ix
from cotrade.sources import landing
from cotrade.sources import ownership as own
from cotrade.sources.landing import landed_view

BASE = ix.ARCHIVE_BASE
RESP = "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, body binary"

INDEX = (
    "Form Type   Company Name   CIK   Date Filed  File Name\n"
    "4       ACME & SONS INC     1234567  20250812  edgar/data/1234567/0001234567-25-000001.txt\n"
    "4/A     NORTH STAR CORP     7654321  20250812  edgar/data/7654321/0007654321-25-000002.txt\n"
    "4       OLD MILL CO         123456   20250812  edgar/data/123456/0000123456-25-000003.txt\n"
    "424B2   ACME & SONS INC     1234567  20250812  edgar/data/1234567/0001234567-25-000004.txt\n"
    "4       ACME & SONS INC     1234567  20250812  edgar/data/1234567/0001234567-25-000001.txt\n"
)

DOC = """<?xml version="1.0"?>
<ownershipDocument>
  <periodOfReport>2025-08-11</periodOfReport>
  <issuer><issuerName>Acme &amp; Sons Inc</issuerName><issuerTradingSymbol>ACME</issuerTradingSymbol></issuer>
  <reportingOwner>
    <reportingOwnerId><rptOwnerName>Northwind Capital LLC</rptOwnerName></reportingOwnerId>
    <reportingOwnerRelationship><isTenPercentOwner>true</isTenPercentOwner></reportingOwnerRelationship>
  </reportingOwner>
  <reportingOwner>
    <reportingOwnerId><rptOwnerName>Harbor Holdings</rptOwnerName></reportingOwnerId>
    <reportingOwnerRelationship><isTenPercentOwner>1</isTenPercentOwner></reportingOwnerRelationship>
  </reportingOwner>
  <nonDerivativeTable>
    <nonDerivativeTransaction>
      <transactionCoding><transactionCode>P</transactionCode></transactionCoding>
      <transactionAmounts>
        <transactionShares><value>500</value><footnoteId id="F2"/></transactionShares>
        <transactionPricePerShare><footnoteId id="F1"/></transactionPricePerShare>
      </transactionAmounts>
    </nonDerivativeTransaction>
    <nonDerivativeHolding><postTransactionAmounts><sharesOwnedFollowingTransaction><value>1</value></sharesOwnedFollowingTransaction></postTransactionAmounts></nonDerivativeHolding>
  </nonDerivativeTable>
  <derivativeTable><derivativeTransaction><transactionCoding><transactionCode>M</transactionCode></transactionCoding></derivativeTransaction></derivativeTable>
  <footnotes>
    <footnote id="F1">Prices ranged from <b>$10.00</b> to $10.50.</footnote>
    <footnote id="F2">Held by the fund &amp; its affiliates.</footnote>
  </footnotes>
  <remarks>Average of $99.00.</remarks>
</ownershipDocument>"""

DOC2 = DOC.replace("ACME", "NSTR").replace("Acme &amp; Sons Inc", "North Star Corp").replace(
    "<transactionPricePerShare><footnoteId id=\"F1\"/></transactionPricePerShare>",
    "<transactionPricePerShare><value>12.5</value></transactionPricePerShare>")


def folder(cik, acc):
    return f"{BASE}edgar/data/{cik}/{acc.replace('-', '')}"


def responses(spark):
    t = dt.datetime(2025, 8, 13, 6, 0)
    f1 = folder("1234567", "0001234567-25-000001")
    f2 = folder("7654321", "0007654321-25-000002")
    index_url = f"{BASE}edgar/daily-index/2025/QTR3/form.20250812.idx"
    rows = [
        (1, index_url, t, 200, "text/plain", gzip.compress(INDEX.encode("latin-1"))),
        (2, f"{f1}/form4.xml", t, 503, "text/html", b""),
        (3, f"{f1}/form4.xml", t + dt.timedelta(seconds=5), 200, "application/xml", DOC.encode()),
        (4, f"{f2}/form4.xml", t, 404, "text/html", b""),
        (5, f"{f2}/primary_doc.xml", t, 404, "text/html", b""),
        (6, f"{f2}/0007654321-25-000002-index.htm", t, 200, "text/html",
         (f'<a href="/Archives/edgar/data/7654321/x/view.xml">v</a><a href="other.XML">o</a>'
          f'<a href="doc.xml">d</a><a href=\'single.xml\'>s</a>').encode()),
        (7, f"{f2}/other.XML", t, 200, "text/xml", b"<otherDocument/>"),
        (8, f"{f2}/doc.xml", t, 200, "text/xml; charset=utf-8", DOC2.encode()),
        (9, f"{BASE}edgar/data/1/2/form4.xml", t, 200, "application/xml",
         b"<?xml version='1.0'?><ownershipDocument><issuer>"),
    ]
    return spark.createDataFrame(rows, RESP)


def landed(spark):
    return landed_view(responses(spark))


def test_index_lines(spark):
    lines = ix.scan_filing_index(ix.decode_index_payloads(landed(spark))).collect()
    assert [(r.form_type, r.cik, r.company_name) for r in lines] == [
        ("4", "1234567", "ACME & SONS INC"), ("4/A", "7654321", "NORTH STAR CORP"),
        ("4", "1234567", "ACME & SONS INC")]
    assert lines[0].date_filed == dt.date(2025, 8, 12)


def test_latest_index_days(spark):
    d = ix.decode_index_payloads(landed(spark))
    assert [tuple(r) for r in ix.latest_index_days(d, dt.date(2025, 8, 20), 3).collect()] == [(1, dt.date(2025, 8, 12))]
    assert ix.latest_index_days(d, dt.date(2025, 9, 20), 3).count() == 0


def test_documents(spark):
    docs = own.ownership_docs(landed(spark))
    head = {x.fetch_id: x for x in own.scan_ownership_docs(docs).collect()}
    assert head[9].corrupt and head[9].issuer_name is None
    assert head[3].issuer_name == "Acme & Sons Inc" and head[3].n_owners == 2 and head[3].n_transactions == 1
    assert head[3].period_of_report == dt.date(2025, 8, 11) and head[3].remarks == "Average of $99.00."
    tx = own.explode_transactions(docs).filter("fetch_id = 3").collect()
    assert [(t.code, t.shares, t.price, t.footnote_ids) for t in tx] == [("P", "500", None, ["F2", "F1"])]
    owners = own.explode_owners(docs).filter("fetch_id = 3").orderBy("owner_pos").collect()
    assert [(o.name, o.ten_pct, o.raw_flag) for o in owners] == [
        ("Northwind Capital LLC", True, "true"), ("Harbor Holdings", False, "1")]
    notes = {n.footnote_id: n.text for n in own.explode_footnotes(docs).filter("fetch_id = 3").collect()}
    assert notes == {"F1": "Prices ranged from $10.00 to $10.50.", "F2": "Held by the fund & its affiliates."}


def test_ingest_end_to_end(spark):
    r = landed(spark)
    rows = ingest_us(r, days=None).orderBy("ticker").collect()
    # ACME is listed twice in the index, so its kept row appears twice; only the
    # ten-percent owner (text 'true') is kept.
    assert [(x.ticker, x.buyer, x.price) for x in rows] == [
        ("ACME", "Northwind Capital LLC", "10.25"), ("ACME", "Northwind Capital LLC", "10.25"),
        ("NSTR", "Northwind Capital LLC", "12.5")]
    acme = rows[0]
    assert acme.trade_date == "2025-08-11" and acme.filing_date == "2025-08-12"
    assert acme.price_min_from_note == "10.0" and acme.issuer == "Acme & Sons Inc"
    assert acme.accession_url == f"{BASE}edgar/data/1234567/0001234567-25-000001"
    counts = {(c.level, c.day): (c.parsed, c.kept) for c in ingest_counts_of(r).collect()}
    assert counts[("day", dt.date(2025, 8, 12))] == (6, 3)
    assert counts[("total", None)] == (6, 3)
    assert ingest_us(r, days=1).count() == 3
    assert ingest_us(r, days=1, as_of=dt.date(2025, 9, 30)).count() == 0


def test_counts_agree_with_ingest(spark, small_dir):
    from cotrade.plans import us_ingest as ui

    total = [r for r in ui.ingest_counts(spark, small_dir).collect() if r.level == "total"][0]
    assert total.kept == ui.ingest_us_filings(spark, small_dir).count()
    assert total.parsed >= total.kept


def test_only_a_few_documents_are_held_parsed(monkeypatch):
    # made-up documents, one of them broken
    bodies = [f"<ownershipDocument><remarks>{i}</remarks></ownershipDocument>".encode() for i in range(25)] + [None, b"<broken"]
    held = []
    array = pa.array
    monkeypatch.setattr(landing, "PARSED_AT_ONCE", 4)
    monkeypatch.setattr(landing.pa, "array", lambda values, *kind: held.append(len(values)) or array(values, *kind))
    got = landing.parse_bodies(array(bodies, pa.binary())).to_pylist()
    assert [g and g["remarks"] for g in got] == [*map(str, range(25)), None, None] and got[-1]["corrupt"] and got[-2] is None
    assert max(held) == 4


def test_indexes_and_documents_share_a_python_worker(spark):
    assert landed(spark)._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_only_packed_indexes_reach_python_a_few_at_a_time(spark, monkeypatch):
    def batch_bytes(body: pa.Array) -> pa.Array:
        size = str(sum(len(b) for b in body.to_pylist() if b)).encode()
        return pa.array([size if b.is_valid else None for b in body], pa.binary())

    monkeypatch.setattr(landing, "gunzip_if_compressed", F.arrow_udf(batch_bytes, "binary"))
    # made-up bodies of 3 MB: six that start like an archive, one plain
    bodies = [b"\x1f\x8b" + bytes(3_000_000)] * 6 + [b"plain" * 600_000]
    rows = [(i, f"{BASE}form.{20250801 + i}.idx", None, 200, "text/plain", b) for i, b in enumerate(bodies)]
    texts = [r.index_text for r in landed_view(spark.createDataFrame(rows, RESP).coalesce(1)).orderBy("fetch_id").collect()]
    assert texts[6] == "plain" * 600_000
    assert max(map(int, texts[:6])) < 8_000_000


def test_only_whole_archives_are_unpacked(spark):
    # made-up bodies, one of them a cut archive
    packed = gzip.compress(b"text")
    rows = spark.createDataFrame([(b,) for b in (packed, b"plain", b"", None, packed[:-9])], "body binary")
    assert [r.b and bytes(r.b) for r in rows.select(ix.gunzip_if_compressed("body").alias("b")).collect()] == [b"text", b"plain", b"", None, None]


def test_notes_and_remarks_come_from_one_scan(spark, small_dir):
    found = us_steps.extract_note_prices(spark, small_dir)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.source for r in found.select("source").distinct().collect()} == {"footnote", "remarks"}
