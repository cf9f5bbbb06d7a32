"""Exact round trips, approximation bounds and brute-force checks for jobs without
reference SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cotrade.functions.text import register_date
from cotrade.operators.fi import revision_changes
from cotrade.plans import fi_ingest, reports
from cotrade.sources import tables


def test_csv_round_trip_awkward_text(spark):
    # made-up values with commas, quotes, line breaks and non-ASCII text
    row = ("u,1", 'Say "hi"', "line\nbreak", "Å,Ö", "", None, "1,5", None, None, "10", "P", "x")
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in tables.US_TRADE_COLUMNS))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    tables.write_trades_csv(df, out)
    back = tables.read_trades_csv(spark, out, tables.US_TRADE_COLUMNS).collect()[0]
    assert tuple(back) == tuple(None if v == "" else v for v in row)
    empty = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    tables.write_trades_csv(df.limit(0), empty)
    header = [f for f in os.listdir(empty) if f.endswith(".csv")]
    assert header and open(os.path.join(empty, header[0])).readline().startswith("accession_url,buyer")


def test_revision_pairs_brute_force(spark, small_dir):
    df = tables.fi_trades(spark, small_dir)
    got = {(r.revision_line_no, r.original_line_no) for r in revision_changes(df).collect()}
    rows = df.select("line_no", "issuer", "pdmr", "isin", "instrument", "tx_date", "nature", "status",
                     register_date("pub_date").alias("pub")).collect()

    def st(r):
        return (r.status or "").strip().lower()

    want = set()
    for a in rows:
        if st(a) != "revised" or a.pub is None:
            continue
        for b in rows:
            if b.line_no != a.line_no and st(b) in ("notification", "history") and b.pub is not None \
                    and b.pub <= a.pub and all(getattr(a, k) == getattr(b, k) for k in
                                               ("issuer", "pdmr", "isin", "instrument", "tx_date", "nature")):
                want.add((a.line_no, b.line_no))
    assert got == want


def test_header_canonicalisation(spark):
    html = ("<table><tr><th>Publiceringsdatum</th><th>Person i ledande  ställning</th><th>Intrument type</th>"
            "<th>Närstående</th><th>Volymsenhet</th><th>Nature &amp; kind</th></tr></table>")
    pages = spark.createDataFrame([(1, html), (2, html)], "page_no bigint, html string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages.write.mode("overwrite").parquet(os.path.join(path, "register_pages.parquet"))
    out = {r.raw_header: (r.canonical, r.pages) for r in fi_ingest.canonicalize_register_headers(spark, path).collect()}
    assert out["Publiceringsdatum"] == ("pub_date", 2)
    assert out["Person i ledande  ställning"][0] == "buyer"
    assert out["Intrument type"][0] == "instrument_type"
    assert out["Närstående"][0] == "associated" and out["Volymsenhet"][0] == "unit"
    assert out["Nature &amp; kind"][0] == "nature & kind"


def test_flag_summary_consistent(spark, small_dir):
    summary = {r.market: r for r in reports.flag_summary(spark, small_dir).collect()}
    assert summary["US"].total_rows == tables.us_trades(spark, small_dir).count()
    assert 0 < summary["US"].flagged_groups <= summary["US"].flagged_rows
    assert summary["FI"].flagged_groups <= summary["FI"].flagged_rows <= summary["FI"].total_rows


def test_latest_days_and_spans(spark, small_dir):
    latest = fi_ingest.latest_publication_days(spark, small_dir, n=3).collect()
    assert [r.rank for r in latest] == [1, 2, 3]
    assert latest[0].pub_date > latest[1].pub_date > latest[2].pub_date
    spans = fi_ingest.page_date_spans(spark, small_dir).collect()
    assert all(r.dated_rows <= r.rows for r in spans)
    assert max(r.latest for r in spans if r.latest) == latest[0].pub_date


def test_register_html_round_trip(spark, small_dir):
    """Render every fi_trades row as a register table row (escaping &, < and >), group
    them 25 to a page, extract with the page scanner and compare with the source cells."""
    import re

    from cotrade.sources.register import scan_html_register

    cols = ["pub_date", "issuer", "pdmr", "position", "associated", "nature", "instrument",
            "instrument_type", "isin", "tx_date", "volume", "unit", "price", "currency", "status", "details"]
    heads = ["Publication date", "Issuer", "Person discharging managerial responsibilities", "Position",
             "Closely associated", "Nature of transaction", "Instrument name", "Instrument type", "ISIN",
             "Transaction date", "Volume", "Unit", "Price", "Currency", "Status", "Details"]
    src = tables.fi_trades(spark, small_dir)

    def esc(c):
        c = F.coalesce(F.col(c), F.lit(""))
        return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                         F.lit(">"), F.lit("&gt;"))

    tr = F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), esc(c), F.lit("</td>")) for c in cols], F.lit("</tr>"))
    rows = src.select((F.floor((F.col("line_no") - 1) / 25)).alias("page_no"), "line_no", tr.alias("tr"))
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in heads) + "</tr>"
    pages = rows.groupBy("page_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "tr"))).alias("rs")).select(
        F.col("page_no").cast("bigint").alias("page_no"),
        F.concat(F.lit(f"<html><body><table><thead>{head}</thead><tbody>"),
                 F.array_join(F.transform("rs", lambda r: r["tr"]), ""),
                 F.lit("</tbody></table></body></html>")).alias("html"))
    got = {(r.page_no, r.row_pos): r for r in scan_html_register(pages).collect()}

    def expect(v):
        if v is None:
            return None
        t = v.strip()
        if t == "":
            return None
        return t.replace(",", "") if re.fullmatch(r"\d{1,3}(,\d{3})+(\.\d+)?", t) else t

    source = sorted(src.collect(), key=lambda r: r.line_no)
    assert len(got) == len(source)
    positions = {}
    for r in source:
        page = (r.line_no - 1) // 25
        positions[page] = positions.get(page, 0) + 1
        out = got[(page, positions[page])]
        for c in cols:
            assert out[c] == expect(r[c]), (r.line_no, c, r[c], out[c])
