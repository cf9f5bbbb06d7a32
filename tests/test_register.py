"""Register page extraction on hand-built pages (content made up for the tests)."""

from cotrade.plans.fi_ingest import ingest_fi
from cotrade.sources.register import scan_html_register

HEAD = ["Publication date", "Issuer", "Person discharging managerial responsibilities", "Position",
        "Closely associated", "Nature of transaction", "Instrument name", "Intrument type", "ISIN",
        "Transaction date", "Volume", "Unit", "Price", "Currency", "Trading venue", "Status", "Details"]


def page(rows, head=HEAD):
    th = "".join(f"<th>{h}</th>" for h in head)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return ("<html><body><table class='search'><tr><th>Search</th></tr><tr><td>All</td></tr></table>"
            f"<table><thead><tr>{th}</tr></thead><tbody>{body}</tbody></table></body></html>")


def row(pub, issuer, who, price="1,234.50", vol="4,770"):
    return [pub, issuer, who, "CEO", "", "Acquisition", "Acme B", "Share", "SE0001", "11/08/2025",
            vol, "Quantity", price, "SEK", "NASDAQ", "Notification", " long &amp; text "]


def pages(spark):
    p1 = page([row("12/08/2025", "Acme AB", "Anna &Ouml;berg"), row("12/08/2025", "Beta AB", "Bo"),
               row("11/08/2025", "Acme AB", "Cia", price="50.01", vol="1234")])
    p2 = page([row("11/08/2025", "Gamma AB", "Dan"), row("08/08/2025", "Quiet AB", "Eva"),
               row("07/08/2025", "Acme AB", "Finn")])
    sv = page([row("2025-08-12", "Acme AB", "Gun")], head=["Publiceringsdatum"] + HEAD[1:])
    err = "<html><body><p>Error</p></body></html>"
    return spark.createDataFrame([(1, p1), (2, p2), (3, sv), (4, err)], "page_no bigint, html string")


def test_scan_cells(spark):
    rows = scan_html_register(pages(spark)).orderBy("page_no", "row_pos").collect()
    assert len(rows) == 6
    first = rows[0]
    assert first.pdmr == "Anna Öberg" and first.price == "1234.50" and first.volume == "4770"
    assert first.associated is None and first.details == "long & text" and first.instrument_type == "Share"
    assert rows[2].price == "50.01" and rows[2].row_pos == 3


def test_latest_days_before_issuer_filter(spark):
    p = pages(spark)
    assert ingest_fi(p, days=3).count() == 5
    one = ingest_fi(p, days=1).collect()
    assert [r.pub_date for r in one] == ["2025-08-12", "2025-08-12"]
    assert ingest_fi(p, days=1, issuer="quiet").count() == 0
    assert [r.issuer for r in ingest_fi(p, days=3, issuer="ACME").collect()] == ["Acme AB", "Acme AB"]
    out = ingest_fi(p, days=3).collect()
    assert [r.pub_date for r in out] == sorted([r.pub_date for r in out], reverse=True)
