"""Landed pages of the Swedish insider register: table extraction and header mapping.

The register table is found and split with regular expressions on the JVM (tables, rows,
header and data cells), cell text is cleaned with built-in functions and HTML character
references are decoded by the HTML unescaper that ships with Spark. Nested tables are not
supported; register pages do not use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrade.functions.text import html_cell_text, html_unescape, strip_ws

TABLE_RE = r"(?is)<table\b[^>]*>(.*?)</table>"
ROW_RE = r"(?is)<tr\b[^>]*>(.*?)</tr>"
TH_RE = r"(?is)<th\b[^>]*>(.*?)</th>"
TD_RE = r"(?is)<td\b[^>]*>(.*?)</td>"
# A cell that is only a number written with thousands commas, e.g. 4,770 or 1,234.50.
THOUSANDS_NUMBER = r"^\d{1,3}(,\d{3})+(\.\d+)?$"

# English register headers (lower-cased) and the column each fills.
REGISTER_HEADERS = {
    "publication date": "pub_date",
    "issuer": "issuer",
    "person discharging managerial responsibilities": "pdmr",
    "position": "position",
    "closely associated": "associated",
    "nature of transaction": "nature",
    "instrument name": "instrument",
    "instrument type": "instrument_type",
    "intrument type": "instrument_type",
    "isin": "isin",
    "transaction date": "tx_date",
    "volume": "volume",
    "unit": "unit",
    "price": "price",
    "currency": "currency",
    "trading venue": "trading_venue",
    "status": "status",
    "details": "details",
}
SCAN_COLUMNS = ["pub_date", "issuer", "pdmr", "position", "associated", "nature", "instrument",
                "instrument_type", "isin", "tx_date", "volume", "unit", "price", "currency",
                "trading_venue", "status", "details"]


def _cells(fragment: Column, cell_re: str) -> Column:
    return F.transform(F.regexp_extract_all(fragment, F.lit(cell_re), 1), html_cell_text)


def _first_row_headers(table: Column) -> Column:
    return _cells(F.regexp_extract(table, ROW_RE, 1), TH_RE)


def register_table(html: Column) -> Column:
    """Body of the first table whose first header cell starts with 'publication date'
    (trimmed, any case), or null."""
    tables = F.regexp_extract_all(html, F.lit(TABLE_RE), 1)
    hits = F.filter(tables, lambda t: F.coalesce(
        F.lower(F.get(_first_row_headers(t), 0)).startswith("publication date"), F.lit(False)))
    return F.get(hits, 0)


def _clean_number(c: Column) -> Column:
    return F.when(c.rlike(THOUSANDS_NUMBER), F.replace(c, F.lit(","), F.lit(""))).otherwise(c)


def scan_html_register(pages: DataFrame) -> DataFrame:
    """One row per body row of each page's register table: page_no, row_pos (from 1) and
    the 17 register columns as cleaned text (absent headers give null)."""
    t = pages.select("page_no", register_table(F.col("html")).alias("_t")).filter(F.col("_t").isNotNull())
    t = t.select("page_no", F.transform(_first_row_headers(F.col("_t")), lambda h: F.lower(h)).alias("_h"),
                 F.filter(F.regexp_extract_all("_t", F.lit(ROW_RE), 1), lambda r: r.rlike(r"(?i)<td\b")).alias("_rows"))
    keys = F.transform("_h", lambda h: F.element_at(
        F.create_map(*[F.lit(x) for kv in REGISTER_HEADERS.items() for x in kv]), h))
    rows = t.select("page_no", keys.alias("_k"), F.posexplode("_rows").alias("_pos", "_row"))
    rows = rows.select("page_no", (F.col("_pos") + 1).cast("int").alias("row_pos"), "_k",
                       F.transform(_cells(F.col("_row"), TD_RE), _clean_number).alias("_c"))

    def cell(name: str) -> Column:
        i = F.array_position("_k", F.lit(name)).cast("int")
        return F.when(i > 0, F.try_element_at("_c", i))

    return rows.select("page_no", "row_pos", *[cell(c).alias(c) for c in SCAN_COLUMNS])


def page_headers(pages: DataFrame) -> DataFrame:
    """(page_no, raw_header) for the th cells of the first row of every table on every page."""
    tables = pages.select("page_no", F.explode(F.regexp_extract_all("html", F.lit(TABLE_RE), 1)).alias("_t"))
    return tables.select(
        "page_no",
        F.explode(F.regexp_extract_all(F.regexp_extract("_t", ROW_RE, 1), F.lit(TH_RE), 1)).alias("raw_header"))


def clean_header_expr(raw: Column) -> Column:
    """Entities decoded, whitespace runs to one space, trimmed, lower-cased, dashes to '-'."""
    t = F.regexp_replace(html_unescape(F.regexp_replace(raw, r"<[^>]*>", "")), r"(?U)\s+", " ")
    return F.translate(F.lower(strip_ws(t)), "–—", "--")
