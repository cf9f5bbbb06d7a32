"""FI ingest: landed register pages to the trade table of the latest publication days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotrade.functions.text import register_date
from cotrade.operators.fi import canonical_header_expr
from cotrade.plans.fi_flagging import flag_fi
from cotrade.sources import register as reg
from cotrade.sources import tables

INGEST_COLUMNS = ["page_no", "row_pos", "pub_date", "issuer", "pdmr", "position", "associated",
                  "nature", "instrument", "instrument_type", "isin", "tx_date", "volume", "unit",
                  "price", "currency", "status", "details"]


def with_pub(rows: DataFrame) -> DataFrame:
    """Publication date of scanned rows, parsed from the whole trimmed text."""
    return rows.withColumn("_pub", register_date("pub_date", first_token=False))


def latest_publication_dates(rows_with_pub: DataFrame, n: int = 1) -> DataFrame:
    """The n latest distinct publication dates (rank 1 newest) with their row counts.
    At most n rows."""
    counts = rows_with_pub.filter(F.col("_pub").isNotNull()).groupBy("_pub").agg(
        F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("_pub").desc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("_pub").desc()))
        .cast("int").alias("rank"),
        F.col("_pub").alias("pub_date"), "rows")


def scanned_rows(pages: DataFrame, materialize: bool = True) -> DataFrame:
    """Register rows with their parsed publication date. The page scan is the costly step
    and its rows are used twice (to find the latest dates, then to keep their rows), so
    they are written once to the shared work folder."""
    rows = with_pub(reg.scan_html_register(pages))
    return tables.cut_lineage(rows, pages.sparkSession, "register_rows") if materialize else rows


def ingest_fi(pages: DataFrame, days: int = 1, issuer: str | None = None,
              literal: bool = False, materialize: bool = True) -> DataFrame:
    """Register rows of the latest `days` publication dates (taken over all issuers
    before the issuer filter), optionally for issuers matching a case-insensitive
    pattern; publication date as ISO text; newest publication first."""
    rows = scanned_rows(pages, materialize).filter(F.col("_pub").isNotNull())
    latest = latest_publication_dates(rows, days).select(F.col("pub_date").alias("_pub"))
    # At most `days` rows by construction, so broadcasting it is safe.
    kept = rows.join(F.broadcast(latest), "_pub", "left_semi")
    if issuer is not None:
        kept = kept.filter(issuer_matches(F.col("issuer"), issuer, literal))
    return kept.withColumn("pub_date", F.date_format("_pub", "yyyy-MM-dd")).orderBy(
        F.col("_pub").desc(), "page_no", "row_pos").select(*INGEST_COLUMNS)


def issuer_matches(col, pattern: str, literal: bool = False):
    """Case-insensitive (Unicode) search of a pattern anywhere in the text; with literal
    the pattern is plain text."""
    if literal:
        return F.coalesce(F.instr(F.lower(col), pattern.lower()) > 0, F.lit(False))
    return F.coalesce(col.rlike("(?iu)" + pattern), F.lit(False))


def write_fi_trades(df: DataFrame, output_path: str) -> None:
    """Write the FI trade table as CSV, replacing earlier output. Part files follow the
    sort order of df (newest publication first); an empty table still gets a header."""
    tables.write_trades_csv(df, output_path)


# Jobs over the landed tables -----------------------------------------------------------

def scan_html_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.scan_html_register(tables.register_pages(spark, tables_dir))


def ingest_fi_register(spark: SparkSession, tables_dir: str, days: int = 1,
                       issuer: str | None = None, output_path: str | None = None) -> DataFrame:
    """The FI trade table of the latest publication days, written as CSV (replacing the
    folder's earlier content; default: a fresh folder in the shared work directory) and
    returned, newest publication first, as read back from that folder."""
    path = output_path or tables.new_work_path(spark, "fi_trades_csv")
    write_fi_trades(ingest_fi(tables.register_pages(spark, tables_dir), days, issuer), path)
    back = tables.read_trades_csv(spark, path, INGEST_COLUMNS).withColumns({
        "page_no": F.col("page_no").cast("bigint"), "row_pos": F.col("row_pos").cast("int")})
    return back.orderBy(F.col("pub_date").desc(), "page_no", "row_pos")


def ingest_and_flag_fi(spark: SparkSession, tables_dir: str, days: int | None = None,
                       **params) -> DataFrame:
    """Register pages to trades (days=None: every landed publication date), then
    revision dedupe and coordinated-buy flags."""
    pages = tables.register_pages(spark, tables_dir)
    if days is None:
        trades = scanned_rows(pages).filter(F.col("_pub").isNotNull()).withColumn(
            "pub_date", F.date_format("_pub", "yyyy-MM-dd")).select(*INGEST_COLUMNS)
    else:
        trades = ingest_fi(pages, days)
    # The page position identifies a register row; it orders revision ties.
    trades = trades.withColumn("line_no", F.shiftleft("page_no", 32) + F.col("row_pos")).drop("page_no", "row_pos")
    return flag_fi(trades, **params)


def canonicalize_register_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header text seen on the pages, its canonical column and the pages it is on."""
    h = reg.page_headers(tables.register_pages(spark, tables_dir))
    return h.groupBy("raw_header").agg(F.count_distinct("page_no").alias("pages")).select(
        "raw_header", canonical_header_expr(reg.clean_header_expr(F.col("raw_header"))).alias("canonical"),
        "pages")


def latest_publication_days(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    rows = with_pub(reg.scan_html_register(tables.register_pages(spark, tables_dir)))
    return latest_publication_dates(rows, n)


def page_date_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page: register rows, dated rows, distinct dates, earliest and latest.
    Pages without a register table appear with zeros and nulls."""
    pages = tables.register_pages(spark, tables_dir)
    rows = with_pub(reg.scan_html_register(pages))
    per_page = rows.groupBy("page_no").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_pub").alias("dated_rows"),
        F.count_distinct("_pub").alias("distinct_dates"),
        F.min("_pub").alias("earliest"), F.max("_pub").alias("latest"))
    return pages.select("page_no").join(per_page, "page_no", "left").select(
        "page_no", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("dated_rows", F.lit(0)).cast("bigint").alias("dated_rows"),
        F.coalesce("distinct_dates", F.lit(0)).cast("bigint").alias("distinct_dates"),
        "earliest", "latest")
