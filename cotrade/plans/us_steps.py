"""Single steps of the US ingest, each runnable on its own over the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.functions.prices import note_price
from cotrade.operators import filings as fl
from cotrade.plans.us_ingest import CONTEXT, filing_pairs, keep_filters, landed
from cotrade.sources import edgar_index as ix
from cotrade.sources import ownership as own
from cotrade.sources import tables


def _index_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed(spark, tables_dir, materialize=False, kinds=("index",), parse=False)


def decode_index_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every daily form index fetch (gunzipped when compressed, Latin-1)."""
    d = ix.decode_index_payloads(_index_view(spark, tables_dir))
    return d.select("fetch_id", "url", "day", "text")


def scan_filing_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form 4 filing references from every line of every decoded daily index."""
    lines = ix.scan_filing_index(ix.decode_index_payloads(_index_view(spark, tables_dir)))
    return lines.drop("index_day")


def latest_index_days(spark: SparkSession, tables_dir: str, as_of=None, n: int = 1,
                      lookback: int = 14) -> DataFrame:
    """Latest n available index days in the lookback window ending on as_of (default: the
    latest landed index day)."""
    decoded = ix.decode_index_payloads(_index_view(spark, tables_dir))
    if as_of is None:
        as_of = ix.available_index_days(decoded).select(F.max("day")).scalar()
    return ix.latest_index_days(decoded, as_of, n, lookback)


def filing_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    refs = ix.scan_filing_index(ix.decode_index_payloads(_index_view(spark, tables_dir)))
    return fl.filing_urls(refs)


def extract_xml_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.extract_xml_links(landed(spark, tables_dir, materialize=False, kinds=("index_page",), parse=False))


def accept_xml_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return own.accept_xml_responses(landed(spark, tables_dir, materialize=False, kinds=("document",),
                                           parse=False)).select(
        "fetch_id", "url", "accepted", "is_ownership")


def resolve_filing_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = landed(spark, tables_dir, parse=False)
    return fl.resolve_filing_docs(ix.scan_filing_index(ix.decode_index_payloads(view)), view)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return own.ownership_docs(landed(spark, tables_dir, materialize=False, kinds=("document",)))


def scan_ownership_docs(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Header row per accepted ownership document; corrupt ones flagged and also written,
    with fetch_id and url, to a quarantine table (default: a fresh folder in the shared
    work directory)."""
    scanned = own.scan_ownership_docs(own.ownership_docs(landed(spark, tables_dir, kinds=("document",))))
    path = quarantine_path or tables.new_work_path(spark, "quarantine")
    scanned.filter(F.col("corrupt")).select("fetch_id", "url").write.mode("overwrite").parquet(path)
    return scanned


def explode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return own.explode_transactions(_docs(spark, tables_dir))


def explode_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return own.explode_owners(_docs(spark, tables_dir))


def explode_footnotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return own.explode_footnotes(_docs(spark, tables_dir))


def extract_note_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note price of every footnote and every non-null remarks text."""
    docs = own.well_formed(_docs(spark, tables_dir))
    text = lambda source, note_id, text: F.struct(F.lit(source).alias("source"), note_id.cast("string").alias("footnote_id"), text.alias("text"))
    notes = F.transform("footnotes", lambda f: text("footnote", f["footnote_id"], f["text"]))
    remarks = F.filter(F.array(text("remarks", F.lit(None), F.col("remarks"))), lambda r: r["text"].isNotNull())
    texts = docs.select("fetch_id", F.inline(F.concat(notes, remarks)))
    return texts.select("fetch_id", "source", "footnote_id", F.inline(F.array(note_price("text"))))


def backfill_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.backfill_prices(_docs(spark, tables_dir)).select(
        "fetch_id", "tx_pos", "price", "price_from_note", "price_min_from_note", "price_max_from_note")


def attribute_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.attribute_transactions(_docs(spark, tables_dir))


def filter_ten_percent_owners(spark: SparkSession, tables_dir: str, required: bool = True) -> DataFrame:
    pairs = fl.attribute_transactions(_docs(spark, tables_dir))
    return fl.filter_ten_percent_owners(pairs, required).select("fetch_id", "tx_pos", "owner_pos", "owner_name")


def attach_filing_context(spark: SparkSession, tables_dir: str, days: int | None = None) -> DataFrame:
    """Every parsed transaction x owner pair of the resolved filings with the filing's
    issuer, ticker, period of report, filing date, accession URL and document URL."""
    pairs = filing_pairs(landed(spark, tables_dir), days)
    return pairs.select(
        *CONTEXT, "fetch_id", "tx_pos", "owner_pos", "owner_name", "ten_pct", "code", "tx_date",
        "shares", "price",
        F.col("issuer_name").alias("issuer"), "ticker",
        F.try_to_date("period_raw", "yyyy-MM-dd").alias("period_of_report"),
        F.concat(F.lit(ix.ARCHIVE_BASE), F.regexp_replace("txt_path", r"\.txt$", "")).alias("accession_url"),
    )


def project_us_trades(spark: SparkSession, tables_dir: str, days: int | None = None) -> DataFrame:
    """The 12-column rows of kept pairs (default filters) over all landed index days."""
    pairs = filing_pairs(landed(spark, tables_dir), days)
    return fl.project_us_trades(keep_filters(pairs))
