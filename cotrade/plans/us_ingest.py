"""US ingest: landed daily indexes and ownership documents to the 12-column trade table.

Plan shape: the responses table is scanned once into the landed view (payloads decoded,
documents parsed where they lie, bodies dropped) and written to the shared work folder.
From there the index texts are split into filing lines (small); documents are resolved per
filing on URL metadata only; the parsed documents meet the resolved filing lines in one
join on fetch_id; transaction x owner expansion, filters and the projection are narrow
steps after that join. No raw body is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.operators import filings as fl
from cotrade.operators.us import parse_code_list
from cotrade.plans.us_flagging import DEFAULTS as FLAG_DEFAULTS
from cotrade.plans.us_flagging import flag_us
from cotrade.sources import edgar_index as ix
from cotrade.sources import ownership as own
from cotrade.sources import tables
from cotrade.sources.landing import landed_view

CONTEXT = ["txt_path", "date_filed", "index_day", "xml_url"]


def landed(spark: SparkSession, tables_dir: str, materialize: bool = True,
           kinds: tuple[str, ...] | None = None, parse: bool = True) -> DataFrame:
    """The landed view of the responses table (optionally only some kinds, or without
    parsing documents); with materialize it is written once to the shared work folder,
    so the several steps reading it share one scan of the bodies."""
    view = landed_view(tables.responses(spark, tables_dir), kinds, parse)
    return tables.cut_lineage(view, spark, "landed") if materialize else view


def latest_listings(lines: DataFrame, view: DataFrame) -> DataFrame:
    """Of the lines that several fetches of one daily index give for a filing, those of the
    latest fetch; a filing that one fetch lists twice stays listed twice."""
    fetches = view.filter(F.col("kind") == "index").select("fetch_id", F.struct("fetched_at", "fetch_id").alias("_at"))
    lines = lines.join(fetches, "fetch_id")
    latest = lines.groupBy("index_day", "txt_path").agg(F.max("_at")["fetch_id"].alias("fetch_id"))
    return lines.drop("_at").join(latest, ["index_day", "txt_path", "fetch_id"], "left_semi")


def chosen_days(view: DataFrame, days: int | None = None, as_of=None) -> DataFrame:
    """index_day: the latest `days` days with an index, or all of them."""
    decoded = ix.decode_index_payloads(view)
    if days is None:
        return ix.available_index_days(decoded).select(F.col("day").alias("index_day"))
    if as_of is None:
        as_of = ix.available_index_days(decoded).select(F.max("day")).scalar()
    return ix.latest_index_days(decoded, as_of, days).select(F.col("day").alias("index_day"))


def chosen_filing_lines(view: DataFrame, days: int | None = 1, as_of=None) -> DataFrame:
    """Filing lines of the latest `days` available index days ending on as_of (default:
    the latest landed index day); days=None keeps every landed index day."""
    decoded = ix.decode_index_payloads(view)
    lines = latest_listings(ix.scan_filing_index(decoded), view)
    if days is None:
        return lines
    # At most `days` rows by construction, so broadcasting it is safe.
    return lines.join(F.broadcast(chosen_days(view, days, as_of)), "index_day", "left_semi")


def filing_pairs(view: DataFrame, days: int | None = 1, as_of=None) -> DataFrame:
    """All transaction x owner pairs of the chosen filings, with filing context; a filing
    listed twice gives its pairs twice."""
    lines = chosen_filing_lines(view, days, as_of)
    resolved = fl.resolve_filing_docs(lines, view)
    per_line = lines.select("txt_path", "date_filed", "index_day").join(resolved, "txt_path").select(
        *CONTEXT, "fetch_id")
    docs = own.ownership_docs(view).join(per_line, "fetch_id")
    return fl.transaction_rows(docs, carry=CONTEXT)


def keep_filters(pairs: DataFrame, codes: str = "P,C", ten_pct_only: bool = True,
                 keep_otc: bool = False, drop_individuals: bool = True) -> DataFrame:
    """Listed ticker, ten-percent owner, not an individual, allowed code."""
    return pairs.filter(fl.keep_condition(parse_code_list(codes), ten_pct_only, keep_otc, drop_individuals))


def ingest_us(view: DataFrame, days: int | None = 1, as_of=None, codes: str = "P,C",
              ten_pct_only: bool = True, keep_otc: bool = False,
              drop_individuals: bool = True) -> DataFrame:
    pairs = filing_pairs(view, days, as_of)
    return fl.project_us_trades(keep_filters(pairs, codes, ten_pct_only, keep_otc, drop_individuals))


def ingest_counts_of(view: DataFrame, days: int | None = None, as_of=None, codes: str = "P,C",
                     ten_pct_only: bool = True, keep_otc: bool = False,
                     drop_individuals: bool = True) -> DataFrame:
    """Parsed and kept transaction x owner rows per index day, plus a total row.

    One aggregation counts both (the keep rule is a boolean column); every chosen index
    day appears, with zeros when it yielded nothing."""
    kept = fl.keep_condition(parse_code_list(codes), ten_pct_only, keep_otc, drop_individuals)
    per_day = filing_pairs(view, days, as_of).groupBy("index_day").agg(
        F.count(F.lit(1)).alias("parsed"), F.count_if(kept).alias("kept"))
    full = chosen_days(view, days, as_of).join(per_day, "index_day", "left").select(
        F.col("index_day").alias("day"),
        F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"))
    # a row without a day gives a total where there are no days
    return full.union(view.sparkSession.sql("select date(null), 0L, 0L")).rollup("day").agg(F.sum("parsed").cast("bigint").alias("parsed"),
                                  F.sum("kept").cast("bigint").alias("kept"),
                                  F.grouping("day").alias("_g")).filter("_g = 1 or day is not null").select(
        F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.lit("day")).alias("level"),
        "day", "parsed", "kept")


NOTE_OUTCOMES = ("priced", "range", "average", "first", "unrecovered")


def note_coverage(docs: DataFrame) -> DataFrame:
    """Outcome of every non-derivative transaction's price: priced as reported, recovered
    by the range / average / first-number rule, or unrecovered. Always five rows."""
    tx = fl.backfill_prices(docs)
    outcome = F.when(~F.col("price_blank"), F.lit("priced")).otherwise(
        F.coalesce(F.col("note_rule"), F.lit("unrecovered")))
    counts = tx.agg(*[F.count_if(outcome == o).alias(o) for o in NOTE_OUTCOMES])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("bigint").alias("transactions"))
        for o in NOTE_OUTCOMES])))


# Jobs over the landed tables -----------------------------------------------------------

def ingest_us_filings(spark: SparkSession, tables_dir: str, days: int | None = None, as_of=None,
                      **filters) -> DataFrame:
    """The 12-column US trade table built from the landed responses (days=None: all
    landed index days)."""
    return ingest_us(landed(spark, tables_dir), days, as_of, **filters)


def ingest_and_flag_us(spark: SparkSession, tables_dir: str, days: int | None = None, **params) -> DataFrame:
    """Ingest, then coordinated-buy flags on every trade row."""
    trades = tables.cut_lineage(ingest_us(landed(spark, tables_dir), days), spark, "us_trades")
    return flag_us(trades, **{**FLAG_DEFAULTS, **params})


def ingest_counts(spark: SparkSession, tables_dir: str, days: int | None = None) -> DataFrame:
    return ingest_counts_of(landed(spark, tables_dir), days)


def note_price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return note_coverage(own.ownership_docs(landed(spark, tables_dir, materialize=False, kinds=("document",))))
