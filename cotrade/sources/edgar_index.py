"""Daily form indexes of the US filings archive: decoding, line parsing, day selection."""

from __future__ import annotations

import datetime as dt
import gzip
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cotrade.functions.text import strip_ws
from cotrade.shipping import ship_by_value

ARCHIVE_BASE = "https://filings.example.gov/Archives/"

ship_by_value(__name__)
INDEX_URL_DAY = r"form\.(\d{8})\.idx$"
# What the fields of a Form 4 line look like; two or more spaces stand between fields.
FORM4_TYPE = r"^4(/\w+)?$"
CIK = r"^\d{7,10}$"
FILED = r"^\d{8}$"
FILING_PATH = r"^edgar/data/\d+/\d{10}-\d{2}-\d{6}\.txt$"
GZIP_MAGIC = b"\x1f\x8b"


def _gunzip_one(b):
    if b is None or not b.startswith(GZIP_MAGIC):
        return b
    try:
        return gzip.decompress(b)
    except (OSError, EOFError, zlib.error):
        return None


@F.arrow_udf(T.BinaryType())
def gunzip_if_compressed(body: pa.Array) -> pa.Array:
    """Gunzip bodies that start with the gzip magic bytes 1F 8B; others pass unchanged.
    A damaged archive gives null."""
    return pa.array((_gunzip_one(b.as_py()) for b in body), pa.binary())


def index_manifest(spark: SparkSession, start: dt.date, end: dt.date,
                   base: str = ARCHIVE_BASE) -> DataFrame:
    """One row per calendar day from start to end inclusive, with its daily-index URL."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day"))
    return days.select(
        "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.format_string(base + "edgar/daily-index/%d/QTR%d/form.%s.idx",
                        F.year("day"), F.quarter("day"),
                        F.date_format("day", "yyyyMMdd")).alias("url"),
    )


def decode_index_payloads(view: DataFrame) -> DataFrame:
    """fetch_id, url, day (from the file name) and the Latin-1 text of each daily index
    fetch with status 200 (repeated fetches kept). `view` is the landed view of the
    responses (cotrade.sources.landing), where the body was gunzipped when it started
    with 1F 8B and decoded once."""
    idx = view.filter((F.col("kind") == "index") & (F.col("status") == 200))
    return idx.select(
        "fetch_id", "url",
        F.try_to_date(F.regexp_extract("url", INDEX_URL_DAY, 1), "yyyyMMdd").alias("day"),
        F.col("index_text").alias("text"),
    )


def scan_filing_index(decoded: DataFrame) -> DataFrame:
    """Form 4 filing references, one per matching index line (repeats kept).

    The first field is the form type, the last three are CIK, filing date and path, and
    whatever lies between them is the company name."""
    lines = decoded.select("fetch_id", "day", F.explode(F.split("text", "\n")).alias("line")).withColumn("line", F.regexp_replace("line", r"\s+$", ""))
    fields = lines.select("fetch_id", "day", "line", F.split("line", " {2,}").alias("f"))

    def last(k: int):
        return F.get("f", F.size("f") - k)

    wanted = fields.filter((F.size("f") >= 5) & F.get("f", F.lit(0)).rlike(FORM4_TYPE) & last(3).rlike(CIK)
                           & last(2).rlike(FILED) & last(1).rlike(FILING_PATH))
    return wanted.select(
        "fetch_id",
        last(3).alias("cik"),
        # as it stands in the line, with its own spaces
        strip_ws(F.regexp_extract("line", r"(?s)^\S+(.*?)(?: {2,}\S+){3}$", 1)).alias("company_name"),
        F.get("f", F.lit(0)).alias("form_type"),
        F.try_to_date(last(2), "yyyyMMdd").alias("date_filed"),
        last(1).alias("txt_path"),
        F.col("day").alias("index_day"),
    )


def available_index_days(decoded: DataFrame) -> DataFrame:
    """Days that have a daily index with a non-empty body."""
    return (
        decoded.filter(F.col("text").isNotNull() & (F.length("text") > 0) & F.col("day").isNotNull())
        .select("day").distinct()
    )


def latest_index_days(decoded: DataFrame, as_of, n: int = 1, lookback: int = 14) -> DataFrame:
    """The latest n available days among the `lookback` calendar days ending on as_of,
    oldest first (ordinal 1). as_of may be a date or a Column; the result has at most
    n rows, so it can be broadcast safely."""
    as_of_c = F.lit(as_of) if not hasattr(as_of, "_jc") else as_of
    days = available_index_days(decoded).filter(
        F.col("day").between(F.date_sub(as_of_c, lookback - 1), as_of_c))
    latest = days.orderBy(F.col("day").desc()).limit(n)
    return latest.select(
        F.row_number().over(Window.orderBy("day")).cast("int").alias("ordinal"), "day")
