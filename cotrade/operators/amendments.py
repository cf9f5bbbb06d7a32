"""Amended filings, the filings they correct, and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrade.functions.parties import us_party
from cotrade.sources.edgar_index import ARCHIVE_BASE
from cotrade.sources.tables import cut_lineage


def link_amendments(filings: DataFrame, base: str = ARCHIVE_BASE) -> DataFrame:
    """One row for each amended filing (form type 4/A), with the filing it corrects.

    filings: (txt_path, cik, form_type, date_filed, owners, transactions), the last two as parsed from the
    filing's document. An amendment corrects the filing of the same issuer, filed no later, that shares an owner
    and most transactions with it, by trade date and code; of several the latest. That may be an
    amendment itself; `original_url` is the last unamended form with shared transactions. All but
    the amendment's own columns are null if no such filing is known.

    added and removed are the transactions (date, code, shares, price) that only the amendment, or
    only the filing it corrects, reports; a corrected price shows as one of each."""
    terms = F.transform("transactions", lambda t: F.struct(t["tx_date"].alias("trade_date"), t["code"].alias("code"), t["shares"].alias("shares"), t["price"].alias("price")))
    # one filing may be listed several times
    once = filings.dropDuplicates(["txt_path"]).select(
        "txt_path", "cik", "form_type", "date_filed", terms.alias("terms"), F.transform("owners", lambda o: us_party(o["name"])).alias("parties"))
    once = cut_lineage(once, filings.sparkSession, "filings")
    amended = F.col("form_type") != "4"
    trades = once.select("txt_path", "cik", "form_type", "date_filed", "parties", F.explode(F.array_distinct(F.transform("terms", lambda t: F.struct("cik", t["trade_date"], t["code"])))).alias("trade"))
    trades = trades.select("txt_path", "form_type", "date_filed", "trade", F.explode(F.array_distinct("parties")).alias("party"))

    # filings meet by trade and owner, so an issuer with many filings pairs few of them
    later = trades.filter(amended).select(F.col("txt_path").alias("amendment"), F.col("date_filed").alias("filed"), "trade", "party")
    order = F.struct("date_filed", "txt_path")
    pairs = later.join(trades, ["trade", "party"]).filter(order < F.struct(F.col("filed").alias("date_filed"), F.col("amendment").alias("txt_path")))
    pairs = pairs.groupBy("amendment", "txt_path", "form_type", "date_filed").agg(F.count_distinct("trade").alias("shared"))
    best = F.struct("shared", "date_filed", "txt_path")
    chosen = pairs.groupBy("amendment").agg(F.max(best).alias("b"), F.max(F.when(~amended, best)).alias("o")).select(
        F.col("amendment").alias("txt_path"), F.col("b.txt_path").alias("corrected"), "b.shared", F.col("o.txt_path").alias("original"))

    before = once.select(F.col("txt_path").alias("corrected"), F.col("date_filed").alias("corrected_on"), F.col("terms").alias("old"))
    url = lambda c: F.concat(F.lit(base), F.regexp_replace(c, r"\.txt$", ""))
    return once.filter(amended).join(chosen, "txt_path", "left").join(before, "corrected", "left").select(
        url("txt_path").alias("amendment_url"), "cik", "date_filed", url("corrected").alias("corrects_url"), "corrected_on", url("original").alias("original_url"),
        "shared", F.array_except("terms", "old").alias("added"), F.array_except("old", "terms").alias("removed"))
