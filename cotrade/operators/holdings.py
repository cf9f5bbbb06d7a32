"""What insiders gained on shares they bought and later sold, first bought being first sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.functions.text import plain_decimal, strip_ws
from cotrade.operators.us import with_us_keys

#: Sums of shares are exact to nine decimals.
SHARES = "decimal(38,9)"


def exact_shares(c: str) -> Column:
    return F.when(plain_decimal(c) > 0, strip_ws(F.col(c)).try_cast(SHARES))


def realised_gains(trades: DataFrame) -> DataFrame:
    """(issuer, party, sold_shares, matched_shares, held_shares, unpriced_shares, gain) of every
    party with a sale in an issuer.

    Trades run by trade date, buys before sales within a day and lower prices first. A sale takes the
    earliest bought shares still held; what it sells beyond them is never matched. Rows equal in all
    columns count once; rows without issuer, buyer, valid trade date or shares are left out.

    All bought shares of a party stand in one line. What sales take from it is the running total of
    sales, held back wherever it would pass the shares bought so far. Cut at the ends of buys and of
    sales, the line falls into stretches with one buying and one selling price each."""
    own, line = ["issuer", "party"], W.partitionBy("issuer", "party")
    keyed = with_us_keys(trades.dropDuplicates(), "transaction").withColumn("_shares", exact_shares("shares"))
    kept = keyed.filter("_dir <> 'none' and issuer is not null and buyer is not null and _gdate is not null and _shares > 0")
    # trades of one day and price are alike
    days = kept.groupBy("issuer", F.col("_party").alias("party"), F.col("_gdate").alias("day"), (F.col("_dir") == "sell").alias("sale"), F.col("_price").alias("price")).agg(
        F.sum("_shares").cast(SHARES).alias("shares"))
    so_far = line.orderBy("day", "sale", F.asc_nulls_last("price")).rowsBetween(W.unboundedPreceding, W.currentRow)
    total = lambda sale: F.coalesce(F.sum(F.when(F.col("sale") == sale, F.col("shares"))).over(so_far), F.lit(0)).cast(SHARES)
    totals = days.withColumns({"bought": total(False), "sold": total(True)})
    excess = F.greatest(F.max(F.when(F.col("sale"), F.col("sold") - F.col("bought"))).over(so_far), F.lit(0).cast(SHARES))
    totals = totals.withColumn("taken", F.when(F.col("sale"), F.col("sold") - excess))
    before = F.coalesce(F.max("taken").over(so_far.rowsBetween(W.unboundedPreceding, -1)), F.lit(0).cast(SHARES))
    ends = totals.withColumn("end", F.when(~F.col("sale"), F.col("bought")).when(F.col("taken") > before, F.col("taken")))

    # down from the end of the line, the buy and the sale that a stretch belongs to are the latest seen
    back = line.orderBy(F.desc("end"), "sale")
    latest = lambda sale: F.last(F.when(F.col("sale") == sale, F.struct("price")), ignorenulls=True).over(back.rowsBetween(W.unboundedPreceding, W.currentRow))
    length = F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0).cast(SHARES))
    stretches = ends.filter("end is not null").select(*own, length.alias("shares"), latest(False).alias("buy"), latest(True).alias("sell"))
    gain = F.col("shares").cast("double") * (F.col("sell.price") - F.col("buy.price"))
    matched = stretches.filter("sell is not null and shares > 0").groupBy(*own).agg(
        F.sum("shares").alias("matched"), F.sum(F.when(gain.isNull(), F.col("shares"))).alias("unpriced"), F.sum(gain).alias("gain"))
    sums = days.groupBy(*own).agg(*[F.sum(F.when(F.col("sale") == sale, F.col("shares"))).alias(name) for sale, name in ((False, "bought"), (True, "sold"))])
    number = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    return sums.filter("sold is not null").join(matched, own, "left").select(
        *own, F.col("sold").cast("double").alias("sold_shares"), number(F.col("matched")).alias("matched_shares"),
        number(F.col("bought") - F.coalesce("matched", F.lit(0))).alias("held_shares"), number(F.col("unpriced")).alias("unpriced_shares"), "gain")
