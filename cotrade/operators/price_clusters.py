"""The largest set of insiders who bought at nearly the same price, within a larger group of buys.

A price p starts a cluster: all prices from p up to where they are too far above it. So each
purchase belongs to the clusters of a range of starting prices, and a sweep over the prices, with
running sums of ranges that begin and end, counts the buyers and purchases of every cluster. No
purchases are paired, and what is swept is one row for each price and not for each purchase."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: x + STEP * |x| is the next double after x.
STEP = 2.0**-53 * (1 + 2.0**-52)


def reach(price: Column, abs_tol: float, pct_tol: float) -> Column:
    """The largest double q for which q - price is within either tolerance, all in doubles."""
    room = F.greatest(F.lit(abs_tol), F.lit(pct_tol) * F.abs(price))
    # rounding moves the end by a step or two at most; the largest that fits comes last
    steps = [price + room]
    for _ in range(3):
        steps = [steps[0] - F.lit(STEP) * F.abs(steps[0]), *steps, steps[-1] + F.lit(STEP) * F.abs(steps[-1])]
    return reduce(lambda best, q: F.when(q - price <= room, q).otherwise(best), steps, price)


def tight_clusters(buys: DataFrame, keys: list[str], abs_tol: float = 0.02, pct_tol: float = 0.003, min_parties: int = 2,
                   party: str = "_party", price: str = "_price") -> DataFrame:
    """(keys, low_price, high_price, parties, rows, left_out) of each group's best cluster: most
    parties, then most rows, then lowest price. Groups where it has fewer than min_parties are left out,
    as are rows without a price or with a null key. left_out counts the priced rows outside."""
    paid = buys.select(*keys, F.col(party).alias("party"), F.col(price).alias("price")).dropna(subset=[*keys, "price"])
    paid = paid.groupBy(*keys, "party", "price").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.lag("price").over(W.partitionBy(*keys, "party").orderBy("price"))
    paid = paid.withColumn("earlier", earlier)

    # the lowest price whose cluster reaches a price: down from the highest, the lowest start so far
    prices = paid.groupBy(*keys, "price").agg(F.sum("rows").alias("rows"))
    marks = F.array(F.struct(reach(F.col("price"), abs_tol, pct_tol).alias("at"), F.lit(1).alias("starts"), "price", "rows"),
                    F.struct(F.col("price").alias("at"), F.lit(0).alias("starts"), "price", "rows"))
    down = W.partitionBy(*keys).orderBy(F.desc("at"), F.desc("starts")).rowsBetween(W.unboundedPreceding, W.currentRow)
    starts = prices.select(*keys, F.inline(marks)).withColumn("start", F.min(F.when(F.col("starts") == 1, F.col("price"))).over(down))
    starts = starts.filter("starts = 0").select(*keys, "price", "rows", "start")

    # ranges begin before a price is read (0) or after it (2), and end after it
    def change(at: Column, when: Column | int, parties: int, rows: Column, highest: Column) -> Column:
        when = F.lit(when) if isinstance(when, int) else when
        return F.struct(at.alias("at"), when.alias("turn"), F.lit(parties).cast("long").alias("parties"), rows.cast("long").alias("rows"), highest.cast("double").alias("highest"))

    none, at_price, start = F.lit(None), F.col("price"), F.col("start")
    by_row = starts.select(*keys, F.inline(F.array(
        change(start, 0, 0, F.col("rows"), at_price), change(at_price, 1, 0, F.lit(0), none), change(at_price, 2, 0, -F.col("rows"), none))))
    # a party counts once: its range begins above its price before
    begun = F.coalesce(F.col("earlier") >= start, F.lit(False))
    by_party = paid.drop("rows").join(starts.drop("rows"), [*keys, "price"]).select(*keys, F.inline(F.array(
        change(F.when(begun, F.col("earlier")).otherwise(start), F.when(begun, 2).otherwise(0), 1, F.lit(0), none), change(at_price, 2, -1, F.lit(0), none))))
    changes = by_row.unionByName(by_party).groupBy(*keys, "at", "turn").agg(
        F.sum("parties").alias("parties"), F.sum("rows").alias("rows"), F.max("highest").alias("highest"))
    so_far = W.partitionBy(*keys).orderBy("at", "turn").rowsBetween(W.unboundedPreceding, W.currentRow)
    clusters = changes.select(*keys, "at", "turn", F.sum("parties").over(so_far).alias("parties"), F.sum("rows").over(so_far).alias("rows"), F.max("highest").over(so_far).alias("highest"),
                              F.when(F.col("turn") == 0, F.col("rows")).alias("begin"))
    best = F.max(F.when(F.col("turn") == 1, F.struct("parties", "rows", (-F.col("at")).alias("low"), "highest"))).alias("best")
    found = clusters.groupBy(*keys).agg(best, F.sum("begin").alias("priced")).filter(F.col("best.parties") >= min_parties)
    return found.select(*keys, (-F.col("best.low")).alias("low_price"), F.col("best.highest").alias("high_price"), "best.parties", "best.rows",
                        (F.col("priced") - F.col("best.rows")).alias("left_out"))
