"""Bursts of buying in an issuer that its own usual rate doesn't explain (a scan statistic)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.operators.us import with_us_keys
from cotrade.shipping import ship_by_value
from cotrade.sources.tables import cut_lineage

ship_by_value(__name__)

#: Scores that differ by less are equal.
SAME = 1e-9


def surplus(count: Column, total: Column, expected: Column) -> Column:
    """How much better two rates, inside and outside a window, explain the counts than one rate."""
    outside = F.when(total > count, (total - count) * F.ln((total - count) / (total - expected))).otherwise(0.0)
    return F.when(count > expected, count * F.ln(count / expected) + outside).otherwise(0.0)


def highest_surplus(total: int, n_days: int, max_days: int, draws: int, seed: int) -> np.ndarray:
    """The highest score over all windows, for `draws` random spreads of the purchases over the days."""
    rng, found = np.random.default_rng([seed, total]), []
    step = max(1, 2_000_000 // n_days)
    for start in range(0, draws, step):
        counts = rng.multinomial(total, np.full(n_days, 1 / n_days), size=min(step, draws - start))
        upto = np.concatenate((np.zeros((len(counts), 1), np.int64), np.cumsum(counts, axis=1)), axis=1)
        best = np.zeros(len(counts))
        for w in range(1, min(max_days, n_days) + 1):
            most, expected = (upto[:, w:] - upto[:, :-w]).max(axis=1).astype(float), total * w / n_days
            rest = total - most
            with np.errstate(divide="ignore", invalid="ignore"):
                score = most * np.log(most / expected) + np.where(rest > 0, rest * np.log(rest / (total - expected)), 0)
            best = np.maximum(best, np.where(most > expected, score, 0))
        found.append(best)
    return np.concatenate(found)


def unusual_buying(trades: DataFrame, max_days: int = 5, draws: int = 20_000, seed: int = 1) -> DataFrame:
    """The window of up to max_days successive filing days in which each issuer's purchases are most
    crowded, for issuers with two or more, and how often chance alone would crowd them as much.

    A purchase is a filing with buys of the issuer, so joint owners count once. The chance depends on
    an issuer's number of purchases only; it is found by `draws` random spreads for each such number."""
    spark = trades.sparkSession
    keyed = with_us_keys(trades)
    # as many rows as there are filing days
    days = keyed.select("_gdate").dropna().distinct().withColumn("at", F.row_number().over(W.orderBy("_gdate")))
    days = cut_lineage(days, spark, "filing_days")
    n_days = days.count()
    bought = keyed.filter("_dir = 'buy' and issuer is not null").select("issuer", "_gdate", "accession_url").distinct().join(days, "_gdate")
    counts = bought.groupBy("issuer", "at").agg(F.count(F.lit(1)).alias("n")).withColumn("total", F.sum("n").over(W.partitionBy("issuer"))).filter("total > 1")
    counts = cut_lineage(counts, spark, "purchases")

    # each day's purchases fall in at most max_days windows of each length
    wide = counts.withColumn("days", F.explode(F.sequence(F.lit(1), F.lit(max(1, min(max_days, n_days))))))
    first, last = F.greatest(F.col("at") - F.col("days") + 1, F.lit(1)), F.least(F.col("at"), F.lit(n_days) - F.col("days") + 1)
    windows = wide.withColumn("start", F.explode(F.sequence(first, last))).groupBy("issuer", "total", "days", "start").agg(F.sum("n").alias("purchases"))
    windows = windows.withColumn("expected", F.col("total") * F.col("days") / F.lit(float(n_days)))
    windows = windows.withColumn("score", surplus(F.col("purchases"), F.col("total"), F.col("expected")))
    top = windows.withColumn("top", F.max("score").over(W.partitionBy("issuer"))).filter(F.col("score") >= F.col("top") - SAME)
    best = top.groupBy("issuer", "total").agg(F.min_by(F.struct("start", "days", "purchases", "expected", "score"), F.struct("days", "start")).alias("b")).select("issuer", "total", "b.*")

    def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for total in (t for batch in batches for t in batch["total"]):
            scores, times = np.unique(highest_surplus(total, n_days, max_days, draws, seed), return_counts=True)
            yield pd.DataFrame({"total": [total], "scores": [scores], "chances": [np.cumsum(times[::-1])[::-1] / draws]})

    totals = counts.select("total").distinct().repartition(spark.sparkContext.defaultParallelism, "total")
    chance = totals.mapInPandas(chances, "total long, scores array<double>, chances array<double>")
    lower = F.size(F.filter("scores", lambda s: s < F.col("score") - SAME))
    dates = [days.select(F.col("at").alias(name), F.col("_gdate").alias(f"window_{name}")) for name in ("start", "end")]
    return best.withColumn("end", F.col("start") + F.col("days") - 1).join(dates[0], "start").join(dates[1], "end").join(chance, "total").select(
        "issuer", "window_start", "window_end", "purchases", "total", "expected", "score", F.coalesce(F.get("chances", lower), F.lit(0.0)).alias("p_value"))
