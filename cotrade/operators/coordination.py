"""The coordination test: per group of buys (issuer and day, plus currency and ISIN for the
FI register), did at least N distinct parties trade at nearly the same price?

    parties = distinct party keys, priced = rows with a price, span = max - min,
    median exact (mean of the middle two for an even count);
    flagged = parties >= N and priced >= N and (span <= abs_tol or relative test).

The relative test differs by market:
    US: median <> 0 and span <= pct_tol * |median|;   span_pct = span / |median| (span if 0)
    FI: span <= pct_tol * max(median, 1e-9);          span_pct = span / max(median, 1e-9)

Statistics are one hash aggregation on the group key (partial aggregation runs before the
shuffle); flags go back onto rows through one equi-join on the same key, which AQE turns
into a broadcast join when the flagged-group side is small and splits when a key is skewed.
A null in any key never matches, so such rows are never flagged.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotrade.sources.tables import CSV_OPTIONS, cut_lineage

MEDIAN_FLOOR = 1e-9
FLAG_COLUMNS = ["coordinated", "coordinated_buyers", "coord_span_abs", "coord_span_pct", "coord_basis"]
DIRECTIONS = ("buy", "sell")
DIRECTION_COLUMNS = [c.format(d) for d in DIRECTIONS for c in (
    "coordinated_{}", "coordinated_{}_parties", "coord_{}_span_abs", "coord_{}_span_pct", "coord_{}_basis")]
#: The flag columns of one direction, as copies of those for buys.
LEGACY_ALIASES = dict(zip(FLAG_COLUMNS, DIRECTION_COLUMNS))


MEDIAN_ACCURACY = 20000


def median_sketch(value: str | Column, accuracy: int = MEDIAN_ACCURACY) -> Column:
    """Aggregate giving two values that bracket the middle ranks of a group (see
    exact_median); it can share an aggregation with other group statistics."""
    eps = 3.0 / accuracy
    return F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy)


def exact_median(rows: DataFrame, keys: list[str], value: str, accuracy: int = MEDIAN_ACCURACY,
                 sketches: DataFrame | None = None) -> DataFrame:
    """Exact median of `value` per group (mean of the two middle values for an even count),
    without ranking a large group's values in one task.

    1. Rows are reduced to (group, value, count), partially aggregated before the shuffle.
    2. A mergeable quantile sketch (rank error n / accuracy, bounded memory) brackets the
       middle ranks of every group between two values.
    3. The values below the bracket are only counted; the values inside it (about
       6 n / accuracy rows at most) are ranked with a window, offset by that count.

    `sketches` may supply (keys, _n = non-null count, _b = median_sketch) computed by an
    aggregation the caller runs anyway."""
    vals = rows.filter(F.col(value).isNotNull())
    counted = vals.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    if sketches is None:
        sketches = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                           median_sketch(value, accuracy).alias("_b"))
    bounds = sketches
    bounds = bounds.select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    joined = counted.join(bounds, keys)
    below = joined.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col(value) < F.col("_lo"), F.col("_c"))), F.lit(0)).alias("_below"))
    inside = joined.filter(F.col(value).between(F.col("_lo"), F.col("_hi"))).join(below, keys)
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_end", F.col("_below") + F.sum("_c").over(running))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    start = F.col("_end") - F.col("_c")
    middle = ranked.filter((start <= hi) & (F.col("_end") - 1 >= lo))
    return middle.groupBy(*keys).agg(F.avg(value).alias("median_price"))


def group_stats(rows: DataFrame, keys: list[str], party: str = "_party", price: str = "_price",
                wanted: Column | None = None) -> DataFrame:
    """parties, rows, priced, min_price, max_price, median_price and span per group.

    Rows with a null key are left out (they can never be flagged). The few columns needed
    are written once and read for the counts and for the median. `wanted`, a condition on the
    other statistics, keeps only some groups, and medians are worked out for those alone."""
    kept = rows.select(*keys, F.col(party).alias("_party"), F.col(price).alias("_price")).dropna(subset=keys)
    kept = cut_lineage(kept, rows.sparkSession, "group_rows")
    stats = kept.groupBy(*keys).agg(
        F.count_distinct("_party").alias("parties"),
        F.count(F.lit(1)).alias("rows"),
        F.count("_price").alias("priced"),
        F.min("_price").alias("min_price"),
        F.max("_price").alias("max_price"),
    ).withColumn("span", F.col("max_price") - F.col("min_price"))
    if wanted is not None:
        stats = cut_lineage(stats.filter(wanted), rows.sparkSession, "group_candidates")
        kept = kept.join(stats.select(*keys), keys, "left_semi")
    return stats.join(exact_median(kept, keys, "_price"), keys, "left").select(
        *keys, "parties", "rows", "priced", "min_price", "max_price", "median_price", "span")


def can_pass(abs_tol: float, pct_tol: float, min_buyers: int) -> Column:
    """Whether a group may pass the test whatever its median, which is never larger in size
    than its largest price."""
    largest = F.greatest(F.abs("min_price"), F.abs("max_price"), F.lit(MEDIAN_FLOOR))
    near = F.col("span") <= F.greatest(F.lit(abs_tol), F.lit(pct_tol) * largest)
    return (F.col("parties") >= min_buyers) & (F.col("priced") >= min_buyers) & near


def flagged_groups(rows: DataFrame, keys: list[str], market: str, abs_tol: float, pct_tol: float,
                   min_buyers: int) -> DataFrame:
    """The groups of these rows that pass the test."""
    stats = group_stats(rows, keys, wanted=can_pass(abs_tol, pct_tol, min_buyers))
    return coordinated_groups(stats, market, abs_tol, pct_tol, min_buyers)


def by_abs(abs_tol: float) -> Column:
    return F.coalesce(F.col("span") <= F.lit(abs_tol), F.lit(False))


def by_pct(market: str, pct_tol: float) -> Column:
    span, med = F.col("span"), F.col("median_price")
    if market == "US":
        c = (med != 0) & (span <= F.lit(pct_tol) * F.abs(med))
    else:
        c = span <= F.lit(pct_tol) * F.greatest(med, F.lit(MEDIAN_FLOOR))
    return F.coalesce(c, F.lit(False))


def span_pct(market: str) -> Column:
    span, med = F.col("span"), F.col("median_price")
    if market == "US":
        return F.when(med == 0, span).otherwise(span / F.abs(med))
    return span / F.greatest(med, F.lit(MEDIAN_FLOOR))


def passes(market: str, abs_tol: float, pct_tol: float, min_buyers: int) -> Column:
    return (
        (F.col("parties") >= min_buyers)
        & (F.col("priced") >= min_buyers)
        & (by_abs(abs_tol) | by_pct(market, pct_tol))
    )


def coordinated_groups(stats: DataFrame, market: str, abs_tol: float, pct_tol: float,
                       min_buyers: int) -> DataFrame:
    """Groups passing the test, with span_pct and which tolerance held."""
    return (
        stats.filter(passes(market, abs_tol, pct_tol, min_buyers))
        .withColumns({
            "span_pct": span_pct(market),
            "by_abs": by_abs(abs_tol),
            "by_pct": by_pct(market, pct_tol),
        })
    )


def chosen_directions(direction: str) -> tuple[str, ...]:
    """The directions that 'both', 'buy' or 'sell' stands for."""
    if direction not in ("both", *DIRECTIONS):
        raise ValueError(f"direction must be 'both', 'buy' or 'sell', not {direction!r}")
    return DIRECTIONS if direction == "both" else (direction,)


def with_legacy_aliases(df: DataFrame) -> DataFrame:
    """The five single-direction flag columns as copies of the buy-direction columns of
    the two-direction mode, for readers of the older output layout."""
    return df.withColumns({old: F.col(new) for old, new in LEGACY_ALIASES.items()})


def read_flagged_csv(spark: SparkSession, path: str) -> DataFrame:
    """A flagged trade CSV folder with typed flag columns; other columns are text."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    typed = {}
    for c in df.columns:
        if c in FLAG_COLUMNS + DIRECTION_COLUMNS:
            if c.endswith("_basis"):
                typed[c] = F.coalesce(c, F.lit(""))
            else:
                typed[c] = F.col(c).cast("bigint" if c.endswith(("_parties", "_buyers")) else "double" if "_span_" in c else "boolean")
    return df.withColumns(typed)


def apply_flags(rows: DataFrame, flagged: DataFrame, keys: list[str], basis: str,
                prefix: str = "coord") -> DataFrame:
    """Left-join flagged groups onto rows by plain equality of every key; rows outside a
    flagged group get false, 0, null, null. coord_basis is set on every row."""
    g = flagged.select(
        *[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)],
        F.col("parties").alias("_g_parties"),
        F.col("span").alias("_g_span"),
        F.col("span_pct").alias("_g_span_pct"),
    )
    # rows without a full key match no group; spread by their content, they don't meet in one task
    whole = reduce(and_, [F.col(k).isNotNull() for k in keys])
    rows = rows.withColumn("_spread", F.when(whole, 0).otherwise(F.hash(*rows.columns)))
    g = g.withColumn("_no_spread", F.least(F.col("_g_parties"), F.lit(0)).cast("int"))
    cond = [rows[k] == g[f"_g{i}"] for i, k in enumerate(keys)] + [rows["_spread"] == g["_no_spread"]]
    joined = rows.join(g, on=cond, how="left").drop("_spread", "_no_spread")
    hit = F.col("_g_parties").isNotNull()
    return joined.withColumns({
        "coordinated": hit,
        "coordinated_buyers": F.coalesce(F.col("_g_parties"), F.lit(0)).cast("bigint"),
        "coord_span_abs": F.when(hit, F.col("_g_span")),
        "coord_span_pct": F.when(hit, F.col("_g_span_pct")),
        "coord_basis": F.lit(basis),
    }).drop(*[f"_g{i}" for i in range(len(keys))], "_g_parties", "_g_span", "_g_span_pct")
