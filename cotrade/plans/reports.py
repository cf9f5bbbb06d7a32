"""Report jobs over the landed US and FI trade tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.functions.text import leading_iso_date, register_date
from cotrade.operators import reports as rp
from cotrade.operators.coordination import flagged_groups
from cotrade.operators.graph import connected_components
from cotrade.operators.fi import with_fi_keys
from cotrade.operators.us import with_us_keys
from cotrade.plans.fi_flagging import deduped_trades, flag_fi
from cotrade.plans.us_flagging import DEFAULTS, flag_us
from cotrade.sources import tables


def _us(spark, d):
    return tables.us_trades(spark, d)


def _fi(spark, d):
    return tables.fi_trades(spark, d)


def us_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.us_duplicate_rows(_us(spark, tables_dir))


def joint_filing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.joint_filing_rows(_us(spark, tables_dir))


def issuer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.issuer_daily_activity(_us(spark, tables_dir))


def top_issuers_by_buyers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return rp.top_issuers_by_buyers(_us(spark, tables_dir), k)


def owner_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.owner_activity_profile(_us(spark, tables_dir))


def late_filing_report(spark: SparkSession, tables_dir: str, max_lag_days: int = 2) -> DataFrame:
    return rp.late_filing_report(_us(spark, tables_dir), max_lag_days)


def rolling_cluster_buying(spark: SparkSession, tables_dir: str, window_days: int = 5,
                           min_parties: int = 3) -> DataFrame:
    return rp.rolling_cluster_buying(_us(spark, tables_dir), window_days, min_parties)


def weekly_insider_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.weekly_insider_rollup(_us(spark, tables_dir))


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_distinct_buyers(_us(spark, tables_dir))


def approx_group_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_group_medians(_us(spark, tables_dir))


def market_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.market_daily_summary(_us(spark, tables_dir), _fi(spark, tables_dir))


def owner_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.owner_name_clusters(_us(spark, tables_dir), _fi(spark, tables_dir))


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, flagged rows and flagged groups of each market's flagged output."""
    us = flag_us(_us(spark, tables_dir), **DEFAULTS)
    fi = flag_fi(_fi(spark, tables_dir))

    def summary(df: DataFrame, market: str, key: list[str]) -> DataFrame:
        g = F.when(F.col("coordinated"), F.struct(*[F.col(k) for k in key]))
        return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if("coordinated").alias("flagged_rows"),
                      F.count_distinct(g).alias("flagged_groups")).select(
            F.lit(market).alias("market"), "total_rows", "flagged_rows", "flagged_groups")

    us_keyed = us.withColumn("_gdate", leading_iso_date("filing_date"))
    fi_keyed = fi.withColumn("_gdate", register_date("pub_date"))
    return summary(us_keyed, "US", ["issuer", "_gdate"]).unionByName(
        summary(fi_keyed, "FI", ["issuer", "_gdate", "currency", "isin"]))


def coordination_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of US insiders linked, transitively, by buying in the same flagged group."""
    keyed = with_us_keys(_us(spark, tables_dir), DEFAULTS["by"])
    buys = keyed.filter(F.col("_dir") == "buy")
    flagged = flagged_groups(buys, ["issuer", "_gdate"], "US", DEFAULTS["abs_tol"],
                             DEFAULTS["pct_tol"], DEFAULTS["min_buyers"]).select("issuer", "_gdate")
    members = buys.join(flagged, ["issuer", "_gdate"], "left_semi").select(
        F.col("_party").alias("party"), F.struct("issuer", "_gdate").alias("group_id"))
    return connected_components(spark, members)


def issuer_coordination_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and issuer, the history of coordinated buying over the whole period:
    flagged groups and days, the largest number of parties in one group, the mean relative
    span, and the first and last flagged day. Built from the flagged-group tables of both
    flaggers (default parameters), which hold one row per group, not per trade."""
    from cotrade.operators.fi import deduped_buys, with_fi_keys

    us_keyed = with_us_keys(_us(spark, tables_dir), DEFAULTS["by"])
    us_groups = flagged_groups(us_keyed.filter(F.col("_dir") == "buy"), ["issuer", "_gdate"],
                               "US", DEFAULTS["abs_tol"], DEFAULTS["pct_tol"], DEFAULTS["min_buyers"])
    fi_keys = ["issuer", "_gdate", "currency", "isin"]
    fi_groups = flagged_groups(deduped_buys(with_fi_keys(_fi(spark, tables_dir))), fi_keys,
                               "FI", DEFAULTS["abs_tol"], DEFAULTS["pct_tol"], DEFAULTS["min_buyers"])
    cols = ["issuer", "_gdate", "parties", "span_pct"]
    both = us_groups.select(F.lit("US").alias("market"), *cols).unionByName(
        fi_groups.select(F.lit("FI").alias("market"), *cols))
    return both.groupBy("market", "issuer").agg(
        F.count(F.lit(1)).alias("flagged_groups"),
        F.count_distinct("_gdate").alias("flagged_days"),
        F.max("parties").alias("max_parties"),
        F.avg("span_pct").alias("mean_span_pct"),
        F.min("_gdate").alias("first_flagged"),
        F.max("_gdate").alias("last_flagged"),
    )


def issuer_sell_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insider selling against buying per market, issuer and week."""
    fi = deduped_trades(with_fi_keys(tables.fi_trades(spark, tables_dir)))
    return rp.sell_pressure(tables.us_trades(spark, tables_dir), fi)
