"""Patterns of US insider trading around coordinated buying: by company where issuers are
spelled in several ways, as filings come in, and sales that follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotrade.functions.text import blank_to_null, leading_iso_date, plain_decimal, upper_key
from cotrade.operators import coordination as co
from cotrade.operators.us import with_us_keys
from cotrade.sources import tables

NO_TICKER = ("NA", "N/A", "NONE")


def ticker_key() -> Column:
    """The trimmed upper-case ticker if it looks exchange-listed, else null."""
    t = upper_key("ticker")
    return F.when(F.length(t).between(1, 6) & ~t.contains(".") & ~t.isin(*NO_TICKER), t)


def with_company(df: DataFrame) -> DataFrame:
    """Add `company` and `_by_ticker`: the row's ticker; without one, the only ticker that rows with
    the same issuer name have; else the name in upper case with single spaces.

    Only rows without a ticker are joined with the names."""
    name = blank_to_null(F.regexp_replace(upper_key("issuer"), r"(?U)\s+", " "))
    named = df.withColumns({"_ticker": ticker_key(), "_name": name})
    known = named.filter("_ticker is not null and _name is not null").groupBy("_name").agg(
        F.min("_ticker").alias("_only"), F.max("_ticker").alias("_last")).filter("_only = _last").drop("_last")
    search = F.col("_ticker").isNull() & F.col("_name").isNotNull()
    found = named.filter(search).join(known, "_name", "left")
    every = named.filter(~search).withColumn("_only", F.col("_ticker")).unionByName(found)
    return every.withColumns({"company": F.coalesce("_only", "_name"), "_by_ticker": F.col("_only").isNotNull()}).select(
        *df.columns, "company", "_by_ticker")


def flag_by_company(df: DataFrame, abs_tol: float = 0.02, pct_tol: float = 0.003, min_buyers: int = 2) -> DataFrame:
    """Every row with its company and the coordinated-buy flags of that company and filing date."""
    keys = ["_by_ticker", "company", "_gdate"]
    df = df.drop("company", *co.FLAG_COLUMNS)
    keyed = with_us_keys(with_company(df))
    flagged = co.flagged_groups(keyed.filter(F.col("_dir") == "buy"), keys, "US", abs_tol, pct_tol, min_buyers)
    basis = F.when(F.col("_by_ticker"), "ticker-filing-date").otherwise("issuer-filing-date")
    out = co.apply_flags(keyed, flagged, keys, "").withColumn("coord_basis", basis)
    return out.select(*df.columns, "company", *co.FLAG_COLUMNS)


def flag_us_by_ticker(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The trade feed flagged by company, written as a new Parquet table and read from there."""
    path = output_path or tables.new_work_path(spark, "flag_by_company")
    tables.guard_output(spark, path, tables.table_path(tables_dir, "us_trade_feed"))
    flag_by_company(tables.read_table(spark, tables_dir, "us_trade_feed")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def detection_lag(df: DataFrame, abs_tol: float = 0.02, pct_tol: float = 0.003, min_buyers: int = 2) -> DataFrame:
    """When the buys of an issuer and trade date first passed the coordination test, as their
    filings came in, and whether a later filing undid it.

    Each group has one row for each of its filing dates, with running statistics. The
    median lies between the lowest and the highest price, which settles nearly all of them; it is
    worked out only for the rest."""
    group = ["issuer", "trade_day"]
    keyed = with_us_keys(df, "transaction").withColumn("filed", leading_iso_date("filing_date"))
    buys = keyed.filter("_dir = 'buy'").select("issuer", F.col("_gdate").alias("trade_day"), "filed", "_party", "_price")
    buys = tables.cut_lineage(buys.dropna(subset=[*group, "filed"]), df.sparkSession, "filed_buys")
    days = buys.groupBy(*group, "filed").agg(F.count("_price").alias("priced"), F.min("_price").alias("low"), F.max("_price").alias("high"))
    joined = buys.groupBy(*group, "_party").agg(F.min("filed").alias("filed")).groupBy(*group, "filed").agg(F.count(F.lit(1)).alias("new"))
    so_far = Window.partitionBy(*group).orderBy("filed").rowsBetween(Window.unboundedPreceding, 0)
    states = days.join(joined, [*group, "filed"], "left").select(
        *group, "filed", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("parties"), F.sum("priced").over(so_far).alias("priced"),
        F.min("low").over(so_far).alias("min_price"), F.max("high").over(so_far).alias("max_price"))
    states = states.withColumn("span", F.col("max_price") - F.col("min_price"))
    nearest = F.when(F.col("min_price") > 0, F.col("min_price")).when(F.col("max_price") < 0, -F.col("max_price"))
    sure = co.by_abs(abs_tol) | F.coalesce(F.col("span") <= F.lit(pct_tol) * nearest, F.lit(False))
    may_pass = F.coalesce(co.can_pass(abs_tol, pct_tol, min_buyers), F.lit(False))
    states = tables.cut_lineage(states.withColumns({"sure": may_pass & sure, "open": may_pass & ~sure}), df.sparkSession, "filing_states")

    unsettled = states.filter("open").select(*group, F.col("filed").alias("until"))
    medians = co.exact_median(buys.join(unsettled, group).filter("filed <= until"), [*group, "until"], "_price")
    states = states.join(medians.withColumnRenamed("until", "filed"), [*group, "filed"], "left")
    states = states.withColumn("passes", F.col("sure") | (F.col("open") & co.by_pct("US", pct_tol)))
    first = F.min(F.when(F.col("passes"), F.col("filed"))).over(Window.partitionBy(*group))
    return states.withColumn("first_flagged", first).filter("first_flagged is not null").groupBy(*group, "first_flagged").agg(
        F.max(F.when(F.col("filed") == F.col("first_flagged"), F.col("parties"))).alias("parties_then"),
        F.min(F.when(~F.col("passes") & (F.col("filed") > F.col("first_flagged")), F.col("filed"))).alias("withdrawn_on"),
        F.max_by("passes", "filed").alias("flagged_now"), F.max("parties").alias("parties_now"),
    ).select("issuer", F.col("trade_day").alias("trade_date"), "first_flagged", F.datediff("first_flagged", "trade_day").alias("lag_days"),
             "parties_then", "withdrawn_on", "flagged_now", "parties_now")


def coordination_detection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long coordinated US buying stayed unseen after its trade date."""
    return detection_lag(tables.us_trades(spark, tables_dir))


def sells_after_buys(df: DataFrame, hold_days: int = 30, abs_tol: float = 0.02, pct_tol: float = 0.003, min_buyers: int = 2) -> DataFrame:
    """Members of a coordinated buying group (issuer and trade date) who sold within hold_days after.

    Sales are first summed by day. A group's days lie in at most two stretches of hold_days, so
    members and sales meet by stretch and not by party alone."""
    keys = ["issuer", "_gdate"]
    keyed = with_us_keys(df, "transaction").withColumn("_shares", plain_decimal("shares"))
    flagged = co.flagged_groups(keyed.filter("_dir = 'buy'"), keys, "US", abs_tol, pct_tol, min_buyers)
    once = keyed.dropDuplicates(df.columns).filter("issuer is not null and _gdate is not null")
    sums = [F.coalesce(F.sum("_shares"), F.lit(0.0)).alias("shares"), F.sum("_price").alias("prices"), F.count("_price").alias("priced")]
    party = [F.col("_party").alias("party"), "issuer"]
    stretch = lambda day: F.floor(F.unix_date(day) / hold_days)
    members = once.filter("_dir = 'buy' and buyer is not null").join(flagged.select(*keys), keys, "left_semi")
    members = members.groupBy(*party, F.col("_gdate").alias("buy_date")).agg(*sums).select(
        "party", "issuer", "buy_date", F.col("shares").alias("buy_shares"), F.try_divide("prices", "priced").alias("buy_price"),
        F.explode(F.array_distinct(F.array(stretch(F.date_add("buy_date", 1)), stretch(F.date_add("buy_date", hold_days))))).alias("stretch"))
    sales = once.filter("_dir = 'sell'").groupBy(*party, F.col("_gdate").alias("sold")).agg(*sums, F.count(F.lit(1)).alias("n"))
    both = members.join(sales.withColumn("stretch", stretch(F.col("sold"))), ["party", "issuer", "stretch"])
    return both.filter(F.datediff("sold", "buy_date").between(1, hold_days)).groupBy("issuer", "party", "buy_date").agg(
        F.min("sold").alias("first_sale"), F.sum("n").alias("sales"), F.first("buy_shares").alias("buy_shares"),
        F.sum("shares").alias("sell_shares"), F.first("buy_price").alias("buy_price"),
        F.try_divide(F.sum("prices"), F.sum("priced")).alias("sell_price"))


def sells_after_coordinated_buys(spark: SparkSession, tables_dir: str, hold_days: int = 30) -> DataFrame:
    """Insiders who bought together with others and sold soon after."""
    return sells_after_buys(tables.us_trades(spark, tables_dir), hold_days)
