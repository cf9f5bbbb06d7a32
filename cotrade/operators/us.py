"""US trade table: typing, filters, tags and party identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrade.functions.parties import owner_class, us_code, us_direction, us_is_buy, us_party
from cotrade.functions.text import leading_iso_date, plain_decimal

REQUIRED_US_COLUMNS = ("buyer", "issuer", "filing_date", "trade_date")


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {', '.join(missing)}")


def coerce_us_types(df: DataFrame) -> DataFrame:
    """Typed dates, prices and shares from the landed text; bad values become null."""
    require_columns(df, REQUIRED_US_COLUMNS, "US trades")
    typed = {
        "trade_date": leading_iso_date("trade_date"),
        "filing_date": leading_iso_date("filing_date"),
    }
    for c in ("price", "price_min_from_note", "price_max_from_note", "shares"):
        if c in df.columns:
            typed[c] = plain_decimal(c)
    return df.withColumns(typed)


def group_date_column(by: str) -> str:
    if by == "publication":
        return "filing_date"
    if by == "transaction":
        return "trade_date"
    raise ValueError(f"by must be 'publication' or 'transaction', not {by!r}")


def basis_label(by: str) -> str:
    return "issuer-filing-date" if by == "publication" else "issuer-trade-date"


def with_us_keys(df: DataFrame, by: str = "publication") -> DataFrame:
    """Add the helper columns the coordination test works on: _party, _code, _price,
    _gdate (the chosen date, parsed) and _dir ('buy', 'sell' or 'none').

    Without a transaction_code column every row counts as a buy."""
    require_columns(df, ("buyer", "issuer", group_date_column(by)), "US trades")
    has_code = "transaction_code" in df.columns
    return df.withColumns({
        "_party": us_party("buyer"),
        "_price": plain_decimal("price") if "price" in df.columns else F.lit(None).cast("double"),
        "_gdate": leading_iso_date(group_date_column(by)),
        "_dir": us_direction("transaction_code") if has_code else F.lit("buy"),
    })


def tag_us_direction(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "direction": us_direction("transaction_code"),
        "is_buy": us_is_buy("transaction_code"),
    })


def filter_listed_tickers(df: DataFrame, keep_otc: bool = False) -> DataFrame:
    """Keep rows whose ticker looks exchange-listed: 1-6 characters as stored, no dot."""
    if keep_otc:
        return df
    t = F.col("ticker")
    return df.filter(t.isNotNull() & F.length(t).between(1, 6) & ~t.contains("."))


def parse_code_list(codes: str) -> list[str]:
    return [c.strip().upper() for c in codes.split(",") if c.strip()]


def filter_codes(df: DataFrame, codes: str = "P,C", column: str = "transaction_code") -> DataFrame:
    """Keep rows whose code, compared as stored, is in the trimmed upper-cased list."""
    return df.filter(F.col(column).isin(*parse_code_list(codes)))


def classify_owners(df: DataFrame, column: str = "buyer") -> DataFrame:
    """One row per distinct non-null owner name with its class."""
    names = df.select(F.col(column).alias("buyer")).where(F.col("buyer").isNotNull()).distinct()
    return names.withColumn("owner_class", owner_class("buyer"))


def drop_individual_owners(df: DataFrame, column: str = "buyer") -> DataFrame:
    """Remove rows whose owner name looks like a private individual; keep corporate,
    unclear and null names."""
    return df.filter(F.coalesce(owner_class(column) != "individual", F.lit(True)))


def us_party_keys(df: DataFrame) -> DataFrame:
    """One row per party key with the number of raw name variants and rows behind it."""
    return (
        df.select(us_party("buyer").alias("party"), F.col("buyer"))
        .groupBy("party")
        .agg(
            (F.count_distinct("buyer") + F.max(F.col("buyer").isNull().cast("int"))).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("variants", F.col("variants").cast("bigint"))
    )


__all__ = [
    "coerce_us_types", "with_us_keys", "tag_us_direction", "filter_listed_tickers",
    "filter_codes", "classify_owners", "drop_individual_owners", "us_party_keys", "us_code",
]
