"""FI register trades: canonical schema, buy and history rules, revision dedupe."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrade.functions.parties import fi_is_buy, fi_is_sell, fi_party
from cotrade.functions.text import locale_number, register_date, strip_ws

# Register headers, English and Swedish, mapped to canonical column names. The person
# column may also arrive already shortened to 'pdmr'.
HEADER_NAMES = {
    "publication date": "pub_date",
    "publiceringsdatum": "pub_date",
    "transaction date": "tx_date",
    "transaktionsdatum": "tx_date",
    "issuer": "issuer",
    "emittent": "issuer",
    "person discharging managerial responsibilities": "buyer",
    "person i ledande ställning": "buyer",
    "pdmr": "buyer",
    "closely associated": "associated",
    "närstående": "associated",
    "nature of transaction": "nature",
    "nature": "nature",
    "karaktär": "nature",
    "transaktionstyp": "nature",
    "instrument name": "instrument",
    "instrument": "instrument",
    "instrumentnamn": "instrument",
    "instrument type": "instrument_type",
    "intrument type": "instrument_type",
    "instrumenttyp": "instrument_type",
    "isin": "isin",
    "volume": "volume",
    "volym": "volume",
    "unit": "unit",
    "volymsenhet": "unit",
    "price": "price",
    "pris": "price",
    "currency": "currency",
    "valuta": "currency",
    "status": "status",
    "details": "details",
}

CANONICAL_TEXT = ["issuer", "buyer", "associated", "nature", "instrument", "instrument_type",
                  "isin", "unit", "currency", "status", "details"]
CANONICAL_ORDER = ["pub_date", "tx_date", "issuer", "buyer", "associated", "nature", "instrument",
                   "instrument_type", "isin", "volume", "unit", "price", "currency", "status",
                   "details"]


def clean_header(name: str) -> str:
    """Whitespace runs to one space, trimmed, lower-cased, en and em dashes to '-'."""
    return re.sub(r"\s+", " ", str(name)).strip().lower().replace("–", "-").replace("—", "-")


def canonical_header(name: str) -> str:
    key = clean_header(name)
    return HEADER_NAMES.get(key, key)


def canonical_header_expr(raw: Column) -> Column:
    """Spark version of canonical_header for header text held in a column."""
    key = F.lower(strip_ws(F.regexp_replace(raw, r"(?U)\s+", " ")))
    key = F.translate(key, "–—", "--")
    mapping = F.create_map(*[F.lit(x) for kv in HEADER_NAMES.items() for x in kv])
    return F.coalesce(F.element_at(mapping, key), key)


def canonicalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to canonical names. When two headers map to one name, the values are
    coalesced left to right; unknown columns keep their cleaned name."""
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        groups.setdefault(canonical_header(c), []).append(c)
    cols = []
    for name, sources in groups.items():
        if len(sources) == 1:
            cols.append(F.col(f"`{sources[0]}`").alias(name))
        else:
            cols.append(F.coalesce(*[F.col(f"`{s}`") for s in sources]).alias(name))
    return df.select(*cols)


def date_column(by: str) -> str:
    if by == "publication":
        return "pub_date"
    if by == "transaction":
        return "tx_date"
    raise ValueError(f"by must be 'publication' or 'transaction', not {by!r}")


def conform_schema(df: DataFrame, by: str = "publication") -> DataFrame:
    """Canonical column names with required columns checked and optional ones added as null.

    issuer, nature and the chosen date column are required; the others default to null."""
    df = canonicalize_columns(df)
    missing = [c for c in ("issuer", "nature", date_column(by)) if c not in df.columns]
    if missing:
        raise ValueError(
            "FI trades: missing required column(s) " + ", ".join(missing)
            + " (expected e.g. 'Issuer'/'Emittent', 'Nature of transaction'/'Karaktär', "
            "'Publication date'/'Publiceringsdatum')"
        )
    add = {c: F.lit(None).cast("string") for c in CANONICAL_ORDER if c not in df.columns}
    if "line_no" not in df.columns:
        add["line_no"] = F.monotonically_increasing_id()
    return df.withColumns(add) if add else df


def conform_fi_trades(df: DataFrame, by: str = "publication") -> DataFrame:
    """The canonical typed FI schema: dates and numbers parsed, text as given, unknown
    columns passed through after the canonical ones."""
    df = conform_schema(df, by)
    typed = df.withColumns({
        "pub_date": register_date("pub_date"),
        "tx_date": register_date("tx_date"),
        "price": locale_number("price"),
        "volume": locale_number("volume"),
    })
    rest = [c for c in df.columns if c not in CANONICAL_ORDER and c != "line_no"]
    return typed.select("line_no", *CANONICAL_ORDER, *rest)


def status_rank(prefer_revised: bool = True) -> Column:
    """Revised 2, Notification 1, anything else 0 (trimmed, lower-cased); all 0 when off."""
    if not prefer_revised:
        return F.lit(0)
    s = F.lower(strip_ws(F.col("status")))
    return F.when(s == "revised", 2).when(s == "notification", 1).otherwise(0)


def is_history() -> Column:
    """Status equal to 'history' ignoring case but not whitespace."""
    return F.coalesce(F.lower(F.col("status")) == "history", F.lit(False))


def with_fi_keys(df: DataFrame, by: str = "publication", prefer_revised: bool = True) -> DataFrame:
    """Canonical names plus the helper columns of the FI rules: _gdate, _price, _volume,
    _party, _rank, _is_buy, _is_sell, _history. Raw text columns are kept as they are."""
    df = conform_schema(df, by)
    return df.withColumns({
        "_gdate": register_date(date_column(by)),
        "_price": locale_number("price"),
        "_volume": locale_number("volume"),
        "_party": fi_party("buyer", "associated"),
        "_rank": status_rank(prefer_revised),
        "_is_buy": fi_is_buy("nature"),
        "_is_sell": fi_is_sell("nature"),
        "_history": is_history(),
    })


DEDUPE_KEY = ["issuer", "_gdate", "tx_date", "_party", "_price", "_volume", "currency", "isin",
              "instrument"]


def dedupe_revisions(keyed: DataFrame) -> DataFrame:
    """One row per trade key (nulls equal): highest status rank, then lowest line_no.

    A revision that changes the price or volume has another key and survives beside its
    original. Running it twice changes nothing."""
    w = Window.partitionBy(*DEDUPE_KEY).orderBy(F.col("_rank").desc(), F.col("line_no").asc())
    return keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def deduped_buys(keyed: DataFrame, keep_history: bool = False) -> DataFrame:
    rows = keyed.filter("_is_buy")
    if not keep_history:
        rows = rows.filter(~F.col("_history"))
    return dedupe_revisions(rows)


def filter_fi_buys(df: DataFrame) -> DataFrame:
    return df.filter(fi_is_buy("nature"))


def drop_history(df: DataFrame, keep_history: bool = False) -> DataFrame:
    if keep_history or "status" not in df.columns:
        return df
    return df.filter(~is_history())


def tag_fi_direction(df: DataFrame) -> DataFrame:
    return df.withColumns({"is_buy": fi_is_buy("nature"), "is_sell": fi_is_sell("nature")})


def revision_changes(df: DataFrame) -> DataFrame:
    """Pair each Revised row with the earlier Notification or History rows of the same
    trade (issuer, person, ISIN, instrument, raw trade date and nature; nulls equal) that
    were published no later, and report what changed."""
    s = F.lower(strip_ws(F.col("status")))
    base = df.select(
        "line_no", "issuer", "pdmr", "isin", "instrument", "tx_date", "nature", "status",
        s.alias("_s"), register_date("pub_date").alias("_pub"),
        locale_number("price").alias("_price"), locale_number("volume").alias("_volume"),
    )
    keys = ["issuer", "pdmr", "isin", "instrument", "tx_date", "nature"]
    rev = base.filter(F.col("_s") == "revised").alias("r")
    orig = base.filter(F.col("_s").isin("notification", "history")).alias("o")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    cond.append(F.col("o._pub") <= F.col("r._pub"))
    cond.append(F.col("o.line_no") != F.col("r.line_no"))
    return rev.join(orig, on=cond, how="inner").select(
        F.col("r.line_no").alias("revision_line_no"),
        F.col("o.line_no").alias("original_line_no"),
        F.col("o.status").alias("original_status"),
        (~F.col("r._price").eqNullSafe(F.col("o._price"))).alias("price_changed"),
        (~F.col("r._volume").eqNullSafe(F.col("o._volume"))).alias("volume_changed"),
        F.datediff(F.col("r._pub"), F.col("o._pub")).alias("days_later"),
    )
