"""Ownership documents (Form 4 XML): acceptance, parsing and flattening.

Each document is parsed exactly once (see cotrade.sources.landing), inside Arrow batches
on the executors, into one nested row (header fields plus arrays of owners, non-derivative transactions and
footnotes). Everything after that is built-in Spark: inline/explode, higher-order
functions and joins. Spark's own xpath functions are not used because they re-parse the
document for every expression and abort the whole job on a single malformed document;
a malformed document here becomes a row with corrupt = true instead.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrade.shipping import ship_by_value

OWNERSHIP_MARKER = "<ownershipDocument"

ship_by_value(__name__)

# Fields of one parsed document; the nested arrays keep document order.
DOC_FIELDS_DDL = (
    "corrupt:boolean,issuer_name:string,ticker:string,period_raw:string,remarks:string,"
    "n_footnote_elements:int,"
    "owners:array<struct<owner_pos:int,name:string,raw_flag:string>>,"
    "transactions:array<struct<tx_pos:int,code:string,tx_date:string,shares:string,"
    "price:string,footnote_ids:array<string>>>,"
    "footnotes:array<struct<footnote_id:string,text:string>>"
)
DOC_FIELDS_ARROW = [
    ("corrupt", pa.bool_()), ("issuer_name", pa.string()), ("ticker", pa.string()),
    ("period_raw", pa.string()), ("remarks", pa.string()), ("n_footnote_elements", pa.int32()),
    ("owners", pa.list_(pa.struct([("owner_pos", pa.int32()), ("name", pa.string()),
                                   ("raw_flag", pa.string())]))),
    ("transactions", pa.list_(pa.struct([
        ("tx_pos", pa.int32()), ("code", pa.string()), ("tx_date", pa.string()),
        ("shares", pa.string()), ("price", pa.string()),
        ("footnote_ids", pa.list_(pa.string()))]))),
    ("footnotes", pa.list_(pa.struct([("footnote_id", pa.string()), ("text", pa.string())]))),
]


def accept_xml_responses(view: DataFrame) -> DataFrame:
    """fetch_id, url, fetched_at and two marks for every response whose url ends in .xml:
    accepted (status 200, xml content type, non-empty body) and is_ownership (accepted and
    the body holds '<ownershipDocument')."""
    return view.filter(F.col("kind") == "document").select(
        "fetch_id", "url", "fetched_at", "accepted", "is_ownership")


def _text(node) -> str | None:
    if node is None:
        return None
    return "".join(node.itertext()).strip()


def _first_text(root, path: str) -> str | None:
    return _text(root.find(path))


def parse_ownership_xml(body: bytes) -> dict:
    """One ownership document to a nested record; malformed XML, or text in an
    unknown or broken encoding, gives corrupt = True."""
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, LookupError, ValueError):
        return {"corrupt": True}
    owners = []
    for pos, o in enumerate(root.iter("reportingOwner"), start=1):
        owners.append({
            "owner_pos": pos,
            "name": _first_text(o, "reportingOwnerId/rptOwnerName"),
            "raw_flag": _first_text(o, "reportingOwnerRelationship/isTenPercentOwner"),
        })
    txs = []
    pos = 0
    for table in root.iter("nonDerivativeTable"):
        for tx in table.findall("nonDerivativeTransaction"):
            pos += 1
            price = _first_text(tx, "transactionAmounts/transactionPricePerShare/value")
            txs.append({
                "tx_pos": pos,
                "code": _first_text(tx, "transactionCoding/transactionCode"),
                "tx_date": _first_text(tx, "transactionDate/value"),
                "shares": _first_text(tx, "transactionAmounts/transactionShares/value"),
                "price": price or None,
                "footnote_ids": [n.get("id") for n in tx.iter("footnoteId") if n.get("id") is not None],
            })
    notes: dict[str, str] = {}
    n_notes = 0
    for group in root.iter("footnotes"):
        for fn in group.findall("footnote"):
            n_notes += 1
            fid = fn.get("id")
            if fid:
                notes.pop(fid, None)
                notes[fid] = _text(fn)
    return {
        "corrupt": False,
        "issuer_name": _first_text(root, ".//issuer/issuerName"),
        "ticker": _first_text(root, ".//issuer/issuerTradingSymbol"),
        "period_raw": _first_text(root, ".//periodOfReport"),
        "remarks": _first_text(root, ".//remarks"),
        "n_footnote_elements": n_notes,
        "owners": owners,
        "transactions": txs,
        "footnotes": [{"footnote_id": k, "text": v} for k, v in notes.items()],
    }


def ownership_docs(view: DataFrame) -> DataFrame:
    """One row per accepted ownership document: fetch_id, url and the parsed fields
    (corrupt documents have corrupt = true and no other fields)."""
    return view.filter(F.col("is_ownership")).select("fetch_id", "url", "doc.*")


def scan_ownership_docs(docs: DataFrame) -> DataFrame:
    """One header row per document; corrupt ones keep only fetch_id and url."""
    ok = ~F.col("corrupt")
    return docs.select(
        "fetch_id", "url", "corrupt",
        F.when(ok, F.col("issuer_name")).alias("issuer_name"),
        F.when(ok, F.col("ticker")).alias("ticker"),
        F.when(ok, F.try_to_date("period_raw", "yyyy-MM-dd")).alias("period_of_report"),
        F.when(ok, F.col("remarks")).alias("remarks"),
        F.when(ok, F.size("owners")).cast("int").alias("n_owners"),
        F.when(ok, F.size("transactions")).cast("int").alias("n_transactions"),
        F.when(ok, F.col("n_footnote_elements")).cast("int").alias("n_footnotes"),
    )


def well_formed(docs: DataFrame) -> DataFrame:
    return docs.filter(~F.col("corrupt"))


def explode_transactions(docs: DataFrame) -> DataFrame:
    return well_formed(docs).select("fetch_id", F.inline("transactions"))


def explode_owners(docs: DataFrame) -> DataFrame:
    o = well_formed(docs).select("fetch_id", F.inline("owners"))
    return o.select(
        "fetch_id", "owner_pos", "name",
        F.coalesce(F.lower(F.col("raw_flag")) == "true", F.lit(False)).alias("ten_pct"),
        "raw_flag",
    )


def explode_footnotes(docs: DataFrame) -> DataFrame:
    return well_formed(docs).select("fetch_id", F.inline("footnotes"))
