"""One pass over the landed HTTP responses.

The responses table is dominated by its body column. Every ingest step needs a different
kind of payload (daily indexes, filing index pages, XML documents), and Parquet reads a
column chunk whole whatever the row filter, so separate filtered scans would each read all
bodies. Instead the table is scanned once into a compact view: fetch metadata plus, per
kind, the decoded payload (index text, the .xml links of an index page, acceptance marks
and the parsed ownership document). The bodies themselves are dropped. Ingest jobs write
this view once to the shared work folder and read it from there for every later step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrade.shipping import keep_batches_small, ship_by_value
from cotrade.sources.edgar_index import GZIP_MAGIC, gunzip_if_compressed
from cotrade.sources.ownership import DOC_FIELDS_ARROW, DOC_FIELDS_DDL, OWNERSHIP_MARKER, parse_ownership_xml

ship_by_value(__name__)

XML_HREF = r'(?i)href="([^"]+\.xml)"'

VIEW_DDL = (
    "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, "
    "kind string, index_text string, hrefs array<string>, accepted boolean, is_ownership boolean, "
    f"doc struct<{DOC_FIELDS_DDL}>"
)

#: Documents that are held parsed in Python at a time.
PARSED_AT_ONCE = 100


def response_kind(url: Column) -> Column:
    """'index' (daily form index), 'index_page' (filing index page), 'document' (.xml) or
    'other'."""
    return (
        F.when(url.endswith(".idx"), F.lit("index"))
        .when(url.endswith("-index.htm"), F.lit("index_page"))
        .when(F.lower(url).endswith(".xml"), F.lit("document"))
        .otherwise(F.lit("other"))
    )


def parse_bodies(bodies: pa.Array) -> pa.Array:
    """The parsed document of each body, null for null."""
    doc_type = pa.struct(DOC_FIELDS_ARROW)
    parts = [pa.array([], doc_type)]
    for start in range(0, len(bodies), PARSED_AT_ONCE):
        some = bodies.slice(start, PARSED_AT_ONCE).to_pylist()
        parts.append(pa.array([None if b is None else parse_ownership_xml(b) for b in some], doc_type))
    return pa.concat_arrays(parts)


def _with_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns(["own_body"]).append_column("doc", parse_bodies(batch.column("own_body")))


def landed_view(responses: DataFrame, kinds: tuple[str, ...] | None = None, parse: bool = True) -> DataFrame:
    """The compact view (VIEW_DDL) of the responses, from a single scan of the table.

    kinds keeps only responses of those kinds, and is applied before any decoding (a step
    that needs only index texts never parses a document). With parse=False documents
    get their acceptance marks but are not parsed, so no Python worker runs."""
    r = responses.select("fetch_id", "url", "fetched_at", "status", "content_type", "body")
    kind = response_kind(F.col("url"))
    if kinds is not None:
        r = r.filter(kind.isin(*kinds))
    ok = F.col("status") == 200
    # every byte is a Latin-1 character, so bad encodings are searched like any other body
    text = F.decode("body", "ISO-8859-1")
    index_body = F.when((kind == "index") & ok, F.col("body"))
    packed = F.startswith("body", F.lit(GZIP_MAGIC))
    accepted = (
        (kind == "document") & ok
        & F.coalesce(F.lower(F.col("content_type")).contains("xml"), F.lit(False))
        & F.coalesce(F.length("body") > 0, F.lit(False))
    )
    marked = r.select(
        "fetch_id", "url", "fetched_at", "status", "content_type", kind.alias("kind"),
        F.when(packed, index_body).alias("packed_index"), F.when(~packed, index_body).alias("plain_index"),
        F.when((kind == "index_page") & ok, F.regexp_extract_all(text, F.lit(XML_HREF), 1)).alias("hrefs"),
        accepted.alias("accepted"),
        (accepted & (F.instr(text, OWNERSHIP_MARKER) > 0)).alias("is_ownership"),
        F.col("body"),
    )
    if kinds is None or "index" in kinds:
        keep_batches_small(responses.sparkSession, compressed=True)
        # an index is as long as its day has filings, so plain ones stay out of Python
        index_text = F.decode(F.coalesce("plain_index", gunzip_if_compressed("packed_index")), "ISO-8859-1")
    else:
        index_text = F.lit(None).cast("string")
    decoded = marked.select(
        "fetch_id", "url", "fetched_at", "status", "content_type", "kind",
        index_text.alias("index_text"), "hrefs", "accepted", "is_ownership",
        F.when(F.col("is_ownership"), F.col("body")).alias("own_body"),
    )
    if parse:
        keep_batches_small(responses.sparkSession)
        if kinds is not None and "index" not in kinds:
            return decoded.mapInArrow(_with_docs, VIEW_DDL)
        # of the same kind as the gunzip, so one Python worker a task does both; decoded index texts stay
        # out of Python, and each body is parsed once, whatever later steps use
        parsed = F.arrow_udf(parse_bodies, f"struct<{DOC_FIELDS_DDL}>").asNondeterministic()
        return decoded.withColumn("doc", parsed("own_body")).drop("own_body")
    return decoded.drop("own_body").withColumn("doc", F.lit(None).cast(f"struct<{DOC_FIELDS_DDL}>"))
