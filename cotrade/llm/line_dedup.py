"""Removal of lines that many documents share, such as menus, licences and notices.

Lines are exploded, normalised and hashed. Documents are counted for each hash, with partial
counts before the shuffle, so a line that stands in every document is no hot spot. What goes
back to a document is only the places of the lines it loses; its text is put together again from
what lies between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.llm.columns import ascii_lower
from cotrade.sources.tables import cut_lineage, read_table

BLANKS = " \t\n\x0b\x0c\r"


def without_lines(lines: Column, places: Column) -> Column:
    """An array without the elements at `places`, which ascend from 0."""
    cuts = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    between = F.transform(F.sequence(F.lit(0), F.size(places)), lambda i: F.slice(lines, F.get(cuts, i) + 2, F.get(cuts, i + 1) - F.get(cuts, i) - 1))
    return F.flatten(between)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs without lines that at least `min_docs` documents hold, except in the document with the
    largest key. Adds n_lines (before) and n_dropped, replacing columns of those names.

    Lines are compared without white space at their ends and with A-Z in lower case; shorter ones
    than `min_chars` always stay. Rows with one key are one document, and so are rows without a
    key, which stand before all others. An empty or null text is one empty line and stays as it is."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    # rows with one key may differ in text
    row = [F.struct(F.col(key).alias("key")).alias("_doc"), F.xxhash64(text).alias("_copy")]
    line = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    long = docs.select(*row, F.posexplode(lines).alias("at", "line")).filter(F.length(F.btrim("line", F.lit(BLANKS))) >= min_chars)
    # two hashes, as one alone would meet by chance among billions of lines
    hashed = long.select("_doc", "_copy", "at", F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))
    hashed = cut_lineage(hashed, docs.sparkSession, "lines")
    shared = hashed.groupBy("h1", "h2").agg(F.count_distinct("_doc").alias("n"), F.max("_doc").alias("last")).filter(F.col("n") >= min_docs)
    lost = hashed.join(shared, ["h1", "h2"]).filter("_doc <> last").groupBy("_doc", "_copy").agg(F.sort_array(F.collect_set("at")).alias("_places"))

    kept = F.array_join(without_lines(lines, F.col("_places")), "\n")
    joined = docs.drop("n_lines", "n_dropped").select("*", *row).join(lost, ["_doc", "_copy"], "left")
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size("_places"), F.lit(0)).cast("long"),
        text: F.when(F.col("_places").isNull(), F.col(text)).otherwise(kept),
    }).drop("_doc", "_copy", "_places")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps without its shared lines, as a checksum, with line counts."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
