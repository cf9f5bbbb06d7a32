"""Landed tables and file sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

US_TRADE_COLUMNS = [
    "accession_url", "buyer", "issuer", "ticker", "trade_date", "filing_date", "price",
    "price_min_from_note", "price_max_from_note", "shares", "transaction_code", "xml_url",
]

FI_REGISTER_COLUMNS = [
    "pub_date", "issuer", "pdmr", "position", "associated", "nature", "instrument",
    "instrument_type", "isin", "tx_date", "volume", "unit", "price", "currency", "status",
    "details",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table (one file or a folder of part files)."""
    return spark.read.parquet(table_path(tables_dir, name))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def register_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_pages")


def us_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "us_trades")


def fi_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fi_trades")


#: Work folders that this process has named.
made: list[str] = []


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir, where jobs put tables they write
    for themselves (outputs, lineage cuts, streaming state). It must be set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work directory, unique to this call. All folders of an
    application lie in one, so they can be removed together."""
    path = f"{work_dir(spark)}/{spark.sparkContext.applicationId}/{label}/{uuid.uuid4().hex}"
    made.append(path)
    return path


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Remove work folders that this process named; other paths are left alone."""
    for path in paths:
        if path in made:
            p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
            made.remove(path)


def remove_work(spark: SparkSession) -> None:
    """Remove all work folders of this process; results read from them are gone."""
    remove_folders(spark, list(made))


def cut_lineage(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Materialise df as Parquet in the shared work folder and read it back.

    Used where a plan is reused several times or iterated, so that a lost executor
    recomputes from the written table rather than from the whole lineage."""
    path = new_work_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _place(spark: SparkSession, path: str) -> str:
    """A path as its file system names it, with the scheme and without . or .. or a last slash."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(p).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}".rstrip("/")


def guard_output(spark: SparkSession, output_path: str, *input_paths: str) -> None:
    """Refuse to write a job's result over one of its inputs, into it or around it."""
    out = _place(spark, output_path) + "/"
    for p in input_paths:
        source = _place(spark, p) + "/"
        if out.startswith(source) or source.startswith(out):
            raise ValueError(f"output {output_path} would overwrite input {p}")


# CSV sink ---------------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "nullValue": "",
    # keep padded text exactly as it is (the writer trims by default)
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_trades_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with one header line per file, replacing earlier content of the folder.

    Fields with commas, quotes or line breaks are quoted and quotes doubled. An empty
    table still gets a header (Spark writes one header-only file for it)."""
    out = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def with_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """df with every listed column that it lacks added as null text."""
    return df.withColumns({c: F.lit(None).cast("string") for c in columns if c not in df.columns})


def read_csv_by_headings(spark: SparkSession, path: str, named: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The CSV files of a folder as text columns, each file by its own heading line; columns that
    a file lacks are null. `named` may rename the columns of files with the same headings.

    The headings come from an extra pass over the start of each file, read as plain lines."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("headings"))
    alike = first.groupBy("headings").agg(F.collect_list("file_path").alias("files")).orderBy("headings").collect()
    parts = [spark.read.options(**CSV_OPTIONS).csv([unquote(f) for f in row.files]) for row in alike]
    if not parts:
        raise ValueError(f"no headings in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(named, parts))


def read_trades_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a trade CSV folder as text columns matched by header name (any column order);
    only empty fields become null. Listed columns missing from the file are null."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    have = set(df.columns)
    return df.select([F.col(f"`{c}`") if c in have else F.lit(None).cast("string").alias(c) for c in columns])
