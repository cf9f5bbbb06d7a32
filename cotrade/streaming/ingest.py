"""Continuous extraction of landed responses and register pages.

Both extractions are stateless per row, so they run as plain streaming queries: each new
file in the landing folder is decoded and parsed once and appended to the output; the
checkpoint records which files are done. Corrupt documents go to a quarantine table in the
same micro-batch. Outputs are partitioned by micro-batch id and each batch overwrites only
its own partition, so a batch replayed after a failure replaces its earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.operators.filings import attribute_transactions
from cotrade.sources import ownership as own
from cotrade.sources.landing import landed_view
from cotrade.sources.register import scan_html_register

RESPONSES_DDL = "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, body binary"
PAGES_DDL = "page_no bigint, fetched_at timestamp, html string"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def run_response_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, pairs_dir: str,
                        quarantine_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every response file now in landing_dir (then stop): transaction x owner
    pairs of well-formed ownership documents to pairs_dir, corrupt documents (fetch_id,
    url) to quarantine_dir."""
    reader = spark.readStream.schema(RESPONSES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = own.ownership_docs(landed_view(reader.parquet(landing_dir), kinds=("document",)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(attribute_transactions(batch), pairs_dir, batch_id)
        _write_batch(batch.filter(F.col("corrupt")).select("fetch_id", "url"), quarantine_dir, batch_id)
        batch.unpersist()

    q = (docs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_register_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str, rows_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every register page file now in landing_dir (then stop), appending the
    register rows to rows_dir."""
    reader = spark.readStream.schema(PAGES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = scan_html_register(reader.parquet(landing_dir))
    q = (rows.writeStream.format("parquet").option("path", rows_dir)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_pairs(spark: SparkSession, pairs_dir: str) -> DataFrame:
    return spark.read.parquet(pairs_dir).drop("batch_id")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).drop("batch_id")


def read_register_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    return spark.read.parquet(rows_dir)
