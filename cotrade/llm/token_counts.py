"""Token counts of whole texts.

Texts are encoded in Arrow batches cut to about equal bytes; only the lengths leave the
function. Long texts are encoded in parts that end at safe boundaries, so one huge
document needs no more memory than its own text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.llm.batches import byte_offsets, map_batches, slices_by_bytes, tokenizer_path
from cotrade.llm.word_encoder import shared_encoder
from cotrade.sources.tables import read_table


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit), one row per input row, repeated ones included.

    No begin, end or padding tokens are counted; special strings inside a text count as
    the tokenizer treats them by default. Null and empty texts have 0 bytes and 0 tokens,
    a null key stays null, and other columns are not read."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                column = part.column("text")
                n_bytes = np.diff(byte_offsets(column)[1])
                counts = encoder.count(column.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(n_bytes), pa.array(counts, pa.int64())], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = map_batches(rows, count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document under the lower-casing word tokenizer, and
    whether it exceeds a context of 2048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
