"""Helpers shared by the Arrow functions of this package."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cotrade.shipping import keep_batches_small, send_package

Batches = Iterator[pa.RecordBatch]


def prepare(spark: SparkSession) -> None:
    """Make this package importable on the executors and keep batches of texts small."""
    send_package(spark)
    keep_batches_small(spark)


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str | T.StructType) -> DataFrame:
    """mapInArrow with this package importable on the executors."""
    prepare(df.sparkSession)
    return df.mapInArrow(function, schema)


def add_column(df: DataFrame, name: str, function: Callable[..., pa.Array], kind: str, *columns: Column) -> DataFrame:
    """Add (or replace) the column that `function` makes from Arrow arrays of `columns`. It
    is computed once, whatever later filters and projections use."""
    prepare(df.sparkSession)
    function.__annotations__ = dict.fromkeys(function.__code__.co_varnames[: len(columns)], pa.Array) | {"return": pa.Array}
    return df.withColumn(name, F.arrow_udf(function, kind).asNondeterministic()(*columns))


def remainder(key: str | Column, parts: int) -> Column:
    """crc32 of a key's text, modulo parts: the fixed split into folds (a null key: of '')."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def byte_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, one after another, and where each text starts and
    the last one ends. Nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices_by_bytes(batch: pa.RecordBatch, text: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` text bytes each (at least one row)."""
    _, at = byte_offsets(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
