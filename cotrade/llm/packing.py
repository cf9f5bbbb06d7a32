"""Packing of documents into fixed-length training sequences.

Documents are cut at the sequence length; full pieces fill a sequence of their own. What
is left of each document is packed by first-fit decreasing: pieces are taken longest first
and each goes into the first sequence with room. A tournament tree over the sequences' free
space finds that sequence in logarithmic time. Packing runs independently in randomised
groups of pieces, so it needs no shuffle and a task holds one window of piece lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cotrade.llm.batches import map_batches, slices_by_bytes, tokenizer_path
from cotrade.llm.word_encoder import shared_encoder
from cotrade.sources.tables import cut_lineage, read_table

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 4096
WINDOW_GROUPS = 8


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item, numbered from 0, and the item's offset in its bin."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    # node i has children 2i and 2i + 1 and holds the largest free space below it
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, need in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, start, length, doc_tokens, ids): every document's ids and an end id, cut into
    pieces of at most `capacity` ids. ids holds little-endian unsigned 32-bit integers.

    A null or empty text is one piece with the end id alone. Repeated rows are cut like any
    other."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            for part in slices_by_bytes(batch, "text"):
                rows, starts, totals, pieces = [], [], [], []
                for row, ids in enumerate(encoder.encode(part.column("text").to_pylist())):
                    ids += end
                    for at in range(0, len(ids), width):
                        rows.append(row)
                        starts.append(at // 4)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[at : at + width])
                lengths = pa.array([len(p) // 4 for p in pieces], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), lengths,
                     pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())],
                    ["key", "start", "length", "doc_tokens", "ids"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    cut_rows = map_batches(source, cut, f"key {kind}, start long, length long, doc_tokens long, ids binary")
    return cut_rows.withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES, seed: int = 7) -> DataFrame:
    """Place every row of `pieces` (any columns, with a length of at most `capacity`) in a
    sequence: adds sequence_id and offset, replacing columns of those names.

    Offsets in a sequence are gapless from 0. Each task gathers a window of rows, deals them
    at random, with a fixed seed, into groups of about `group_pieces` and packs each group.
    Sequences of one task have rising ids, so an order of the input is kept window by window.
    A null length counts as 0."""
    kept = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        used = TaskContext.get().partitionId() << 40
        for window in _windows(batches, group_pieces * WINDOW_GROUPS):
            lengths = window.column("length").fill_null(0).to_numpy(zero_copy_only=False)
            ids, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            full = lengths >= capacity
            ids[full] = used + np.arange(full.sum())
            used += int(full.sum())
            rest = rng.permutation(np.flatnonzero(~full))
            for group in np.array_split(rest, max(1, round(len(rest) / group_pieces))):
                bins, at = first_fit_decreasing(lengths[group], capacity)
                ids[group], offsets[group] = used + bins, at
                used += int(bins.max(initial=-1)) + 1
            yield pa.RecordBatch.from_arrays([*window.columns, pa.array(ids), pa.array(offsets)], [*window.schema.names, "sequence_id", "offset"])

    return map_batches(kept, place, schema)


def _windows(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Join batches until they have at least `rows` rows or about 64 MB."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows or sum(b.nbytes for b in held) >= 64 << 20:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _digests(docs: DataFrame, tokenizer_dir: str | None, key: str = "doc_id") -> DataFrame:
    pieces = token_pieces(docs, tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir), key=key)
    return pieces.select(key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")


def _stored_place(docs: DataFrame) -> Column:
    """Where a row stands: by part file and row in it, or by partition if docs isn't read from Parquet."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        docs.select(place)
    except AnalysisException:
        return F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))
    return place


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level tokens: one row per piece with
    its place in the document and in its sequence, and a checksum of its ids."""
    return pack(_digests(read_table(spark, tables_dir, "documents"), tokenizer_dir))


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the packing plan of the documents it is given, in their stored order.
    Spark reads the largest files first, so the order is restored before packing."""
    placed = docs.select(F.struct("doc_id", _stored_place(docs).alias("at")).alias("key"), "text")
    digests = cut_lineage(_digests(placed, None, key="key"), spark, "pieces")
    # a later part file can have a longer number
    order = [F.length("key.at.file"), "key.at.file", "key.at.row", "start"]
    ordered = digests.repartitionByRange(*order).sortWithinPartitions(*order)
    return pack(ordered.select("key.doc_id", *digests.columns[1:]))
