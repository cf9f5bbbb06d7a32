"""Token ids on disk, with constant-time access by document key.

Documents are written in ascending key order into shards. A shard has two files:

- `<name>.ids`: the raw ids of its documents one after another, little-endian, as unsigned
  16-bit integers if the vocabulary allows it, else 32-bit ones;
- `<name>.index`: the documents' keys and offsets, and a minimal perfect hash over the
  distinct keys whose slots hold a fingerprint of the key and the position of its first document.

A lookup computes one slot, compares the fingerprint and reads one range of the payload.
The table `manifest` lists the shards that count: a task that is run again writes files
under new names, and only those of the run that ended are named there."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.llm.batches import map_batches, slices_by_bytes, tokenizer_path
from cotrade.llm.word_encoder import shared_encoder
from cotrade.sources.tables import new_work_path, read_table

READ_IDS = 1 << 20


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys (the finaliser of splitmix64)."""
    x = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1.

    Each level is a bit array twice as long as the keys still without a slot. Keys alone at
    their bit take it; the others go on to the next level. A key's slot is the rank of its bit."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ranks = [np.cumsum(np.bitwise_count(words), dtype=np.int64) for words in levels]
        ends = np.cumsum([r[-1] for r in ranks], dtype=np.int64)
        # slots before each word of a level
        self.before = [r - np.bitwise_count(words) + end - r[-1] for r, words, end in zip(ranks, levels, ends)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            bits = 64 * -(-2 * len(keys) // 64)
            at = (mix(keys, len(levels)) % np.uint64(bits)).astype(np.int64)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or a wrong slot for keys not built in."""
        found, todo = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            at = mix(keys[todo], level) % np.uint64(64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (words[word] >> bit & np.uint64(1)).astype(bool)
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[todo[hit]] = before[word[hit]] + np.bitwise_count(below[hit])
            todo = todo[~hit]
        return found


class ShardIndex:
    """Where the documents of one shard lie in its payload."""

    def __init__(self, keys: np.ndarray, unkeyed: int, offsets: np.ndarray, hashed: PerfectHash,
                 prints: np.ndarray, first: np.ndarray):
        self.keys, self.unkeyed, self.offsets = keys, unkeyed, offsets
        self.hashed, self.prints, self.first = hashed, prints, first

    @classmethod
    def build(cls, keys: np.ndarray, unkeyed: int, lengths: np.ndarray) -> ShardIndex:
        """keys: those of the documents after the `unkeyed` first ones, ascending."""
        distinct, first = np.unique(keys, return_index=True)
        hashed = PerfectHash.build(distinct)
        slots = hashed.slots(distinct)
        prints, at = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
        prints[slots], at[slots] = cls.print_of(distinct), first + unkeyed
        return cls(keys, unkeyed, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))), hashed, prints, at)

    @staticmethod
    def print_of(keys: np.ndarray) -> np.ndarray:
        return (mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of the first document with each key; -1 if there is none (a key that is
        not in the shard passes with a chance of 1 in 2**32)."""
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64)
        slots = self.hashed.slots(keys)
        return np.where((slots >= 0) & (self.prints[slots] == self.print_of(keys)), self.first[slots], -1)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys, unkeyed=self.unkeyed, offsets=self.offsets, prints=self.prints, first=self.first,
                 **{f"level{i}": words for i, words in enumerate(self.hashed.levels)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        a = np.load(io.BytesIO(data))
        levels = [a[f"level{i}"] for i in range(sum(name.startswith("level") for name in a.files))]
        return cls(a["keys"], int(a["unkeyed"]), a["offsets"], PerfectHash(levels), a["prints"], a["first"])


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Write every document's ids and an end id to shards below `path`, a new folder that
    all executors reach.

    The key is an integer. Documents with a null key come first and can be scanned but not
    looked up; of rows with the same key all are written, and a lookup gives the first. A
    null or empty text has the end id alone. Other columns are ignored."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = shared_encoder(definition.value)
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        store, folder = pyarrow.fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        shard, name = TaskContext.get().partitionId(), f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        keys, lengths, unkeyed = [], [], 0
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in _chain(first, batches):
                for part in slices_by_bytes(batch, "text"):
                    known = part.column("key").drop_null()
                    unkeyed += part.num_rows - len(known)
                    keys.append(known.to_numpy())
                    for ids in encoder.encode(part.column("text").to_pylist()):
                        ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(kind)
                        lengths.append(len(ids))
                        out.write(ids.tobytes())
        index = ShardIndex.build(np.concatenate(keys), unkeyed, np.array(lengths, np.int64))
        with store.open_output_stream(f"{folder}/{name}.index") as out:
            out.write(index.to_bytes())
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "id_bytes": int(kind[-1]), "n_docs": len(lengths), "n_ids": sum(lengths)}])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    manifest = map_batches(ordered, write, "shard long, name string, id_bytes long, n_docs long, n_ids long")
    manifest.write.parquet(f"{path}/manifest")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids) of every document below `path`: start counts the ids of all
    documents before it, and ids holds little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pyarrow.fs.FileSystem.from_uri(path)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{folder}/{shard['name']}.index") as f:
                index = ShardIndex.from_bytes(f.read())
            # a document's place comes from the hash, and from its rank among rows of one key
            rank = np.arange(len(index.keys)) - np.searchsorted(index.keys, index.keys)
            places = np.concatenate((np.arange(index.unkeyed), index.find(index.keys) + rank))
            starts, ends = index.offsets[places], index.offsets[places + 1]
            keys = pa.array(np.concatenate((np.zeros(index.unkeyed, np.int64), index.keys)), mask=np.arange(len(places)) < index.unkeyed)
            width = shard["id_bytes"]
            with store.open_input_file(f"{folder}/{shard['name']}.ids") as f:
                at = 0
                while at < len(places):
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_IDS, "right")))
                    data = f.read_at(int(ends[to - 1] - starts[at]) * width, int(starts[at]) * width)
                    ids = np.frombuffer(data, f"<u{width}").astype("<u4")
                    cuts = (starts[at:to] - starts[at]).tolist() + [len(ids)]
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(at, to - at), pa.array(starts[at:to] + shard["before"]), pa.array(ends[at:to] - starts[at:to]),
                         pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["key", "start", "n_tokens", "ids"])
                    at = to

    manifest = spark.read.parquet(f"{path}/manifest")
    # one row per shard
    earlier = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    # a task for each shard, however small the manifest is
    return map_batches(shards.repartition(max(1, manifest.count())), read, "key long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write all documents as token files, by default in the shared work folder, and read them
    back: each document's place among all ids, its length and a checksum of its ids."""
    path = path or new_work_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir), path)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
