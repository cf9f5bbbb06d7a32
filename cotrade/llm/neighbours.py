"""Nearest vectors by cosine, found by multi-index hashing of binary codes.

A rotation learned from a bounded sample turns each vector into a code of 64 bits, cut into
eight substrings that are each indexed. If two codes differ in at most r bits, some
substring of theirs differs in at most r/8, so probing every substring's index at that
distance retrieves all codes within the radius. Those are compared by the exact cosine. The
radius is learned too: it covers nearly all true neighbours in the sample.

All vectors are dealt at random into blocks and every block of queries visits every block of
vectors, so a task holds one of each and returns a few rows for each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.shipping import send_package
from cotrade.sources.tables import read_table

BITS = 64
PARTS = 8
SAMPLE_ROWS = 8192
#: Share of true neighbours in the sample that the radius covers.
COVERED = 0.98
BLOCK_ROWS = 1 << 15
BLOCK_QUERIES = 2048

_BYTES = np.arange(256, dtype=np.uint8)
#: Differing bits of any two substrings.
_APART = np.bitwise_count(_BYTES[:, None] ^ _BYTES)


def matrix_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Codes:
    """Binary codes under a learned rotation, and the radius to search."""

    def __init__(self, sample: np.ndarray, k: int, seed: int = 7):
        rng, sample = np.random.default_rng(seed), unit(sample)
        self.centre = sample.mean(axis=0)
        _, axes = np.linalg.eigh(np.cov(sample.T).reshape((sample.shape[1],) * 2))
        axes = axes.T[::-1][:BITS]
        turned = []
        while sum(t.shape[1] for t in turned) < BITS:
            turned.append(axes.T @ self._rotation((sample - self.centre) @ axes.T, rng))
        self.directions = np.hstack(turned)[:, :BITS]
        self.radius = self._radius(sample, k)

    @staticmethod
    def _rotation(points: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
        """Turns the points so that they lie close to the corners of a cube."""
        turn, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(points @ turn >= 0, 1.0, -1.0).T @ points)
            turn = (left @ right).T
        return turn

    def _radius(self, sample: np.ndarray, k: int, queries: int = 512) -> int:
        near = sample[:queries] @ sample.T
        np.fill_diagonal(near, -2)
        best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
        codes = self.encode(sample)
        apart = np.bitwise_count(codes[: len(near), None] ^ codes[best]).sum(axis=2)
        return int(np.quantile(apart, COVERED, method="higher")) if apart.size else BITS

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of unit vectors, one byte for each substring."""
        return np.packbits((vectors - self.centre) @ self.directions >= 0, axis=1)


class SubstringIndex:
    """The rows of a block by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        self.sizes = [np.bincount(codes[:, p], minlength=256) for p in range(PARTS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from `code` in at most `radius` bits."""
        met = np.zeros(len(self.codes), bool)
        for p in range(PARTS):
            probed = _APART[code[p]] <= radius // PARTS
            met[self.rows[p][np.repeat(probed, self.sizes[p])]] = True
        rows = np.flatnonzero(met)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, key, score): for each row where `queries` holds, the k nearest found among
    all rows with another key, nearest first and equal ones by key; all of them if there are
    fewer. score is the cosine in double precision.

    Vectors that are null, zero, of another length than most, or hold nulls or non-finite
    numbers take no part, nor do rows with a null key. A key that occurs in several rows is
    searched for once. Other columns are not read."""
    spark = vectors.sparkSession
    send_package(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asked").alias("asked"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"query_id {kind}, {key} {kind}, score double"
    if usual is None:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), key, "score")
    rows = rows.filter(F.size("vector") == usual["length"])
    drawn = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1_000_000)) < int(1_000_000 * min(1, sample_rows / usual["n"])) + 1
    # about sample_rows rows
    sample = matrix_of(rows.filter(drawn).select("vector").toArrow()["vector"])
    if len(sample) < 2:
        sample = matrix_of(rows.select("vector").limit(2).toArrow()["vector"])
    codes = spark.sparkContext.broadcast(Codes(sample, k))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        ids, targets = held["id"].to_numpy(), asked["id"].to_numpy()
        if len(ids) and len(targets):
            points, wanted = unit(matrix_of(held["vector"])), unit(matrix_of(asked["vector"]))
            index, radius = SubstringIndex(codes.value.encode(points)), codes.value.radius
            for target, point, code in zip(targets, wanted, codes.value.encode(wanted)):
                reach = radius
                others = np.count_nonzero(ids != target)
                while True:
                    near = index.within(code, reach)
                    near = near[ids[near] != target]
                    if len(near) >= min(k, others):
                        break
                    reach += PARTS
                scores = points[near] @ point
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), target), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [targets[:0], ids[:0], np.empty(0)]
        return pa.table(dict(zip(("query_id", key, "score"), columns)))

    # every pair of a block of vectors and a block of queries meets once
    blocks, turns = -(-usual["n"] // BLOCK_ROWS), max(1, -(-usual["asked"] // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("id", F.lit(13)), F.lit(blocks)).cast("int")
    turn = F.pmod(F.xxhash64("id", F.lit(17)), F.lit(turns)).cast("int")
    held = rows.select("id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    asked = rows.filter("asked").dropDuplicates(["id"])
    asked = asked.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), turn.alias("turn"))
    found = held.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInArrow(search, schema)
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), key)))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
