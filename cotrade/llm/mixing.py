"""Interleaving of sources to target weights.

Each source's documents are cut into blocks of equal size. Every block is a unit of work
under Pfair scheduling: block k of a source with weight w may be placed from slot floor(k/w)
on and must be placed before slot ceil((k+1)/w). Taking the earliest deadline first
keeps every source within one block of its share at every point of the order.

Weights are whole numbers out of their sum, so the schedule stays exact however long it gets.
Sources, weights and slots are kept in tables. One task works out the schedule, a step for
each block, and holds only sources that have begun and have blocks left."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.llm.batches import map_batches
from cotrade.sources.tables import cut_lineage, read_table

BLOCK_BYTES = 1 << 16
#: Rows numbered in one place.
RUN_ROWS = 20_000
TEMPERATURE = 0.5
#: About what all weights add up to as whole numbers.
WHOLE = 1 << 60


def schedule(sources: Iterable[tuple[str, int, int]], whole: int) -> Iterator[tuple[str, int, int]]:
    """(source, block, slot) of every block, by slot. sources: name, weight out of `whole` and
    number of blocks, the heaviest first. Slots of sources that have run out stay empty if
    no other block may be placed yet."""
    coming = iter(sources)
    new = next(coming, None)
    waiting: list = []
    ready: list = []
    now = 0
    while new or waiting or ready:
        while waiting and waiting[0][0] <= now:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        if new and (not ready or -(-whole // new[1]) <= ready[0][0]):
            (source, weight, blocks), k = new, 0
            new = next(coming, None)
        elif ready:
            _, source, k, weight, blocks = heapq.heappop(ready)
        else:
            now = waiting[0][0]
            continue
        yield source, k, now
        now += 1
        k += 1
        if k < blocks:
            heapq.heappush(waiting, (k * whole // weight, -(-(k + 1) * whole // weight), source, k, weight, blocks))


def block_slots(sizes: DataFrame, weights: dict[str, float], block_size: int) -> DataFrame:
    """(_source, _block, _slot) for every block of the sources in `sizes` (_source, size)."""
    spark = sizes.sparkSession
    given = spark.createDataFrame([("=" + s, float(w)) for s, w in weights.items()], "_source string, given double")
    shares = sizes.join(given, "_source", "left").withColumn("share", F.coalesce("given", F.pow("size", F.lit(TEMPERATURE))))
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    weight = F.greatest(F.round(F.col("share") / total * WHOLE).cast("long"), F.lit(1))
    shares = cut_lineage(shares.select("_source", weight.alias("weight"), (F.floor(F.col("size") / block_size) + 1).alias("blocks")), spark, "shares")
    whole = shares.agg(F.sum("weight")).first()[0] or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for some in batched(schedule(sources, whole), 1 << 16):
            names, blocks, slots = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(blocks, pa.int64()), pa.array(slots, pa.int64())], ["_source", "_block", "_slot"])

    heaviest_first = shares.repartition(1).sortWithinPartitions(F.desc("weight"), "_source")
    return cut_lineage(map_batches(heaviest_first, place, "_source string, _block long, _slot long"), spark, "slots")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", key: str = "doc_id",
        size: Column | None = None, block_size: int = BLOCK_BYTES, seed: int = 7) -> DataFrame:
    """Adds slot (the place of a row's block in the mix) and place_in_block, replacing columns of
    those names; ordered by both, the rows follow the target weights.

    weights: a positive number for each source; without it, or for a source that it lacks, the
    square root of the source's size. Every row appears once: when a source runs out, its
    later slots stay empty and the others go on in proportion. Rows are drawn in random
    order within a source. A null source is a source of its own. size: what a row weighs, by
    default its text's bytes."""
    spark = docs.sparkSession
    size = size if size is not None else F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    names = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.drop("slot", "place_in_block").withColumns({"_source": names, "_size": size.cast("long")})
    rows = rows.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key), "_size"))
    # A source's rows are numbered in runs: random parts of it, small enough for one task.
    runs = max(1, docs.count() // RUN_ROWS)
    rows = rows.withColumn("_run", F.pmod("_draw", F.lit(runs)))
    totals = rows.groupBy("_source", "_run").agg(F.sum("_size").alias("_total"))
    earlier = W.partitionBy("_source").orderBy("_run").rowsBetween(W.unboundedPreceding, -1)
    totals = cut_lineage(totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0))), spark, "runs")
    placed_blocks = block_slots(totals.groupBy("_source").agg(F.sum("_total").alias("size")), weights or {}, block_size)

    # the slots of the blocks that each run reaches into
    first = F.floor(F.col("_before") / block_size)
    reached = F.sequence(first, F.floor((F.col("_before") + F.col("_total")) / block_size))
    of_run = totals.withColumn("_block", F.explode(reached)).join(placed_blocks, ["_source", "_block"])
    of_run = of_run.groupBy("_source", "_run", "_before").agg(F.sort_array(F.collect_list(F.struct("_block", "_slot")))["_slot"].alias("_slots"))

    in_run = W.partitionBy("_source", "_run").orderBy("_draw", key)
    up_to = F.sum("_size").over(in_run.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("_size")
    placed = rows.withColumn("_at", up_to).join(of_run, ["_source", "_run"])
    at = F.col("_at") + F.col("_before")
    block = F.floor(at / block_size)
    slot = F.get("_slots", (block - first).cast("int"))
    return placed.withColumns({"slot": slot, "place_in_block": at - block * block_size}).drop(
        "_source", "_size", "_draw", "_run", "_at", "_before", "_slots")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that weighs sources by the square root of their size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", size.alias("size"))
    return mix(docs, size=F.col("size")).select("doc_id", "source", "size", "slot", "place_in_block")


def mix_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents in mixed order, part file after part file."""
    return mix(docs).repartitionByRange("slot", "place_in_block").sortWithinPartitions("slot", "place_in_block").select(docs.columns)
