"""Modified Kneser-Ney models over the characters of texts, one per group of texts.

A run is a character with the three before it. Characters are Unicode code points, so the models
tell all letters, digits and marks of every script apart. Spark counts the runs of all texts and works
out their probabilities as tables, so a model may be of any size. The commonest runs are sent to the tasks
that score texts; the others are joined to the texts in which they occur."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.llm.batches import map_batches, slices_by_bytes
from cotrade.sources.tables import cut_lineage

#: Characters before the last one of a run.
BEFORE = 3
#: A character is its code point plus one; zeros stand before a text's start.
BITS = 21
BLOCK = 1 << 18
#: Different runs that a counting task holds before it passes them on.
HELD = 1 << 20
#: Runs sent to every task, at 20 bytes each.
SENT = 1 << 21

KEYS = ["group_key", "before", "last"]


def character_runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of characters: the three before each as one number, the character, and where in
    the block each text starts and ends."""
    joined, ends = "".join(texts), np.cumsum([0, *map(len, texts)])
    for start in range(0, len(joined), BLOCK):
        end, halo = min(start + BLOCK, len(joined)), min(start, BEFORE)
        found = np.frombuffer(joined[start - halo : end].encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = np.concatenate((np.zeros(BEFORE - halo, np.int64), found.astype(np.int64) + 1))
        bounds = np.clip(ends, start, end) - start
        within = np.arange(start, end) - np.repeat(ends[:-1], np.diff(bounds))
        before = np.zeros(end - start, np.int64)
        for back in range(1, BEFORE + 1):
            before |= np.where(within >= back, symbols[BEFORE - back : len(symbols) - back], 0) << BITS * (back - 1)
        yield before, symbols[BEFORE:], bounds


def count_runs(texts: DataFrame, group: Column, text: Column) -> DataFrame:
    """(group_key, before, last, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[str, int] = {}
        held: list[pa.Table] = []

        def summed() -> pa.Table:
            return pa.concat_tables(held).group_by(["group", "before", "last"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["group", "before", "last", "n"])

        def named(runs: pa.Table) -> list[pa.RecordBatch]:
            names = pa.array(list(number), pa.string()).take(runs["group"].combine_chunks())
            return pa.table([names, runs["before"], runs["last"], runs["n"]], [*KEYS, "n"]).to_batches(1 << 16)

        for part in (p for b in batches for p in slices_by_bytes(b, "text")):
            member = np.array([number.setdefault(g, len(number)) for g in part.column("group_key").to_pylist()], np.int64)
            for before, last, bounds in character_runs([t or "" for t in part.column("text").to_pylist()]):
                runs = pa.table({"group": np.repeat(member, np.diff(bounds)), "before": before, "last": last, "n": np.ones(len(last), np.int64)})
                held.append(runs.group_by(["group", "before", "last"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["group", "before", "last", "n"]))
            if sum(h.num_rows for h in held) > HELD:
                held = [summed()]
                if held[0].num_rows > HELD // 2:
                    yield from named(held.pop())
        if held:
            yield from named(summed())

    rows = texts.select(group.cast("string").alias("group_key"), text.cast("string").alias("text"))
    return map_batches(rows, count, "group_key string, before long, last long, n long").groupBy(*KEYS).agg(F.sum("n").alias("n"))


def with_discounts(runs: DataFrame) -> DataFrame:
    """Adds _off, what modified Kneser-Ney smoothing takes off each count, from its group's counts of counts."""
    times = runs.groupBy("group_key").agg(*[F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"_n{k}") for k in (1, 2, 3, 4)])
    y = F.col("_n1") / (F.col("_n1") + 2 * F.col("_n2"))
    off = [F.least(F.greatest(k - (k + 1) * y * F.col(f"_n{k + 1}") / F.col(f"_n{k}"), F.lit(0.0)), F.lit(0.95 * min(k, 2) if k < 3 else 2.8)) for k in (1, 2, 3)]
    times = times.select("group_key", F.array(*off).alias("_offs"))
    # one row for each group
    return runs.join(F.broadcast(times), "group_key").withColumn("_off", F.get("_offs", F.least("n", F.lit(3)).cast("int") - 1)).drop("_offs")


def run_bits(counts: DataFrame) -> DataFrame:
    """(group_key, before, last, n, bits): -log2 of each run's probability given its first characters.

    Shorter runs count the different characters that come before them."""
    shorter = lambda kept: F.col("before").bitwiseAND(F.lit((1 << BITS * kept) - 1))
    levels = [counts]
    for kept in range(BEFORE - 1, -1, -1):
        levels.append(levels[-1].groupBy("group_key", shorter(kept).alias("before"), "last").agg(F.count(F.lit(1)).alias("n")))
    known = None
    for kept, runs in enumerate(reversed(levels)):
        same = W.partitionBy("group_key", "before")
        runs = with_discounts(runs).withColumns({"_all": F.sum("n").over(same), "_saved": F.sum("_off").over(same), "_kinds": F.count(F.lit(1)).over(same)})
        if known is None:
            runs = runs.withColumn("_lower", 1 / F.col("_kinds"))
        else:
            runs = runs.withColumn("_shorter", shorter(kept - 1)).join(known, ["group_key", "_shorter", "last"])
        runs = runs.withColumn("p", (F.col("n") - F.col("_off") + F.col("_saved") * F.col("_lower")) / F.col("_all"))
        known = runs.select("group_key", F.col("before").alias("_shorter"), "last", F.col("p").alias("_lower"))
    return runs.select(*KEYS, "n", (-F.log2("p")).alias("bits"))


class CommonRuns:
    """The bits of runs, found by binary search: first what comes before, then the last character."""

    def __init__(self, runs: pa.Table):
        names = runs["group_key"].combine_chunks().dictionary_encode()
        self.groups = {name: k for k, name in enumerate(names.dictionary.to_pylist())}
        self.before, place = np.unique(runs["before"].to_numpy(), return_inverse=True)
        keys = self._keys(names.indices.to_numpy().astype(np.int64), place, runs["last"].to_numpy())
        order = np.argsort(keys)
        self.keys, self.bits = keys[order], runs["bits"].to_numpy()[order].astype(np.float32)

    def _keys(self, groups: np.ndarray, place: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (groups * len(self.before) + place << BITS) | last

    def find(self, groups: np.ndarray, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits of each run, and whether it is among these."""
        if not len(self.keys):
            return np.zeros(len(last)), np.zeros(len(last), bool)
        place = np.minimum(np.searchsorted(self.before, before), len(self.before) - 1)
        keys = self._keys(groups, place, last)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (self.before[place] == before) & (groups >= 0)
        return np.where(known, self.bits[at], 0.0), known


def fit_runs(texts: DataFrame, group: Column, text: Column) -> tuple[CommonRuns, DataFrame | None]:
    """The models of all groups: their commonest runs, and a table of the others if there are any."""
    spark = texts.sparkSession
    runs = cut_lineage(run_bits(cut_lineage(count_runs(texts, group, text), spark, "runs")), spark, "run_bits")
    different = runs.count()
    if different <= SENT:
        return CommonRuns(runs.drop("n").toArrow()), None
    least = runs.select(F.percentile_approx("n", 1 - SENT / different, 10000)).scalar()
    return CommonRuns(runs.filter(F.col("n") > least).drop("n").toArrow()), runs.filter(F.col("n") <= least).drop("n")
