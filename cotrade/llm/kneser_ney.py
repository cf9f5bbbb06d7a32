"""Character n-gram models with Kneser-Ney smoothing, one per group of texts.

UTF-8 bytes are mapped to 64 classes, so an n-gram of four symbols fits in 24 bits. That
bounds a model whatever the corpus: at most 2**24 n-grams for each group. Spark counts the
n-grams over all texts, and each group's model is computed from its counts in a task of its own. The
finished models go to the tasks that score texts a few groups at a time, so there may be any number of
groups. N-grams are found by binary search in a sorted array of their codes."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrade.llm.batches import byte_offsets, map_batches, prepare, slices_by_bytes
from cotrade.sources.tables import cut_lineage

SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
ORDER = 4
BLOCK = 1 << 18
#: Groups whose models are held in memory together, at a few megabytes each.
GROUPS_AT_ONCE = 32


def letter_classes() -> np.ndarray:
    """Class of each byte for telling languages apart: letters without case, everything else a gap."""
    classes = np.zeros(256, np.uint8)
    for i in range(26):
        classes[ord("a") + i] = classes[ord("A") + i] = i + 1
    # bytes of other letters share the remaining classes
    classes[0x80:] = 27 + np.arange(128) % 37
    return classes


def ngram_blocks(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of bytes: the code of the n-gram that ends at each byte
    (symbols before a text's start are 0), and where in the block each text starts and ends."""
    for start in range(0, len(data), BLOCK):
        end = min(start + BLOCK, len(data))
        halo = min(start, ORDER - 1)
        symbols = classes[data[start - halo : end]].astype(np.int32)
        bounds = np.clip(offsets, start, end) - start
        codes = symbols[halo:].copy()
        for back in range(1, ORDER):
            earlier = np.zeros(end - start, np.int32)
            first = max(back - halo, 0)
            earlier[first:] = symbols[halo + first - back : len(symbols) - back]
            for k in range(back):
                inside = offsets[:-1] + k
                earlier[inside[(inside >= start) & (inside < end)] - start] = 0
            codes |= earlier << (SYMBOL_BITS * back)
        yield codes, bounds


def count_ngrams(texts: DataFrame, group: Column, text: Column, classes: np.ndarray) -> DataFrame:
    """(group_key, code, n) over all texts. Rows with a null group are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (p for b in batches for p in slices_by_bytes(b, "text")):
            data, offsets = byte_offsets(batch.column("text"))
            groups = batch.column("group_key").dictionary_encode()
            member = groups.indices.to_numpy()
            for codes, bounds in ngram_blocks(data, offsets, classes):
                owner = np.repeat(member, np.diff(bounds))
                both, n = np.unique(owner.astype(np.int64) << 32 | codes, return_counts=True)
                for g, name in enumerate(groups.dictionary.to_pylist()):
                    mine = both >> 32 == g
                    if mine.any():
                        totals[name] = _add(totals.get(name), both[mine] & 0xFFFFFFFF, n[mine])
        for name, (codes, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes)), pa.array(codes), pa.array(n)], ["group_key", "code", "n"])

    rows = texts.select(group.cast("string").alias("group_key"), text.cast("string").alias("text")).filter("group_key is not null")
    return map_batches(rows, count, "group_key string, code long, n long").groupBy("group_key", "code").agg(F.sum("n").alias("n"))


def _add(held: tuple[np.ndarray, np.ndarray] | None, codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if held is None:
        return codes, n
    every, place = np.unique(np.concatenate((held[0], codes)), return_inverse=True)
    return every, np.bincount(place, np.concatenate((held[1], n))).astype(np.int64)


def _discounts(counts: np.ndarray, modified: bool) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, from the counts of counts."""
    n1, n2, n3, n4 = (max(1, np.count_nonzero(counts == k)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    if not modified:
        return np.array([0, y, y, y])
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.8])


class KneserNey:
    """One group's model: log2 probability of the last symbol of an n-gram given the others."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, modified: bool):
        lower = np.full(1, 1 / SYMBOLS)
        for order in range(1, ORDER):
            # how many different symbols come before each shorter n-gram
            longer = codes
            for k in range(ORDER - 1, order, -1):
                longer = np.unique(longer & (1 << SYMBOL_BITS * k) - 1)
            ends = np.bincount(longer & (1 << SYMBOL_BITS * order) - 1, minlength=1 << SYMBOL_BITS * order).astype(float)
            lower = self._mix(ends.reshape(-1, SYMBOLS), lower, modified).ravel()
        off = _discounts(counts, modified)[np.minimum(counts, 3)]
        context = codes >> SYMBOL_BITS
        total = np.bincount(context, counts, minlength=SYMBOLS ** (ORDER - 1))
        saved = np.bincount(context, off, minlength=len(total))
        backoff = np.where(total > 0, saved / np.maximum(total, 1), 1.0)
        seen = (counts - off) / total[context] + backoff[context] * lower[codes & len(lower) - 1]
        self.codes = codes.astype(np.int32)
        self.backoff, self.lower, self.seen = (x.astype(np.float32) for x in (backoff, lower, seen))

    @staticmethod
    def _mix(counts: np.ndarray, lower: np.ndarray, modified: bool) -> np.ndarray:
        off = _discounts(counts, modified)[np.minimum(counts, 3).astype(int)]
        total = counts.sum(axis=1, keepdims=True)
        rest = np.where(total > 0, off.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1.0)
        # the next shorter n-gram drops the oldest symbol
        shorter = np.tile(lower.reshape(-1, SYMBOLS) if len(lower) > 1 else np.repeat(lower, SYMBOLS)[None], (max(1, len(counts) * SYMBOLS // max(len(lower), SYMBOLS)), 1))
        return (counts - off) / np.maximum(total, 1) + rest * shorter

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        found = self.backoff[codes >> SYMBOL_BITS] * self.lower[codes & len(self.lower) - 1]
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found = np.where(self.codes[at] == codes, self.seen[at], found)
        return np.log2(np.maximum(found, 1e-12))


class NgramModels:
    """The models of some groups, with the n-grams that any of them knows in one sorted array."""

    def __init__(self, models: dict[str, KneserNey]):
        self.groups, self.models = list(models), list(models.values())
        self.codes = np.unique(np.concatenate([np.zeros(0, np.int32), *(m.codes for m in self.models)]))
        table = [m.log_probability(self.codes) for m in self.models]
        self.table = np.column_stack(table).astype(np.float32) if table else np.zeros((0, 0), np.float32)

    def _rows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, np.flatnonzero(self.codes[at] != codes)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """-log2 probability of each n-gram's last symbol under every model (one column each)."""
        at, new = self._rows(codes)
        found = self.table[at]
        for k, model in enumerate(self.models if len(new) else []):
            found[new, k] = model.log_probability(codes[new])
        return -found


def fit_models(counts: DataFrame, modified: bool) -> Iterator[NgramModels]:
    """Models from the counts of count_ngrams, GROUPS_AT_ONCE groups at a time in the order of their names;
    without any group, one set of none."""

    def fit(key: tuple[pa.Scalar, ...], mine: pa.Table) -> pa.Table:
        mine = mine.select(["code", "n"]).sort_by("code")
        model = KneserNey(mine["code"].to_numpy(), mine["n"].to_numpy(), modified)
        return pa.table({"group_key": pa.array([key[0].as_py()], pa.string()), "model": pa.array([zlib.compress(pickle.dumps(model), 1)], pa.binary())})

    prepare(counts.sparkSession)
    fitted = cut_lineage(counts.groupBy("group_key").applyInArrow(fit, "group_key string, model binary"), counts.sparkSession, "models")
    names = sorted(row[0] for row in fitted.select("group_key").collect())
    for start in range(0, max(1, len(names)), GROUPS_AT_ONCE):
        rows = fitted.filter(F.col("group_key").isin(names[start : start + GROUPS_AT_ONCE])).collect()
        yield NgramModels({row.group_key: pickle.loads(zlib.decompress(row.model)) for row in sorted(rows)})


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values (by column) between each bound and the next."""
    running = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return running[bounds[1:]] - running[bounds[:-1]]
