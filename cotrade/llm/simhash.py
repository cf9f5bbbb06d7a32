"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint of its word shingles, and texts whose fingerprints
differ in few bits are linked, transitively. Pairs within the radius must agree on some of
the blocks that a fingerprint is cut into, so fingerprints meet in buckets, one per choice
of agreeing blocks. A bucket's fingerprints are compared bit-sliced: bit b of 64
fingerprints lies in one machine word, one operation moves 64 distances on, and blocks
of 64 pairs are left as soon as all of them exceed the radius."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.llm.batches import add_column, map_batches, slices_by_bytes
from cotrade.operators.graph import link_components
from cotrade.sources.tables import cut_lineage, read_table

BITS = 64
SEED = 42
#: Rows of one bucket that are compared in one place; larger buckets are dealt into pairs of parts.
CELL_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of other than ASCII white space, with A-Z lower-cased; repeated shingles
    count each time. Fewer words than a shingle has form one shingle, and no word gives 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Adds (or replaces) fingerprint, a 64-bit integer, to every row."""

    def prints(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.array([fingerprint(t, shingle_words) for part in slices_by_bytes(batch, "text") for t in part.column(0).to_pylist()], pa.int64())

    return add_column(docs, "fingerprint", prints, "long", F.col(text).cast("string"))


def _beyond(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count exceeds the radius."""
    more, equal = over.copy(), ~over
    for k in range(len(counter) - 1, -1, -1):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            more |= equal & counter[k]
            equal &= ~counter[k]
    return more


def _near(planes: np.ndarray, shifted: np.ndarray, live: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Words, and in them the lanes, where two sets of bit planes differ in few enough planes."""
    words = np.flatnonzero(live)
    planes, shifted, live = planes[:, words], shifted[:, words], live[words]
    width = radius.bit_length()
    counter, over = [np.zeros_like(live) for _ in range(width)], np.zeros_like(live)
    for first in range(0, BITS, 8):
        for b in range(first, first + 8):
            carry = planes[b] ^ shifted[b]
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
        left = live & ~_beyond(counter, over, radius)
        keep = np.flatnonzero(left)
        if not len(keep):
            return words[:0], live[:0]
        if len(keep) < 0.7 * len(left):
            words, left, over = words[keep], left[keep], over[keep]
            planes, shifted, counter = planes[:, keep], shifted[:, keep], [c[keep] for c in counter]
        live = left
    return words, live


def local_components(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group within the radius, as (member,
    smallest member) of each set of linked ones."""
    order = np.lexsort((prints, groups))
    _, first, sizes = np.unique(groups[order], return_index=True, return_counts=True)
    # larger groups first, so that the rows with a partner some places on are always a prefix
    ranked = np.argsort(-sizes, kind="stable")
    ranked = ranked[: np.count_nonzero(sizes > 1)]
    sizes = sizes[ranked]
    n = int(sizes.sum())
    if not n:
        return prints[:0], prints[:0]
    starts = np.cumsum(sizes) - sizes
    rows = np.repeat(first[ranked] - starts, sizes) + np.arange(n)
    prints = prints[order][rows]
    left_in_group = np.repeat(starts + sizes, sizes) - np.arange(n)  # the row itself included

    width = -(-n // 64) + 1
    bits = np.zeros((BITS, width * 64), np.uint8)
    bits[:, :n] = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    del bits

    root = np.arange(n)
    for step in range(1, int(sizes[0])):
        rows_on = int(sizes[: np.searchsorted(-sizes, -step, "left")].sum())
        words = -(-rows_on // 64)
        lanes = np.zeros(words * 64, bool)
        lanes[:rows_on] = left_in_group[:rows_on] > step
        live = np.packbits(lanes, bitorder="little").view(np.uint64)
        skip, by = divmod(step, 64)
        moved = np.zeros((BITS, words), np.uint64)
        low = planes[:, skip : skip + words]
        moved[:, : low.shape[1]] = low >> np.uint64(by)
        if by:
            high = planes[:, skip + 1 : skip + 1 + words]
            moved[:, : high.shape[1]] |= high << np.uint64(64 - by)
        at, near = _near(planes[:, :words], moved, live, radius)
        if not len(at):
            continue
        word, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a = at[word] * 64 + lane
        b = a + step
        apart = root[a] != root[b]
        if apart.any():
            _join(root, a[apart], b[apart])
    member = root != np.arange(n)
    return prints[member], prints[root[member]]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of a and b; every row then points to its set's first row."""
    for x, y in zip(root[a].tolist(), root[b].tolist()):
        while root[x] != x:
            x = int(root[x])
        while root[y] != y:
            y = int(root[y])
        if x != y:
            root[max(x, y)] = min(x, y)
    while True:
        further = root[root]
        if (further == root).all():
            return
        root[:] = further


def _bucket_keys(radius: int, blocks: int) -> list:
    """For each choice of blocks that a pair within the radius may agree on, the bits of
    those blocks and the number of the choice, as one column expression each."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))))
    return keys


def fingerprint_links(prints: DataFrame, radius: int = 4, blocks: int | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(a, b) links that connect all distinct `fingerprint`s within the radius of each
    other, directly or over others. Per bucket there is at most one link for each member.

    More blocks mean smaller buckets and more copies of each fingerprint. Buckets with over
    `cell_rows` members are cut into parts, and each pair of parts is compared in a cell of
    its own, so no task holds a whole large bucket."""
    blocks = blocks or radius + 2
    copies = prints.select("fingerprint", F.explode(F.array(*_bucket_keys(radius, blocks))).alias("bucket"))
    large = copies.groupBy("bucket").count().filter(F.col("count") > cell_rows)
    large = large.select("bucket", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    dealt = copies.join(large, "bucket", "left").withColumn("part", F.coalesce(part, F.lit(0)))
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    dealt = dealt.select("fingerprint", "bucket", "part", F.explode(others).alias("other"))
    cell = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        a, b = local_components(table["cell"].to_numpy(), table["fingerprint"].to_numpy(), radius)
        for at in range(0, len(a), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(a[at : at + (1 << 16)]), pa.array(b[at : at + (1 << 16)])], ["a", "b"])

    cells = dealt.select("fingerprint", cell.alias("cell")).repartition("cell")
    return map_batches(cells, compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4,
                    keep: list[str] | None = None) -> DataFrame:
    """Every row with fingerprint (long), component_id (the smallest key of all rows linked to
    it, its own included) and is_first (true in one row of each component).

    `keep` names the columns to carry, by default all; input columns with an output's name
    are replaced. Null keys count as larger than any other; a component of null keys has a
    null component_id. Texts without words share fingerprint 0."""
    spark = docs.sparkSession
    rows = with_fingerprints(docs, text, shingle_words).drop("component_id", "is_first", "_row")
    if keep is not None:
        rows = rows.select(*keep, "fingerprint")
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()), spark, "fingerprints")
    lead = F.min(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), "_row")).alias("lead")
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(lead), spark, "fingerprints")
    components = link_components(fingerprint_links(distinct, radius))
    found = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    found = found.withColumn("component", F.coalesce("component", "fingerprint"))
    leads = found.groupBy("component").agg(F.min("lead").alias("first"))
    labels = found.select("fingerprint", "component").join(leads, "component").select("fingerprint", "first")
    return rows.join(labels, "fingerprint").select(
        *[c for c in rows.columns if c not in ("fingerprint", "_row")], "fingerprint",
        F.col("first.key").alias("component_id"), (F.col("first._row") == F.col("_row")).alias("is_first"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def deduplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate component stays."""
    return near_duplicates(docs).filter("is_first").select(docs.columns)
