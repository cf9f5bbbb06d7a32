"""Frequent phrases whose words belong together.

Phrases are counted in two passes over blocks of documents. The first hashes every run of words
with prefix polynomials and shuffles fingerprints only: packed arrays, each with the block that
it comes from. Fingerprints that are frequent over all blocks go back to the blocks that hold them.
The second pass looks at the texts again and counts the runs with such a fingerprint by their very words,
so fingerprints that meet by chance do no harm, and only frequent phrases ever become text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cotrade.llm.batches import Batches, byte_offsets, map_batches
from cotrade.sources.tables import cut_lineage, read_table

#: UTF-8 bytes of text in a block, and in the part of it that is worked on at once.
BLOCK_BYTES = 8 << 20
PART_BYTES = 2_000_000

BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

LOW = np.uint64(0xFFFFFFFF)
#: Odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


@lru_cache(8)
def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair, by prefix sums of a polynomial modulo 2**64."""
    size = 1 << max(0, len(values) - 1).bit_length()
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, size)[: len(values)], out=prefix[1:])
    x = (prefix[ends] - prefix[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of a stretch of text and where runs of them begin."""

    def __init__(self, data: np.ndarray):
        self.data = LOWER[data]
        kinds = KINDS[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], kinds == 0, [False])).view(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kinds == BREAK, dtype=np.int32)[self.starts]

    def runs(self, n: int) -> np.ndarray:
        """First words of the runs of n words within a piece."""
        return np.flatnonzero(self.piece[n - 1 :] == self.piece[: len(self.piece) - n + 1]) if len(self.piece) >= n else np.zeros(0, np.int64)

    def fingerprints(self, longest: int, lang: str, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(n, first words, fingerprints) of the runs of each length; other languages, other fingerprints.

        A fingerprint is the number of its bucket and 32 more bits. Buckets grow in number with the
        corpus, so fingerprints seldom meet however large it is."""
        single = run_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)
        for n in range(1, longest + 1):
            at = self.runs(n)
            x = run_hashes(single, at, at + n) ^ np.uint64(crc32(f"{n} {lang}".encode()))
            yield n, at, ((x >> np.uint64(32)) * np.uint64(buckets) & ~LOW) | (x & LOW)

    def numbers(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number in a list of the different words."""
        lengths = self.ends - self.starts
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
        letters = self.data[KINDS[self.data] == 0]
        words = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary


def parts(texts: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Texts that end with a line break, cut at breaks into parts of about PART_BYTES."""
    data, _ = byte_offsets(texts)
    ends, start = np.flatnonzero(KINDS[data] == BREAK) + 1, 0
    while start < len(data):
        end = ends[min(np.searchsorted(ends, start + PART_BYTES), len(ends) - 1)]
        yield Words(data[start:end])
        start = end


def by_language(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[str, Words]]:
    for lang in pc.unique(rows["lang"]).to_pylist():
        for words in parts(rows.filter(pc.equal(rows["lang"], lang))["text"]):
            yield lang, words


def number_blocks(batches: Batches) -> Batches:
    """Add the number of the block that each row falls in."""
    block, held = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        sizes = np.diff(byte_offsets(batch["text"])[1])
        blocks = block + (held + np.cumsum(sizes) - sizes) // BLOCK_BYTES
        held += int(sizes.sum())
        yield batch.append_column("block", pa.array(blocks))


def fingerprint_blocks(longest: int, min_count: int, buckets: int):
    """A function giving the different fingerprints of each block by bucket, as their 32 lower bits, with their
    counts, of which no more than `min_count` matters."""

    def rows(block: int, found: list[np.ndarray]) -> pa.RecordBatch:
        prints, counts = np.unique(np.concatenate(found), return_counts=True)
        counts = np.minimum(counts, min_count).astype(np.min_scalar_type(min_count))
        cuts = np.searchsorted(prints, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        filled = np.flatnonzero(np.diff(cuts))
        pack = lambda values: pa.array([values[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(np.full(len(filled), block)), pack((prints & LOW).astype(np.uint32)), pack(counts)],
                                          ["bucket", "block", "prints", "counts"])

    def run(batches: Batches) -> Batches:
        block, found = None, []
        for batch in batches:
            for own in pc.unique(batch["block"]).to_pylist():
                if own != block and found:
                    yield rows(block, found)
                    found = []
                block = own
                for lang, words in by_language(batch.filter(pc.equal(batch["block"], own))):
                    found += [prints for _, _, prints in words.fingerprints(longest, lang, buckets)]
        if found:
            yield rows(block, found)

    return run


def frequent_prints(min_count: int):
    """A function giving each block the fingerprints of a bucket that it holds and that are frequent over all blocks."""

    def run(bucket: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint32) for x in bucket["prints"].to_pylist()]
        prints, counts = np.concatenate(own), np.frombuffer(b"".join(bucket["counts"].to_pylist()), np.min_scalar_type(min_count))
        order = np.argsort(prints)
        ranked = prints[order]
        first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        often = np.add.reduceat(counts[order], first, dtype=np.int64) >= min_count
        keep = np.empty(len(prints), bool)
        keep[order] = np.repeat(often, np.diff(first, append=len(prints)))
        flags = np.split(keep, np.cumsum([len(x) for x in own])[:-1])
        return pa.table({"bucket": bucket["bucket"], "block": bucket["block"], "prints": pa.array([x[f].tobytes() for x, f in zip(own, flags)], pa.binary())})

    return run


COUNTS = pa.schema({"lang": pa.string(), "size": pa.int32(), "phrase": pa.string(), "n": pa.int64()})


def count_frequent(longest: int, buckets: int):
    """A function counting the runs of words of a block that have one of the given fingerprints, by
    their words. A row of size 0 has the number of all words."""

    def run(block: pa.Table, frequent: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint32) | np.uint64(bucket << 32) for bucket, x in zip(frequent["bucket"].to_pylist(), frequent["prints"].to_pylist())]
        wanted = np.sort(np.concatenate([*own, np.zeros(0, np.uint64)]))
        wanted = np.append(wanted, wanted[-1:])
        found = [pa.table({"lang": [], "size": [], "phrase": [], "n": []}, COUNTS)]
        for lang, words in by_language(block):
            numbers, known = words.numbers()
            sizes, phrases, counts = [np.zeros(1, np.int32)], [pa.array([""], pa.large_string())], [np.array([len(numbers)])]
            for n, at, prints in words.fingerprints(longest, lang, buckets):
                if len(wanted):
                    at = at[wanted[np.searchsorted(wanted[:-1], prints)] == prints]
                    same = pa.table({f"w{k}": numbers[at + k] for k in range(n)}).group_by([f"w{k}" for k in range(n)], use_threads=False).aggregate([([], "count_all")])
                    phrases.append(pc.binary_join_element_wise(*[known.take(same[f"w{k}"].combine_chunks()) for k in range(n)], pa.scalar(" ", pa.large_string())))
                    counts.append(same["count_all"].to_numpy())
                    sizes.append(np.full(len(same), n, np.int32))
            size = np.concatenate(sizes)
            found.append(pa.table({"lang": pa.array([lang] * len(size)), "size": size, "phrase": pa.chunked_array(phrases).cast(pa.string()), "n": np.concatenate(counts)}, COUNTS))
        return pa.concat_tables(found)

    return run


def frequent_phrases(docs: DataFrame, min_count: int = 10, longest: int = 3, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, size, phrase, n): all runs of up to `longest` words that occur at least `min_count`
    times in a language, overlaps included, and with size 0 the number of all words.

    A-Z count as a-z. Punctuation and line breaks end a run. Words are joined by one space. A null
    language is 'und'; a null or empty text has no words. Repeated rows count each time."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.concat(text, F.lit("\n")).alias("text")).filter("text is not null")
    blocks = cut_lineage(map_batches(rows, number_blocks, "lang string, text string, block long"), spark, "phrases")
    buckets = max(1, blocks.select("block").distinct().count())
    packed = map_batches(blocks, fingerprint_blocks(longest, min_count, buckets), "bucket long, block long, prints binary, counts binary")
    frequent = packed.groupBy("bucket").applyInArrow(frequent_prints(min_count), "bucket long, block long, prints binary")
    counted = blocks.groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(count_frequent(longest, buckets), "lang string, size int, phrase string, n long")
    total = counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return cut_lineage(total.filter((F.col("n") >= min_count) | (F.col("size") == 0)), spark, "phrases")


def association() -> Column:
    """a * a / (l * r) in whole millionths, without rounding on the way."""
    return F.expr("(cast(a as decimal(19,0)) * a * 1000000) div (cast(l as decimal(19,0)) * r)")


def collocations(docs: DataFrame, min_count: int = 10, longest: int = 3, top: int = 2000, covered: int = 50, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language whose words occur together more often than apart.

    A phrase with count a is cut in two parts with counts l and r where a * a / (l * r) is lowest,
    and that, in millionths, is its score. Phrases are left out if a longer one holds them and has at
    least `covered` percent of their count. Columns: lang, rank, phrase, a, l, r, n (all words), score."""
    known = frequent_phrases(docs, min_count, longest, text, lang)
    found = known.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    piece = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = F.col("cut")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({"first": piece(F.lit(1), cut), "rest": piece(cut + 1, F.col("size") - cut)})
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)).filter(f"{side} <> ''"), ["lang", side])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(association().alias("score"), "cut", "l", "r")).alias("s")).select("lang", "phrase", "a", "s.*")

    longer = found.filter("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
    longer = longer.select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("at"))
    longer = longer.groupBy("lang", piece(F.col("at"), F.col("part")).alias("phrase")).agg(F.max("a").alias("within"))
    own = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of each share of a language first, so that no task ranks a whole language
    shares = own.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = shares.withColumn("rank", F.row_number().over(W.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    words = known.filter("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
