"""Code length of texts under context-tree weighting.

A byte is eight binary choices. Each choice has a tree of contexts, the bytes before it, and
every context has a Krichevsky-Trofimov estimate from the choices seen there. Weighting
mixes the estimates of all depths, by how well each depth describes the training texts as
a whole. Every context of the training texts counts, however rare, so the model grows with them.

The trees are cut below contexts of two bytes. Tasks weigh the parts below the cut, each part
whole in one task. Above it are at most 65,536 contexts, which are weighed in one place.
Both together give the probability of every run of bytes that occurs in a text.

For comparison, texts are also scored by a unigram model over words. Neither model is ever
gathered whole: the frequent words and runs, whose number is bounded, go to every task, and
the others are joined."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.llm.batches import map_batches, remainder, slices_by_bytes
from cotrade.sources.tables import cut_lineage, read_table

DEPTH = 5
#: Length of the contexts below which the trees are cut.
CUT = 2
#: Bound on the words, and on the runs of bytes, that every task gets.
FREQUENT = 1 << 20
END = b"\n"
#: Entries that a task holds before it sends them on.
HELD = 1 << 20
BLOCK = 1 << 20


def tokens(text: str | None) -> list[bytes]:
    """Words (runs of other than ASCII white space) with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def byte_stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as bytes, words apart by a space, each with its end mark and enough of them before
    it to fill the first context; and where each text starts and its end mark ends."""
    joined = [b" ".join(words) for words in texts]
    lengths = np.fromiter(map(len, joined), np.int64, len(joined))
    starts = DEPTH + np.cumsum(lengths + DEPTH) - lengths - DEPTH
    gap = END * DEPTH
    return np.frombuffer(gap + b"".join(x for t in joined for x in (t, gap)), np.uint8), starts, starts + lengths + 1


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x >= 0.5, by Stirling's series from x + 6 on."""
    down = np.ones_like(x)
    for k in range(6):
        down *= x + k
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(down)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the zeros and ones seen at binary choices: ln of the KT probability of all of
    them, and the KT probability of a one to come."""
    block = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return block, (ones + 0.5) / (zeros + ones + 1)


class Level(NamedTuple):
    """Binary choices after contexts of one length."""

    #: The context, its nearest byte highest, and in the last 8 bits a one and the byte's bits so far.
    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    #: ln of the weighted probability of all that was seen.
    weighted: np.ndarray
    #: KT probability of a one to come, and its share in the mixture with longer contexts.
    one: np.ndarray
    share: np.ndarray
    #: Where each choice's shorter context is in the next level.
    up: np.ndarray | None


def climb(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, steps: int, weighted: np.ndarray | None = None) -> list[Level]:
    """Weigh distinct choices and, `steps` times, those after contexts shorter by a byte. The first
    contexts are the longest, unless `weighted` tells what longer ones make of them."""
    own, one = _estimate(zeros, ones)
    share = np.full(len(keys), float(weighted is None))
    weighted = own if weighted is None else weighted
    levels = []
    for _ in range(steps):
        shorter, up = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
        levels.append(Level(keys, zeros, ones, weighted, one, share, up))
        keys = shorter
        zeros, ones, longer = (np.bincount(up, x, len(keys)) for x in (zeros, ones, weighted))
        own, one = _estimate(zeros, ones)
        weighted = np.logaddexp(own, longer) - np.log(2)
        share = np.exp(own - np.log(2) - weighted)
    return [*levels, Level(keys, zeros, ones, weighted, one, share, None)]


def descend(levels: list[Level]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the choices of the first level: the probability of a one if no longer context is known;
    otherwise what is settled of it, and the share that longer contexts have in it. Choices never
    seen after a context get the probability that they have after the longest one where they were."""
    ends, settled, left = np.array([0.5]), np.array([0.0]), np.array([1.0])
    for level in reversed(levels):
        up = np.zeros(len(level.keys), np.int64) if level.up is None else level.up
        seen, ends, settled, left = level.zeros + level.ones > 0, ends[up], settled[up], left[up]
        ends = np.where(seen, settled + left * level.one, ends)
        settled = np.where(seen, settled + left * level.share * level.one, ends)
        left = np.where(seen, left * (1 - level.share), 0.0)
    return ends, settled, left


def choices(codes: np.ndarray, bit: int, context: int = DEPTH) -> np.ndarray:
    """The choice that a run's last byte makes at a bit, after the nearest `context` bytes."""
    return codes >> 8 * (DEPTH + 1 - context) << 8 | 1 << bit | (codes & 255) >> 8 - bit


def byte_runs(data: np.ndarray, first: int, last: int) -> np.ndarray:
    """Each byte with the DEPTH before it as one number: the nearest of those highest, itself lowest."""
    runs = data[first:last].astype(np.int64)
    for back in range(1, DEPTH + 1):
        runs |= data[first - back : last - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    return runs


def inside(starts: np.ndarray, ends: np.ndarray, first: int, last: int) -> np.ndarray:
    """Which places from first to last lie in a text or are its end mark."""
    edge = np.zeros(last - first + 1, np.int64)
    np.add.at(edge, np.clip(starts, first, last) - first, 1)
    np.add.at(edge, np.clip(ends, first, last) - first, -1)
    return np.cumsum(edge[:-1]) > 0


def count_runs(texts: DataFrame) -> DataFrame:
    """(code, n) of every run of DEPTH + 1 bytes in the `text`s, end marks included. n counts only
    texts where `learn` holds, so it may be 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for learn in (True, False):
                for part in slices_by_bytes(batch.filter(pa.array(np.asarray(batch.column("learn")) == learn)), "text"):
                    data, starts, ends = byte_stream([tokens(t) for t in part.column("text").to_pylist()])
                    for first in range(DEPTH, len(data), BLOCK):
                        last = min(first + BLOCK, len(data))
                        new, many = np.unique(byte_runs(data, first, last)[inside(starts, ends, first, last)], return_counts=True)
                        every, place = np.unique(np.concatenate((codes, new)), return_inverse=True)
                        n = np.bincount(place, np.concatenate((n, many * learn)), minlength=len(every)).astype(np.int64)
                        codes = every
                        if len(codes) > HELD:
                            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])
                            codes, n = codes[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

    # all runs that share their nearest CUT bytes go to the same task
    counted = map_batches(texts.select("text", "learn"), count, "code long, n long")
    counted = counted.withColumn("part", F.shiftright("code", 8 * (DEPTH + 1 - CUT))).repartition("part")
    return counted.groupBy("part", "code").agg(F.sum("n").alias("n")).select("code", "n").sortWithinPartitions("code")


def weigh_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted runs, whole parts at a time: the probability of a one at each bit of the last
    byte, as far as contexts longer than CUT say. Rows without `ones_ahead` are the choices at the cut."""
    names = ["code", "n", "ones_ahead", "zeros", "ones", "weighted"]

    def weigh(codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        ahead = np.empty((len(codes), 8), np.float32)
        for bit in range(8):
            keys, place = np.unique(choices(codes, bit), return_inverse=True)
            ones = np.bincount(place, n * (codes >> 7 - bit & 1), len(keys))
            levels = climb(keys, np.bincount(place, n, len(keys)) - ones, ones, DEPTH - CUT)
            ahead[:, bit] = descend(levels)[0][place]
            cut = levels[-1]
            none = [pa.nulls(len(cut.keys), t) for t in (pa.int64(), pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([pa.array(cut.keys), *none, pa.array(cut.zeros), pa.array(cut.ones), pa.array(cut.weighted)], names)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * 8), pa.array(ahead.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n), lists, *[pa.nulls(len(codes), pa.float64())] * 3], names)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch.column("code").to_numpy(), batch.column("n").to_numpy()))
        if sum(len(c) for c, _ in held) > HELD:
            codes, n = map(np.concatenate, zip(*held))
            part = codes >> 8 * (DEPTH + 1 - CUT)
            whole = int(np.searchsorted(part, part[-1]))
            if whole:
                yield from weigh(codes[:whole], n[:whole])
            held = [(codes[whole:], n[whole:])]
    if held:
        yield from weigh(*map(np.concatenate, zip(*held)))


def run_logs(texts: DataFrame) -> DataFrame:
    """(code, n, log): log10 of the probability of the last byte of every run in the `text`s, learned
    from those where `learn` holds, and how often the run occurs there."""
    spark = texts.sparkSession
    kind = "code long, n long, ones_ahead array<float>, zeros double, ones double, weighted double"
    weighed = cut_lineage(map_batches(count_runs(texts), weigh_parts, kind), spark, "contexts")
    # at most 255 choices after each of 65,536 contexts
    cut = weighed.filter("ones_ahead is null").select("code", "zeros", "ones", "weighted").orderBy("code").toArrow()
    keys, zeros, ones, weighted = (c.to_numpy() for c in cut.columns)
    _, settled, left = descend(climb(keys, zeros, ones, CUT, weighted))
    top = spark.sparkContext.broadcast((keys.astype(np.int32), settled.astype(np.float32), left.astype(np.float32)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, settled, left = top.value
        for batch in batches:
            codes = batch.column("code").to_numpy()
            ahead = batch.column("ones_ahead").flatten().to_numpy().reshape(-1, 8)
            log = np.zeros(len(codes))
            for bit in range(8):
                at = np.searchsorted(keys, choices(codes, bit, CUT).astype(np.int32))
                one = np.clip(settled[at].astype(float) + left[at] * ahead[:, bit], 1e-12, 1 - 1e-12)
                log += np.log10(np.where(codes >> 7 - bit & 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([batch.column("code"), batch.column("n"), pa.array(log)], ["code", "n", "log"])

    runs = weighed.filter("ones_ahead is not null").select("code", "n", "ones_ahead")
    return cut_lineage(map_batches(runs, finish, "code long, n long, log double"), spark, "runs")


def score_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, known: pd.Index, logs: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """For each stretch of a byte_stream: the sum of the logs of its known runs, and its other runs."""
    logs = np.append(logs, 0.0)
    scores, many, others = np.zeros(len(starts)), np.zeros(len(starts), np.int64), [np.empty(0, np.int64)]
    for first in range(DEPTH, len(data), BLOCK):
        last = min(first + BLOCK, len(data))
        runs = byte_runs(data, first, last)
        at = known.get_indexer(runs)
        other = (at < 0) & inside(starts, ends, first, last)
        others.append(runs[other])
        begin, end = (np.clip(x, first, last) - first for x in (starts, ends))
        for total, each in ((scores, logs[at]), (many, other.astype(np.int64))):
            running = np.concatenate(([0], np.cumsum(each)))
            total += running[end] - running[begin]
    offsets = np.concatenate(([0], np.cumsum(many))).astype(np.int32)
    return scores, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(others)))


def is_common(counted: DataFrame) -> Column:
    """Whether a row is among those with the highest `n`, FREQUENT of them at most."""
    level = F.coalesce(F.floor(8 * F.log2(F.when(F.col("n") > 0, F.col("n")))), F.lit(-1))
    # a few hundred levels at most
    sizes = counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = [r["level"] for r, total in zip(sizes, accumulate(r["count"] for r in sizes)) if total <= FREQUENT]
    return level >= F.lit(fitting[-1]) if fitting else F.lit(False)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the `text`s: a 64-bit hash of each distinct word, or end mark, and its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for part in (p for b in batches for p in slices_by_bytes(b, "text")):
            held.update(chain.from_iterable(map(tokens, part.column("text").to_pylist())))
            held[END] += part.num_rows
            if len(held) > HELD // 2:
                yield pa.RecordBatch.from_arrays([pa.array(word_hashes(list(held))), pa.array(list(held.values()), pa.int64())], ["word", "n"])
                held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(word_hashes(list(held)), pa.int64()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    return map_batches(texts.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row, with:

    - n_tokens: its words and one end mark; n_known: those that occur in the training texts;
    - train_tokens: all tokens there;
    - base_score: log10 probability under word counts with 0.5 added to each;
    - score: log10 probability of the words and the end mark under the context trees;
    - bits_per_byte: the same as a code length.

    Both models learn from the rows where `learn` holds. Null and empty texts are an end mark
    alone. With nothing to learn from, all bytes are equally likely and no word is known."""
    spark = docs.sparkSession
    source = docs.select(*keep, F.col(text).cast("string").alias("_text"), F.coalesce(learn, F.lit(False)).alias("_learn"))
    taught = source.filter("_learn").select(F.col("_text").alias("text"))
    runs = run_logs(source.select(F.col("_text").alias("text"), F.col("_learn").alias("learn")))
    common_run = is_common(runs)
    usual = runs.filter(common_run).select("code", "log").toArrow()
    known_runs = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in usual.columns))
    vocabulary = cut_lineage(count_words(taught), spark, "words")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    whole = total + 0.5 * (distinct + 1)
    common_word = is_common(vocabulary)
    frequent = vocabulary.filter(common_word).orderBy("word").toArrow()
    known = spark.sparkContext.broadcast((frequent["word"].to_numpy(), np.log10((frequent["n"].to_numpy() + 0.5) / whole)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = known.value
        codes, run_values = known_runs.value
        index = pd.Index(codes)
        for part in (p for b in batches for p in slices_by_bytes(b, "text")):
            texts = [tokens(t) for t in part.column("text").to_pylist()]
            data, starts, ends = byte_stream(texts)
            number: dict[bytes, int] = {}
            ids = np.array([number.setdefault(w, len(number)) for t in texts for w in (*t, END)], np.int64)
            hashes = word_hashes(list(number))
            at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            found = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
            value = np.where(found, logs[at], 0.0) if len(words) else np.zeros(len(hashes))
            bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
            running, hits = (np.concatenate(([0], np.cumsum(x[ids]))) for x in (value, found))
            rare = ~found[ids]
            cuts = np.concatenate(([0], np.cumsum(rare)))[bounds]
            scores, other_runs = score_runs(data, starts, ends, index, run_values)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(np.diff(bounds)), pa.array(np.diff(hits[bounds]).astype(np.int64)), pa.array(np.diff(running[bounds])),
                 pa.array(scores), pa.array(ends - starts), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[ids[rare]])), other_runs],
                ["row", "n_tokens", "n_known", "base", "score", "n_bytes", "rare", "runs"])

    struct = "struct<" + ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in source.select(*keep).schema) + ">"
    rows = source.select(F.struct(*keep).alias("row"), F.col("_text").alias("text"))
    scored = map_batches(rows, score, f"row {struct}, n_tokens long, n_known long, base double, score double, n_bytes long, rare array<long>, runs array<long>")
    scored = cut_lineage(scored.withColumn("_row", F.monotonically_increasing_id()), spark, "scores")
    # an unseen word counts 0.5; what a seen one has above that comes from the join
    rest = scored.select("_row", F.explode("rare").alias("word")).join(vocabulary.filter(~common_word), "word")
    rest = rest.groupBy("_row").agg(F.count("n").alias("_seen"), F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("_above"))
    others = scored.select("_row", F.explode("runs").alias("code")).join(runs.filter(~common_run), "code")
    others = others.groupBy("_row").agg(F.sum("log").alias("_others"))
    unseen = F.size("rare") * F.log10(F.lit(0.5 / whole))
    score = F.col("score") + F.coalesce("_others", F.lit(0.0))
    return scored.join(rest, "_row", "left").join(others, "_row", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + unseen + F.coalesce("_above", F.lit(0.0))).alias("base_score"), score.alias("score"),
        (-score / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under models of four fifths of them; held_out marks the rest."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", remainder("doc_id", 5) == 1)
    return score_texts(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))
