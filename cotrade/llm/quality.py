"""Quality rules: counts of words, symbols and repetition, and the perplexity of the writing.

A modified Kneser-Ney character model for each language is counted over all documents. A
document passes if it has enough words, does not repeat itself too much, and its
perplexity lies within its language's band: fluent text is neither much harder to predict
than the rest of its language (symbols strewn in, tables, other scripts) nor much easier
(loops, boilerplate). The bands follow the middle half of the language's different texts, so a
text that is there many times counts once and can't narrow its language's band to itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.llm.batches import add_column, slices_by_bytes
from cotrade.llm.character_runs import BITS, character_runs, fit_runs
from cotrade.llm.kneser_ney import sums_between
from cotrade.sources.tables import cut_lineage, read_table

MIN_WORDS = 50
#: Band limits, in interquartile ranges of a language's bits per character around its quartiles.
BELOW = 4.0
ABOVE = 4.0
#: The least interquartile range that a band is built on, for languages full of near copies.
LEAST_RANGE = 0.04
SYMBOL_MARKS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(windows)] |= again
    return int(covered.sum())


def mark_kinds() -> np.ndarray:
    """For each character of character_runs up to the last ASCII one: 1 for digits, a number of its own
    for each common mark, 0 for others."""
    kinds = np.zeros(130, np.int64)
    for k, marks in enumerate(("0123456789", *".,;:!?'\"()-|#*$%&<>\n"), start=1):
        kinds[[ord(m) + 1 for m in marks]] = k
    return kinds


def _repeats_mark(before: np.ndarray, last: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether a digit or mark follows one like it. A run of them is easy to predict, so each
    further one would make strewn-in symbols look fluent."""
    kind, earlier = (kinds[np.minimum(x, len(kinds) - 1)] for x in (last, before & (1 << BITS) - 1))
    return (kind == earlier) & (kind > 0)


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for one text. Words are runs of other than ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    chars = len(text) - sum(map(text.count, WHITE))
    return len(words), chars, sum(map(text.count, SYMBOL_MARKS)), len(lines) - len(set(lines)), repeated_words(words)


def judge_with(shared: Broadcast):
    """A function giving the counts of texts, the bits and number of their characters under their groups'
    models in `shared`, and the runs of characters that are not there."""
    rare = pa.struct([("before", pa.int64()), ("last", pa.int64())])
    kind = pa.struct([*((c, pa.int64()) for c in COUNTS), ("bits", pa.float64()), ("length", pa.float64()), ("rare", pa.list_(rare))])

    def judge(texts: pa.Array, groups: pa.Array) -> pa.Array:
        common, kinds = shared.value, mark_kinds()
        out = [pa.array([], kind)]
        for part in slices_by_bytes(pa.RecordBatch.from_arrays([texts, groups], ["text", "group"]), "text"):
            known = part.column("text").to_pylist()
            own = np.array([common.groups.get(g, -1) for g in part.column("group").to_pylist()], np.int64)
            bits, length = np.zeros(part.num_rows), np.zeros(part.num_rows)
            missing = [(np.zeros(0, np.int64),) * 3]
            for before, last, bounds in character_runs([t or "" for t in known]):
                told = ~_repeats_mark(before, last, kinds)
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                found, there = common.find(own[row], before, last)
                bits += sums_between(found * told, bounds)
                length += sums_between(told, bounds)
                left = np.flatnonzero(told & ~there)
                missing.append((row[left], before[left], last[left]))
            row, before, last = map(np.concatenate, zip(*missing))
            ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
            left = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(before), pa.array(last)], fields=list(rare)))
            counts = np.array([text_counts(t) for t in known], np.int64).reshape(-1, len(COUNTS))
            out.append(pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(bits), pa.array(length), left], fields=list(kind)))
        return pa.concat_arrays(out)

    return judge


def with_rare_runs(judged: DataFrame, rare: DataFrame) -> DataFrame:
    """Adds to the bits of each text those of its runs in the table `rare`."""
    runs = judged.select("_row", F.col("_group").alias("group_key"), F.inline("rare"))
    more = runs.join(rare, ["group_key", "before", "last"]).groupBy("_row").agg(F.sum("bits").alias("_more"))
    more = cut_lineage(more, judged.sparkSession, "rare_runs")
    return judged.join(more, "_row", "left").withColumn("bits", F.col("bits") + F.coalesce("_more", F.lit(0.0))).drop("_more")


def assess(docs: DataFrame, text: str = "text", language: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Adds to every row the counts (COUNTS), base_failed, bits_per_character (the log2 perplexity)
    and kept, replacing columns of those names.

    Null and empty texts have no words and fail. Documents without a language are modelled
    together. `keep` names the columns to carry, by default all."""
    spark = docs.sparkSession
    group = F.coalesce(F.col(language).cast("string"), F.lit(""))
    kind = ", ".join(f"{c}: bigint" for c in COUNTS)
    made = [*COUNTS, "bits_per_character", "base_failed", "kept"]
    common, rare = fit_runs(docs, group, F.col(text))
    judge = judge_with(spark.sparkContext.broadcast(common))
    judged = add_column(docs, "_found", judge, f"struct<{kind}, bits: double, length: double, rare: array<struct<before: bigint, last: bigint>>>", F.col(text).cast("string"), group)
    carried = [c for c in keep or docs.columns if c not in made]
    judged = judged.select(F.struct(*carried).alias("_carried"), group.alias("_group"), F.xxhash64(F.col(text).cast("string")).alias("_print"), F.monotonically_increasing_id().alias("_row"), "_found.*")
    judged = cut_lineage(judged, spark, "quality")
    if rare is not None:
        judged = with_rare_runs(judged, rare)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.select("_carried", "_group", "_print", *COUNTS, (F.col("bits") / F.greatest("length", F.lit(1.0))).alias("bits_per_character"), failed.alias("base_failed"))
    texts = judged.filter(~F.col("base_failed")).groupBy("_group", "_print").agg(F.min("bits_per_character").alias("bits_per_character"))
    # one row for each language, whose names and models the tasks have been sent already
    bands = texts.groupBy("_group").agg(F.percentile_approx("bits_per_character", [0.25, 0.75], 10000).alias("_q"))
    spread = F.greatest(F.col("_q")[1] - F.col("_q")[0], F.lit(LEAST_RANGE))
    within = F.col("bits_per_character").between(F.col("_q")[0] - BELOW * spread, F.col("_q")[1] + ABOVE * spread)
    judged = judged.join(F.broadcast(bands), "_group", "left")
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    return judged.select("_carried.*", *COUNTS, "bits_per_character", "base_failed", kept.alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = assess(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "bits_per_character")


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: documents that fail the quality rules go."""
    return assess(docs).filter("kept").select(docs.columns)
