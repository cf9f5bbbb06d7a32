"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of insulting words, how close they stand to a second-person
pronoun, and rates of capitals, punctuation and disguised words ("1d1ot"). The lexicon is
learned: it holds the beginnings of words that are much more common in toxic documents, so
inflected and compounded forms count too. Isotonic regression turns the trees' output into
probabilities.

Lexicon, trees and calibration learn from separate parts of a bounded sample of labelled
documents; every document is scored."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrade.llm.batches import add_column, map_batches, remainder, slices_by_bytes
from cotrade.sources.tables import cut_lineage, read_table

#: Labelled documents to learn from, about.
SAMPLE_ROWS = 20_000
#: Tenths of the sample for the lexicon and for the trees; the rest is for calibration.
LEXICON_TENTHS = 5
TREE_TENTHS = 3
SHORTEST, LONGEST = 4, 9
MIN_TOXIC = 4
MIN_WEIGHT = 1.0
THRESHOLD = 0.3

SECOND_PERSON = frozenset(
    "you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer sie ihnen tú ti usted ustedes vosotros tuyo".split())
DISGUISES = str.maketrans("0134578@$!", "oieastbasi")
MARKS = ".,;:!?'\"()[]{}<>|*#%&$-_~…«»¡¿"
NEAR = 3

FEATURES = [
    "log_words", "weight_density", "strong_density", "highest", "second_highest", "third_highest", "distinct_strong",
    "near_second_person", "capitals", "punctuation", "exclamations", "disguised",
]


def plain(word: str) -> str:
    """A lower-case word without marks around it and with look-alike characters undone."""
    bare = word.strip(MARKS)
    return bare if bare.isalpha() or bare.isdecimal() else bare.translate(DISGUISES)


def beginnings(word: str) -> list[str]:
    """Entries of the lexicon that a word may match: its beginnings and, marked, all of it."""
    return [word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [word + " "]


class Reader:
    """Reads features off texts; remembers what it knows of each word."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, int] = {}

    def _look_up(self, word: str) -> int:
        """Weight in hundredths, and one bit each for second person and disguise."""
        bare = plain(word)
        weight = max(map(self.lexicon.get, beginnings(bare), [0.0] * (LONGEST + 2)))
        inner = word.strip(MARKS)
        disguised = not inner.isalpha() and any(map(str.isalpha, inner)) and bare.isalpha()
        return int(100 * weight) << 2 | (bare in SECOND_PERSON) << 1 | disguised

    def features(self, text: str | None) -> list[float]:
        """The values of FEATURES; zeros for a null text or one without words."""
        words = text.lower().split() if text else []
        if not words:
            return [0.0] * len(FEATURES)
        known = self.known
        if len(known) > 400_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._look_up(word)
        found = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        weights = (found >> 2) / 100
        strong = np.flatnonzero(weights >= 2 * MIN_WEIGHT)
        person = np.flatnonzero(found & 2)
        near = 0
        if len(strong) and len(person):
            after = np.searchsorted(person, strong)
            gap = np.minimum(np.abs(person[np.minimum(after, len(person) - 1)] - strong), np.abs(strong - person[np.maximum(after - 1, 0)]))
            near = np.count_nonzero(gap <= NEAR)
        top = sorted({words[i]: weights[i] for i in np.flatnonzero(weights)}.values(), reverse=True)[:3] + [0.0] * 3
        n, chars = len(words), len(text)
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        capitals = np.count_nonzero((data >= 65) & (data <= 90))
        marks = np.count_nonzero(((data >= 33) & (data <= 47)) | ((data >= 58) & (data <= 64)))
        return [math.log(n), 100 * weights.sum() / n, 100 * len(strong) / n, *top[:3], float(len({words[i] for i in strong})),
                100 * near / n, capitals / chars, marks / chars, text.count("!") / chars, 100 * np.count_nonzero(found & 1) / n]


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Word beginnings by the log-odds of a toxic document given that they occur in it, from
    rows of text and toxic. Its size is bounded by the number of words in the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for part in (p for b in batches for p in slices_by_bytes(b, "text")):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                entries = {e for w in set((text or "").lower().split()) for e in beginnings(plain(w))}
                seen[toxic].update(entries)
                seen[toxic][""] += 1
        for toxic, counts in enumerate(seen):
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], ["entry", "toxic", "n"])

    counted = map_batches(rows.select("text", "toxic"), count, "entry string, toxic int, n long")
    sums = counted.groupBy("entry").agg(*[F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)).alias(f"n{t}") for t in (0, 1)])
    found = sums.filter((F.col("n1") >= MIN_TOXIC) | (F.col("entry") == "")).toPandas().set_index("entry")
    if "" not in found.index:
        return {}
    clean, toxic = found.loc[""]
    odds = np.log((found["n1"] + 0.5) / (toxic + 1)) - np.log((found["n0"] + 0.5) / (clean + 1))
    return {entry: float(w) for entry, w in odds.items() if entry and w >= MIN_WEIGHT}


def with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Adds features, a vector of FEATURES, read off the column text."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    readers: dict[int, Reader] = defaultdict(lambda: Reader(shared.value))

    def read(texts: pa.Array) -> pa.Array:
        return pa.array([readers[0].features(t) for p in slices_by_bytes(pa.RecordBatch.from_arrays([texts], ["text"]), "text") for t in p.column(0).to_pylist()], pa.list_(pa.float64()))

    return add_column(rows, "features", read, "array<double>", F.col("text")).withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   sample_rows: int = SAMPLE_ROWS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row with score, the probability of the label, and predicted.

    labels: keys with 0 or 1; null labels are left out, and a key labelled twice counts as
    toxic if any label says so. Only about `sample_rows` of them, chosen by a hash of the key,
    are learned from. Null and empty texts are scored like others, from features of 0. Without
    both kinds of label every score is 0."""
    spark = docs.sparkSession
    marked = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("toxic")).dropna().groupBy("_key").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    draw = F.pmod(F.xxhash64("_key", F.lit(3)), F.lit(1_000_000))
    chosen = marked.filter(draw < int(share * 1_000_000)).withColumn("part", F.pmod(F.xxhash64("_key", F.lit(5)), F.lit(10)))
    # about sample_rows rows
    sample = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "_key")
    sample = cut_lineage(sample.select("text", "toxic", "part"), spark, "toxicity")

    lexicon = learn_lexicon(sample.filter(F.col("part") < LEXICON_TENTHS))
    rest = cut_lineage(with_features(sample.filter(F.col("part") >= LEXICON_TENTHS), lexicon).drop("text").coalesce(4), spark, "toxicity")
    for_trees = rest.filter(F.col("part") < LEXICON_TENTHS + TREE_TENTHS)
    for_scale = rest.filter(F.col("part") >= LEXICON_TENTHS + TREE_TENTHS)
    source = docs.select(*keep, F.col(text).cast("string").alias("text"))
    if for_trees.select("toxic").distinct().count() < 2:
        return source.drop("text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})

    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=7, subsamplingRate=0.8).fit(for_trees)
    scale = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="toxic", predictionCol="score")
    columns = ["rawPrediction", "probability", "prediction"]
    scale = scale.fit(trees.transform(for_scale if not for_scale.isEmpty() else for_trees))
    scored = scale.transform(trees.transform(with_features(source, lexicon).drop("text", *columns)))
    return scored.select(*keep, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones; held_out
    marks the rest."""
    held_out = remainder("doc_id", 4) == 2
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    return score_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out), keep=("doc_id", "held_out"))
