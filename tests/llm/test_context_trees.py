"""Context-tree weighting against a plain version that walks the trees one choice at a time."""

import math
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cotrade.llm import context_trees
from cotrade.llm.context_trees import CUT, DEPTH, END


class PlainTrees:
    def __init__(self, texts):
        self.seen, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for context, byte in (step for t in texts for step in self.steps(t)):
            for bit in range(8):
                choice = 1 << bit | byte >> 8 - bit
                for d in range(DEPTH + 1):
                    self.seen[context[:d], choice][byte >> 7 - bit & 1] += 1
                    if d < DEPTH:
                        self.longer[context[:d], choice].add(context[: d + 1])
        self.weighted = cache(self._weighted)

    @staticmethod
    def steps(text):
        """Every byte of a text and its end mark, with the bytes before it, nearest first."""
        data = END * DEPTH + b" ".join((text or "").encode().lower().split()) + END
        return [(data[i - DEPTH : i][::-1], data[i]) for i in range(DEPTH, len(data))]

    def own(self, context, choice):
        zeros, ones = self.seen[context, choice]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def _weighted(self, context, choice):
        own = self.own(context, choice)
        if len(context) == DEPTH:
            return own
        return np.logaddexp(own, sum(self.weighted(c, choice) for c in self.longer[context, choice])) - math.log(2)

    def one(self, context, choice, d=0):
        """Probability of a one, from the contexts of at least d bytes."""
        if (context[:d], choice) not in self.seen:
            return 0.5
        zeros, ones = self.seen[context[:d], choice]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if d == DEPTH or (context[: d + 1], choice) not in self.seen:
            return estimate
        share = math.exp(self.own(context[:d], choice) - math.log(2) - self.weighted(context[:d], choice))
        return share * estimate + (1 - share) * self.one(context, choice, d + 1)

    def chance(self, context, byte):
        found = 1.0
        for bit in range(8):
            one = self.one(context, 1 << bit | byte >> 8 - bit)
            found *= one if byte >> 7 - bit & 1 else 1 - one
        return found


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, some with bytes or contexts that occur nowhere else."""
    rng = random.Random(3)
    words = "the stone river  House\nwindow été 日本 a".split(" ")
    return [None, "", " ", "Zzz qqq", "😀"] + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(25)]


@pytest.mark.parametrize("frequent", [1 << 20, 20])
def test_scores_equal_plain_trees(spark, texts, frequent, monkeypatch):
    monkeypatch.setattr(context_trees, "FREQUENT", frequent)
    plain = PlainTrees(t for i, t in enumerate(texts) if i % 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = {r.doc_id: r.score for r in context_trees.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(sum(math.log10(plain.chance(*step)) for step in plain.steps(t)), rel=1e-5)
    for context, _ in plain.steps(texts[-1]):
        assert sum(plain.chance(context, byte) for byte in range(256)) == pytest.approx(1)


def test_unrelated_texts_drop_no_context(spark):
    """A rare phrase stays as likely after its own words, however much else is learned."""
    rare = [("quick brown foxes",)] * 3
    logs = []
    for others in (0, 5000):
        table = spark.createDataFrame(rare + [(f"{i} {i * 7}",) for i in range(others)], "text string")
        runs = context_trees.run_logs(table.withColumn("learn", F.lit(True))).toPandas().set_index("code")
        data = np.frombuffer(b"brown ", np.uint8)
        logs.append(runs.loc[context_trees.byte_runs(data, DEPTH, DEPTH + 1)[0]])
    assert logs[0].n == logs[1].n == 3 and logs[1].log >= logs[0].log - 0.1


def test_parts_are_weighed_alike_in_any_batches(monkeypatch):
    rng = np.random.default_rng(4)
    codes = np.unique(rng.integers(97, 101, (3000, DEPTH + 1)) @ (256 ** np.arange(DEPTH, -1, -1)))
    n = rng.integers(0, 5, len(codes))

    def weigh(size):
        batches = (pa.RecordBatch.from_arrays([pa.array(codes[i : i + size]), pa.array(n[i : i + size])], ["code", "n"]) for i in range(0, len(codes), size))
        rows = pa.Table.from_batches(context_trees.weigh_parts(batches)).to_pylist()
        return sorted(map(repr, rows))

    whole = weigh(len(codes))
    monkeypatch.setattr(context_trees, "HELD", 100)
    assert weigh(37) == whole and CUT < DEPTH
