"""More languages than are modelled at once, and the models against a plain version."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotrade.llm import kneser_ney, language_id, quality


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up languages, each with words of its own few letters."""
    rng, rows = random.Random(9), []
    for i in range(200):
        letters = rng.sample("abcdefghijklmnopqrstuvwxyz", 6)
        words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(30)]
        rows += [(f"l{i}", " ".join(rng.choice(words) for _ in range(80))) for _ in range(6)]
    return spark.createDataFrame(rows, "lang string, text string").repartition(4).cache()


def test_two_hundred_languages(docs):
    judged = quality.assess(docs)
    assert judged.count() == 1200 and judged.filter("kept").count() > 1100
    found = language_id.identify(docs, F.lit(True))
    assert found.count() == 1200 and found.filter("lang_pred = lang").count() > 1180


def test_sets_of_models_together_decide_like_one(docs, monkeypatch):
    few = docs.filter("lang < 'l12'").cache()
    one = {r.text: r for r in language_id.identify(few, F.lit(True)).collect()}
    monkeypatch.setattr(kneser_ney, "GROUPS_AT_ONCE", 5)
    for r in language_id.identify(few, F.lit(True)).collect():
        want = one[r.text]
        assert (r.lang_pred, r.rejected) == (want.lang_pred, want.rejected)
        assert (r.score, r.bits_per_symbol) == (pytest.approx(want.score), pytest.approx(want.bits_per_symbol))


def test_probabilities_of_a_plain_model():
    """Interpolated Kneser-Ney with one discount for each length, counted in dictionaries."""
    rng, order = np.random.default_rng(3), kneser_ney.ORDER
    text = [0] * (order - 1) + rng.choice([1, 2, 3, 5], 400, p=[0.5, 0.2, 0.2, 0.1]).tolist()
    grams = Counter(tuple(text[i : i + order]) for i in range(len(text) - order + 1))

    def discount(counts):
        once, twice = (max(1, sum(c == k for c in counts.values())) for k in (1, 2))
        return once / (once + 2 * twice)

    # counts of the full length; below, how many different symbols come before
    tables = {order: grams}
    for n in range(order - 1, 0, -1):
        tables[n] = Counter(g[1:] for g in tables[n + 1])

    def probability(gram):
        if not gram:
            return 1 / kneser_ney.SYMBOLS
        counts, off = tables[len(gram)], discount(tables[len(gram)])
        after = {g: c for g, c in counts.items() if g[:-1] == gram[:-1]}
        total = sum(after.values())
        if not total:
            return probability(gram[1:])
        return max(counts.get(gram, 0) - off, 0) / total + off * len(after) / total * probability(gram[1:])

    code = lambda gram: sum(s << kneser_ney.SYMBOL_BITS * i for i, s in enumerate(reversed(gram)))
    known = sorted((code(g), n) for g, n in grams.items())
    model = kneser_ney.KneserNey(*map(np.array, zip(*known)), modified=False)
    asked = [*grams, (1, 1, 1, 7), (7, 7, 7, 7), (7, 2, 3, 1), (5, 5, 5, 5)]
    got = model.log_probability(np.array([code(g) for g in asked]))
    assert got == pytest.approx([np.log2(probability(g)) for g in asked], abs=1e-4)
