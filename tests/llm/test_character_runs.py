"""Character models of the quality rules against a plain version."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cotrade.llm import character_runs, quality


def plain_bits(texts):
    """-log2 probability of every run of four characters: modified Kneser-Ney counted in dictionaries."""
    counts = [Counter(("\0\0\0" + t)[i : i + 4] for t in texts for i in range(len(t)))]
    for _ in range(3):
        counts.append(Counter(run[1:] for run in counts[-1]))
    lower = defaultdict(lambda: 1 / len(counts[-1]))
    for table in reversed(counts):
        n1, n2, n3, n4 = (max(1, sum(n == k for n in table.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off = [min(max(d, 0), most) for d, most in ((1 - 2 * y * n2 / n1, 0.95), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.8))]
        total, saved = Counter(), Counter()
        for run, n in table.items():
            total[run[:-1]] += n
            saved[run[:-1]] += off[min(n, 3) - 1]
        lower = {run: (n - off[min(n, 3) - 1] + saved[run[:-1]] * lower[run[1:]]) / total[run[:-1]] for run, n in table.items()}
    return {run: -math.log2(p) for run, p in lower.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of two scripts, digits, capitals and characters beyond 16 bits."""
    rng = random.Random(4)
    return [" ".join(rng.choice(("река", "Дом", "house", "River", "B2", "😀", "石", "x")) for _ in range(70)) for _ in range(30)]


@pytest.mark.parametrize("sent", [1 << 21, 60, 0])
def test_bits_are_those_of_characters(spark, texts, monkeypatch, sent):
    monkeypatch.setattr(character_runs, "SENT", sent)
    monkeypatch.setattr(character_runs, "BLOCK", 1000)
    bits = plain_bits(texts)
    got = quality.assess(spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string")).collect()
    assert len(got) == len(texts)
    for r in got:
        want = sum(bits[("\0\0\0" + r.text)[i : i + 4]] for i in range(len(r.text))) / len(r.text)
        assert r.bits_per_character == pytest.approx(want, rel=1e-5)


def test_other_letters_of_a_script_are_told_apart(spark):
    # made-up words: the last text swaps letters of the others for rarer ones of the same script
    rng = random.Random(6)
    words = [a + b for a in ("река", "дом", "камень", "свет", "малый") for b in ("", "ми", "ах", "ого", "у", "ные")]
    good = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(60)]
    odd = "".join({"а": "ѣ", "е": "ѫ", "о": "ѡ"}.get(c, c) if rng.random() < 0.5 else c for c in good[0])
    got = quality.assess(spark.createDataFrame([(t, "ru") for t in [*good, odd]], "text string, lang string"))
    assert [r.text for r in got.filter(~F.col("kept")).collect()] == [odd]
