"""Phrases against a plain count."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cotrade.llm import phrases

SCHEMA = "doc_id long, text string, lang string, block string, n string, size string"


def counts(rows, longest):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return found, total


def plain(rows, min_count, longest, top):
    found, total = counts(rows, longest)
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in often.items():
            longer = [b for q, b in often.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words with odd blanks, marks and scripts, copies and a long one."""
    rng = random.Random(8)
    words = ["new", "New", "york", "the", "city", "of", "é", "日本", "\xa0x", "q\x1cr", "a.b", "end.", "so,"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", "\n", "\r"]) for _ in range(n))
    out = [(i, text(rng.randint(0, 60)), rng.choice(["en", "en", "fr", None, "und"])) for i in range(150)]
    return out + [(200, None, "en"), (201, "", None), (202, " ., ", "xx"), (203, text(20_000), "fr"), out[4], out[4], (None, text(9), "en")]


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 7), (2, 2000)])
def test_phrases(spark, rows, longest, top):
    df = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(4)
    got = phrases.collocations(df, 5, longest, top)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 5, longest, top)


def test_colliding_fingerprints_do_no_harm(spark, rows):
    """Texts that any polynomial modulo 2**64 hashes alike, and more."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    data = np.frombuffer(f"{one} {other}".encode(), np.uint8)
    found = phrases.Words(data)
    assert len(set(next(found.fingerprints(1, "en", 3))[2].tolist())) == 1
    mixed = [(i, one if i % 3 else other, "en") for i in range(12)]
    df = spark.createDataFrame([(*r, "x", "x", "x") for r in mixed], SCHEMA)
    assert {(r.phrase, r.n) for r in phrases.frequent_phrases(df, 5).filter("size = 1").collect()} == {(one, 8)}


def test_parts_end_at_breaks(monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 10)
    import pyarrow as pa

    texts = pa.array(["one two. three\n", None, "four five six seven eight\n", "\n"])
    pieces = [bytes(w.data) for w in phrases.parts(texts)]
    assert b"".join(pieces) == b"one two. three\nfour five six seven eight\n\n" and len(pieces) == 3


def test_exact_scores(spark):
    """Counts whose products pass 64 bits."""
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    df = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert df.select(phrases.association()).first()[0] == 1000000 * a * a // (left * right)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
