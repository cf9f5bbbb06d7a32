"""The pipeline from documents to packed sequences on small tables."""

import random

import pytest

import corpus_pipeline
from cotrade.sources.tables import new_work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def rows():
    """Made-up prose of two languages with copies and odd rows."""
    rng = random.Random(7)
    words = {"en": "the of and river house small bright walking under window stone morning".split(),
             "fr": "le de et rivière maison petite claire marchant sous fenêtre pierre matin".split()}
    out = []
    for lang, known in words.items():
        forms = [w + end for w in known for end in ("", "s", "er", "ing")]
        out += [(" ".join(rng.choice(forms) for _ in range(rng.randint(80, 300))), lang) for _ in range(60)]
    out += [out[0]] * 5 + [(None, "en"), ("", None), ("too short", "en"), ("again and again " * 80, "en")]
    return [(i, text, lang, None if i % 9 == 0 else f"s{i % 3}", 1) for i, (text, lang) in enumerate(out)]


def run(spark, rows):
    folder = new_work_path(spark, "tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_good_documents_are_packed_once(spark, rows):
    got = run(spark, rows)
    kept = {r.doc_id for r in got}
    # one of the six copies stays, the odd rows go
    assert len(kept & {0, *range(120, 125)}) == 1 and not kept & {125, 126, 127, 128}
    assert len(kept & set(range(1, 120))) >= 110
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024


def test_no_documents(spark):
    assert run(spark, []) == []
