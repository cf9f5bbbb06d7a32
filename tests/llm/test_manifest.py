"""The manifest against a plain tree."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cotrade.llm import manifest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, tree string, digest string, item string"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in (row[0], row[2], row[3], row[4], row[1])]
    return h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """The root, and each node's siblings level by level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // fanout * fanout:][:fanout]
            own = place % fanout
            steps[i].append(("".join(run[:own]), "".join(run[own + 1:])))
        nodes = [h("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], steps


def plain(rows, fanout):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(((row[0] is not None, row[0] or 0, leaf(row)), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found = {name: tree([key[2] for key, _ in sorted(groups[name], key=lambda x: x[0])], fanout) for name in names}
    root, above = tree([found[name][0] for name in names], fanout)
    out = []
    for name, upper in zip(names, above):
        subroot, steps = found[name]
        for (key, row), own in zip(sorted(groups[name], key=lambda x: x[0]), steps):
            out.append((row[0], key[2], subroot, own + upper))
    return root, out


@pytest.mark.parametrize("fanout", [4, 16])
def test_tree_and_proofs(spark, fanout):
    rng = random.Random(1)
    rows = [(i, rng.choice(["Text", "é 日本", "", None]), rng.choice(["a", "b", "é", "", None, "a", "a", "a"]), rng.choice(["en", None]), rng.choice([None, 7, -3]), "x", "y", "z")
            for i in range(300)]
    rows += [(900, "alone", "one row", None, None, "x", "y", "z"), (None, "no key", "a", None, None, "x", "y", "z"), rows[5], rows[5], (5, *rows[4][1:])]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    root, want = plain(rows, fanout)
    found = manifest.build(df, fanout=fanout, checked=F.length("text"))
    assert found.root == root
    got = found.proofs.withColumn("folded", manifest.folded(F.col("leaf"), F.col("steps"))).collect()
    assert sorted([(r.doc_id, r.leaf, r.subroot, [tuple(s) for s in r.steps]) for r in got], key=repr) == sorted(want, key=repr)
    assert {r.folded for r in got} == {root}
    assert {(r.source, r.rows) for r in found.groups.collect()} == {(s, sum(r[2] == s for r in rows)) for s in {r[2] for r in rows}}


def test_changed_rows_do_not_fold_to_the_root(spark):
    df = spark.createDataFrame([(i, f"Text {i}", "a", "en", 3, "", "", "") for i in range(20)], SCHEMA)
    found = manifest.build(df, claimed=manifest.record_digest(F.lit("other")))
    assert found.proofs.filter(manifest.folded(F.col("claimed"), F.col("steps")) == found.root).isEmpty()


@pytest.mark.parametrize("n", [0, 1])
def test_none_or_one_row(spark, n):
    df = spark.createDataFrame([(1, "t", "s", "en", 1, "", "", "")][:n], SCHEMA)
    found = manifest.build(df)
    rows = found.proofs.collect()
    assert len(rows) == n and found.groups.count() == n
    assert (found.root is None) if not n else (rows[0].leaf == rows[0].subroot == found.root and rows[0].steps == [])
