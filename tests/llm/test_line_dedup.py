"""Shared lines against a plain version."""

import random
from collections import defaultdict

import pytest

from cotrade.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, at string, line string"
BLANKS = " \t\n\x0b\x0c\r"


def lowered(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(rows, min_chars, min_docs):
    """The texts that are left, by key and text before."""
    holders = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            holders[lowered(line)].add(-1 if key is None else key)
    lost = {line: max(keys) for line, keys in holders.items() if len(line) >= min_chars and len(keys) >= min_docs}
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if lost.get(lowered(x), key) == key]
        out.append((key, len(lines), len(lines) - len(kept), text if len(kept) == len(lines) else "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few different lines, with odd blanks, capitals, gaps and repeated rows."""
    rng = random.Random(3)
    lines = ["short", "a line of some length", "A Line of some length", "\ta line of some length \r", "ÄÖ line İ of length", "äÖ line İ of length",
             "", " ", "\xa0a line of some length", "another line, also long", "日本語の行はここにあります。", "AAAAAAAAAAAAAAAAAAAA"]
    out = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 6)))) for i in range(30)]
    out += [(None, "a line of some length\nx"), (None, "x\na line of some length"), (40, None), (41, ""), (42, "\n\n"), out[3], out[3], (3, "a line of some length")]
    return out + [(50, "\n".join(["another line, also long", "own line %d"] * 20_000))]


@pytest.mark.parametrize("min_chars, min_docs", [(10, 5), (0, 2), (20, 1), (10, 1000)])
def test_shared_lines_go(spark, rows, min_chars, min_docs):
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(3)
    found = drop_repeated_lines(df, min_chars, min_docs)
    assert found.columns == ["doc_id", "text", "at", "line", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(plain(rows, min_chars, min_docs), key=repr)


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
