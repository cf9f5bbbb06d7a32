"""Every operator on texts against a brute-force version, an exact round trip or held-out labels."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cotrade.llm import context_trees, language_id, mixing, neighbours, packing, quality, simhash
from cotrade.llm import token_counts, token_files, toxicity
from cotrade.llm.word_encoder import RankEncoder, WordEncoder, safe_parts

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, fingerprint string, kept string, slot string"

# Made-up texts with odd spacing, marks, special strings, other scripts and combining letters.
ODD = [
    None, "", "  ", " a", "A b", "don't stop'S it's", "x   y\n\n\nz", "a\t b\t\tc", "<|endoftext|> hi<|endoftext|>", "½ x² 12ab3",
    "ÀÉ ß ẞ Straße,", "éa ́b", "ΑΣ ΒΣ.", "日本語 テキスト", "😀😀 :) ...!!! a.b,c", "İstanbul I", "a c\x1cd\x85e", "word,word2 foo|bar|",
]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose of two languages with copies, near copies, an odd text of each kind and a long one."""
    rng = random.Random(5)
    words = {"en": "the of and river house small bright walking under window stone".split(),
             "fr": "le de et rivière maison petite claire marchant sous fenêtre pierre".split()}
    out = [(t, None) for t in ODD]
    for lang, known in words.items():
        for _ in range(40):
            out.append((" ".join(rng.choice(known) for _ in range(rng.randint(60, 200))) + ".", lang))
    out += [out[-1], out[-1], (out[-1][0] + " end", "fr"), (" ".join(rng.choice(words["en"]) for _ in range(60_000)), "en")]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, lang, None if i % 7 == 0 else f"s{i % 3}", "x", "x", "x", "x") for i, (t, lang) in enumerate(texts)]
    # a row without a key, and one that is there twice
    rows += [(None, "no key here", None, None, None, None, None, None), rows[30], rows[30]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts):
    found = Tokenizer.from_file(tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [list(e.ids) for e in found]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoders_give_the_librarys_ids(name, texts, monkeypatch):
    want = [np.array(ids, "<u4").tobytes() for ids in library_ids(name, [t for t, _ in texts])]
    with open(tokenizer(name), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    given = [t for t, _ in texts]
    assert encoder.encode(given) == want
    assert encoder.count(given) == [len(w) // 4 for w in want]
    monkeypatch.setattr("cotrade.llm.word_encoder.PART_CHARS", 40)
    assert encoder.encode(given) == want
    if name.startswith("byte"):
        with open(tokenizer("byte_bpe_50k.tiktoken"), encoding="utf-8") as f:
            assert RankEncoder(f.read()).encode(given) == want


def test_parts_of_long_texts_end_before_white_space():
    text = "one two  three\nfour" * 30
    parts = list(safe_parts(text, 25))
    assert "".join(parts) == text and len(parts) > 5
    assert all(p[0].isspace() and not q[-1].isspace() for q, p in zip(parts, parts[1:]))


def test_token_counts(docs, empty, texts):
    got = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json")).collect()
    assert len(got) == docs.count()
    want = [len(ids) for ids in library_ids("word_bpe_49k.json", [t for t, _ in texts])]
    assert all(r.n_tokens == want[r.doc_id] and r.over_limit == (r.n_tokens > 2048) for r in got if r.doc_id is not None)
    assert token_counts.count_tokens(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_packing_places_every_id_once(docs, empty, texts):
    pieces = packing.token_pieces(docs.dropDuplicates(["doc_id"]), tokenizer("byte_bpe_50k.tiktoken"))
    got = packing.pack(pieces).toPandas().sort_values(["sequence_id", "offset"])
    before = got.groupby("sequence_id").length.cumsum() - got.length
    assert (before == got.offset).all() and got.groupby("sequence_id").length.sum().max() <= 1024
    want = library_ids("byte_bpe_50k.json", [t for t, _ in texts])
    for doc_id, own in got.dropna(subset="doc_id").sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*want[int(doc_id)], 0]
    assert packing.pack(packing.token_pieces(empty, tokenizer("byte_bpe_50k.tiktoken"))).count() == 0


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.array(random.Random(1).choices(range(1, 1025), k=500))
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        b = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [1024] * (b == len(room))
        want[i] = (b, 1024 - room[b])
        room[b] -= lengths[i]
    bins, offsets = packing.first_fit_decreasing(lengths, 1024)
    assert all(want[i] == (bins[i], offsets[i]) for i in range(len(lengths)))


def test_token_files_round_trip(spark, docs, empty, texts, tmp_path):
    token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    want = library_ids("word_bpe_49k.json", [t for t, _ in texts])
    keys = [r.key for r in got]
    assert keys == [None, *sorted(k for k in keys if k is not None)] and len(keys) == docs.count()
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*want[r.key], 2] for r in got if r.key is not None)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    token_files.write_token_files(empty, tokenizer("word_bpe_49k.json"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_perfect_hash_finds_its_keys_and_no_others():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 20_000))
    index = token_files.ShardIndex.build(keys[::2], 3, np.ones(len(keys[::2]) + 3, np.int64))
    index = token_files.ShardIndex.from_bytes(index.to_bytes())
    assert (index.find(keys[::2]) == np.arange(len(keys[::2])) + 3).all()
    assert (index.find(keys[1::2]) == -1).all()


def test_near_duplicates_match_all_pairs(docs, empty):
    got = simhash.near_duplicates(docs).toPandas()
    prints = got.fingerprint.to_numpy(np.int64).view(np.uint64)
    group = np.arange(len(got))
    for i in range(len(got)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            group[group == group[j]] = group[i]
    for g in set(group):
        own = got[group == g]
        assert own.component_id.nunique() <= 1 and own.is_first.sum() == 1
        assert own.doc_id.isna().all() or own.component_id.iloc[0] == own.doc_id.min()
    assert simhash.near_duplicates(empty).count() == 0


def test_bit_sliced_links_match_a_plain_comparison():
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**63), 2**63 - 1, 60)
    prints = np.unique(np.concatenate([base, *[base ^ (1 << rng.integers(0, 62, 60)) ^ (1 << rng.integers(0, 62, 60)) for _ in range(6)]]))
    groups = np.sort(rng.integers(0, 3, len(prints)))
    member, first = simhash.local_components(groups, prints, 4)
    linked = dict(zip(member.tolist(), first.tolist()))
    for g in range(3):
        own = prints[groups == g]
        near = np.bitwise_count(own[:, None].view(np.uint64) ^ own.view(np.uint64)) <= 4
        reach = near
        for _ in range(10):
            reach = (reach.astype(np.int64) @ reach) > 0
        for i, p in enumerate(own):
            assert linked.get(int(p), int(p)) == int(own[np.flatnonzero(reach[i])[0]])


def test_quality_counts(docs, empty, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    got = quality.assess(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            want = plain(texts[r.doc_id][0])
            assert tuple(r[c] for c in quality.COUNTS) == want
            assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.base_failed and r.kept)
    assert quality.assess(empty).count() == 0


def test_copies_do_not_narrow_the_perplexity_band(spark):
    # made-up prose: one text fills most rows of the smaller language
    rng = random.Random(3)
    known = {x: [f"{a}{b}" for a in x for b in ("", "s", "ing", "ly", "er")] for x in (("river", "stone", "light"), ("maison", "petit", "claire"))}
    large, small = ([" ".join(rng.choice(k) for _ in range(120)) for _ in range(n)] for k, n in zip(known.values(), (200, 40)))
    rows = [(t, "en") for t in large] + [(t, "fr") for t in small] + [(small[0], "fr")] * 140
    got = quality.assess(spark.createDataFrame(rows, "text string, lang string")).filter("not base_failed")
    assert got.filter("lang = 'fr'").count() > 150 and got.filter("not kept").count() == 0


def test_languages_of_texts_not_learned_from(docs, empty):
    got = language_id.identify(docs, F.col("doc_id") % 2 == 0).filter("doc_id % 2 = 1").collect()
    assert all(r.lang_pred == r.lang for r in got if r.lang) and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == "und" for r in got if not any(map(str.isalpha, r.text or "")))
    assert language_id.identify(empty, F.lit(True)).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}


def test_long_texts_in_an_unknown_language_are_rejected(spark):
    # made-up languages: the unknown one shares half of its words with a known one
    rng = random.Random(11)
    known = {lang: ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(300)]
             for lang, letters in (("aa", "abcdefghiklmno"), ("bb", "eghiklmnoprstu"), ("cc", "abdegilmnorstuvz"))}
    foreign = known["bb"][:150] + known["cc"][:150]
    rows = [(" ".join(rng.choice(known[lang]) for _ in range(rng.randint(100, 400))), lang) for lang in ("aa", "bb") for _ in range(700)]
    rows += [(" ".join(rng.choice(foreign) for _ in range(400)), None) for _ in range(400)]
    got = language_id.identify(spark.createDataFrame(rows, "text string, lang string").repartition(4), F.lit(True)).toPandas()
    assert got[got.lang.isna()].rejected.mean() > 0.95
    assert got[got.lang.notna()].rejected.mean() < 0.01


def test_scores_match_word_counts(docs, empty, texts):
    got = context_trees.score_texts(docs.dropDuplicates(["doc_id"]), F.col("doc_id") % 5 != 1).collect()
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), 0] for t, _ in texts]
    seen = Counter(w for i, words in enumerate(split) if i % 5 != 1 for w in words)
    whole = sum(seen.values()) + 0.5 * (len(seen) + 1)
    for r in got:
        if r.doc_id is not None:
            want = sum(math.log10((seen[w] + 0.5) / whole) for w in split[r.doc_id])
            assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.n_known == sum(seen[w] > 0 for w in split[r.doc_id])
            assert r.n_tokens == len(split[r.doc_id]) and r.train_tokens == sum(seen.values()) and r.score < 0
    assert context_trees.score_texts(empty, F.lit(True)).count() == 0


def test_toxic_documents_not_learned_from(spark, empty):
    rng = random.Random(9)
    known = [f"{a}{b}" for a in "river stone house light water".split() for b in ("", "s", "ing", "ly")]
    rows = []
    for i in range(1200):
        words = [rng.choice(known) for _ in range(60)]
        if i % 6 == 0:  # made-up insults
            for at in rng.sample(range(60), 4):
                words[at] = rng.choice(["grumblefink", "grumblefinks", "snotwarble"])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table.drop("toxic"), table.filter("doc_id % 4 <> 2")).filter("doc_id % 4 = 2").collect()
    assert all(r.predicted == (r.doc_id % 6 == 0) and 0 <= r.score <= 1 for r in got)
    none = toxicity.score_toxicity(table.drop("toxic").limit(5), table.limit(0)).collect()
    assert [r.score for r in none] == [0.0] * 5
    assert toxicity.score_toxicity(empty, table.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 32))
    vectors = centres[rng.integers(0, 20, 1500)] + 0.5 * rng.standard_normal((1500, 32))
    bad = [None, [0.0] * 32, [float("nan")] * 32, [1.0] * 5, [None] * 32]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = unit @ unit[q]
        near[q] = -2
        own = got[got.query_id == q].sort_values("rank")
        assert np.allclose(own.score, near[own.vec_id]) and own.score.is_monotonic_decreasing
        hits += len(set(own.vec_id) & set(np.argsort(-near)[:5]))
    assert len(got) == 150 and hits >= 0.9 * 150
    few = neighbours.nearest(table.limit(3), F.lit(True))
    assert few.count() == 6 and neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_mix_keeps_every_source_within_a_block_of_its_share(docs, empty):
    weights = {"hot": 900_001, **{f"s{i}": 100_003 - i for i in range(8)}, "rare": 17}
    whole = sum(weights.values())
    placed = list(mixing.schedule(((s, w, 40_000 * w // whole + 2) for s, w in weights.items()), whole))[:40_000]
    assert [slot for *_, slot in placed] == list(range(40_000))
    for source, weight in weights.items():
        got = np.cumsum([s == source for s, *_ in placed])
        assert np.abs(got - weight / whole * np.arange(1, 40_001)).max() < 1
    got = mixing.mix(docs, {"s0": 2.0, "s1": 1.0}, block_size=500)
    assert got.count() == docs.count() and got.filter("slot is null").count() == 0
    assert got.groupBy("slot").agg(F.count_distinct(F.coalesce("source", F.lit(""))).alias("n")).filter("n > 1").count() == 0
    assert mixing.mix(empty).count() == 0


def test_mix_takes_any_number_of_sources(spark):
    many = spark.range(5000).selectExpr("id as doc_id", "'text' as text", "concat('site', id % 2500) as source")
    got = mixing.mix(many)
    assert got.count() == 5000 and got.select("slot").distinct().count() == 2500


def test_packing_keeps_the_order_of_part_files(spark, tmp_path):
    # later files are larger, and every document fills at least one sequence
    rng = random.Random(2)
    rows = [(i, " ".join(f"{rng.getrandbits(32):x}" for _ in range(1200 * (i // 10 + 1))), i // 10) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    docs.repartitionByRange(3, "part").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "docs"))
    assert len(list((tmp_path / "docs").glob("*.parquet"))) == 3
    for stored in (spark.read.parquet(str(tmp_path / "docs")), docs):
        got = packing.pack_stage(spark, stored, "").filter("start = 0").orderBy("sequence_id").collect()
        assert [r.doc_id for r in got] == list(range(30))
