"""Encoders against the tokenizers library on many words and on long white space."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cotrade.llm.word_encoder import RankEncoder, WordEncoder


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_every_word_of_a_table(mid_dir):
    texts = pq.read_table(os.path.join(mid_dir, "documents.parquet"), columns=["text"])["text"].to_pylist()
    words = sorted({w for t in texts if t for w in t.split()})
    definition = read("word_bpe_49k.json")
    want = Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)
    assert WordEncoder(definition).encode(words) == [np.array(e.ids, "<u4").tobytes() for e in want]


@pytest.mark.parametrize("blank", [" ", "\t", "\n", "　", " \n"])
def test_long_white_space(blank):
    run = blank * (2_000_000 // len(blank))
    texts = [run, f"a{run}", f"{run}b", f"one two.{run}three{run}'s{run}<|endoftext|>", f"{run}!\n{run[:99_999]}x"]
    library = Tokenizer.from_str(read("byte_bpe_50k.json"))
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert RankEncoder(read("byte_bpe_50k.tiktoken")).encode(texts) == want
