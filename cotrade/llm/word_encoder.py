"""Exact encoding of whole texts by a tokenizers file, with little work for repeated words.

Both kinds of tokenizer used here treat a run of white space and the word after it as
their largest unit, so a text may be cut before any white space that follows a word, and the
ids of the parts put together are those of the whole. Words repeat, so each worker
remembers what it found for words it has met; the new words of a batch are encoded in one call.

Most new words are letters and perhaps marks after them, which no tokenizer of these kinds
joins with the letters. The letters alone pass through normalisation and splitting
unchanged, so they go straight to the model."""

from __future__ import annotations

import base64
import gc
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np

#: Characters with the Unicode property White_Space, as the tokenizers' patterns define it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
SAFE_CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")

#: Latin letters, after one space or none, and marks that end a word.
LETTERS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#*$%&]*)")

#: Characters in one part of a long text, and words that a worker remembers.
PART_CHARS = 1 << 20
REMEMBERED = 1_000_000


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text into parts of at least `size` characters at safe boundaries."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


#: Stands for the end of a word; no word that is encoded by ranks holds it.
END = "\x01"


def letter_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 ones for
    themselves, the 256th character and those after it for the other bytes in turn."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class RankedWords:
    """Ids of single words under merges that mark the end of a word, many words in one call.

    The end is a byte of its own here, which joins the byte before it first of all."""

    def __init__(self, model: dict):
        import tiktoken

        suffix, letters = model["end_of_word_suffix"], letter_bytes()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        tokens = dict.fromkeys([*letters, *(c + suffix for c in letters), *map("".join, merges)])
        raw = [bytes(map(letters.get, t.removesuffix(suffix))) + (END.encode() if t.endswith(suffix) else b"") for t in tokens]
        self.ids = np.array([model["vocab"][t] for t in tokens], "<u4")
        self.last = np.array([t.endswith(suffix) for t in tokens])
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks={t: i for i, t in enumerate(raw)}, special_tokens={})

    def encode(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        ranks = self.encoding.encode_to_numpy(END.join(words) + END)
        ids, ends = self.ids[ranks].tobytes(), (4 * np.flatnonzero(self.last[ranks]) + 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class WordEncoder:
    """Ids or token counts of texts under one tokenizers file (its JSON text)."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.ranked = RankedWords(parts["model"]) if parts["model"].get("end_of_word_suffix") else None
        parts["normalizer"] = None
        self.model = Tokenizer.from_str(json.dumps(parts))
        self.model.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        # white space and capitals matter to some tokenizers only
        self.spaced = self._full([" a"]) != self._full(["a"])
        self.cased = self._full(["A"]) != self._full(["a"])
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.counts: dict[str, int] = {}

    def _full(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _words(self, text: str) -> list[str]:
        """Parts that can be encoded apart."""
        return WORD.findall(text) if self.spaced else text.replace("\n", " ").split(" ")

    def _learn(self, new: list[str]) -> list[bytes]:
        """The ids of new words."""
        split = list(map(LETTERS.fullmatch, new if self.cased else map(str.lower, new)))
        stems = {m[1] for m in split if m}.difference(self.stems)
        if len(self.stems) + len(stems) > REMEMBERED:
            self.stems.clear()
            stems = {m[1] for m in split if m}
        stems = list(stems)
        if self.ranked:
            self.stems.update(zip(stems, self.ranked.encode(stems)))
        else:
            found = self.model.encode_batch_fast(stems, add_special_tokens=False)
            self.stems.update((w, array("I", e.ids).tobytes()) for w, e in zip(stems, found))
        others = list({m[2] if m else w for m, w in zip(split, new)})
        rest = dict(zip(others, self._full(others)))
        return [self.stems[m[1]] + rest[m[2]] if m else rest[w] for m, w in zip(split, new)]

    def _values(self, words: list[str], known: dict, value: Callable[[bytes], object]) -> list:
        """What is known of each word, after learning the new ones."""
        if len(known) > REMEMBERED:
            known.clear()
        found = list(map(known.get, words))
        gaps = [i for i, v in enumerate(found) if v is None]
        if gaps:
            new = list({words[i] for i in gaps})
            known.update(zip(new, map(value, self._learn(new))))
            for i in gaps:
                found[i] = known[words[i]]
        return found

    def _apply(self, texts: list[str | None], known: dict, value: Callable, total: Callable) -> list:
        """`total` over the values of each text's words; long texts are taken part by part."""
        # millions of small objects come and go here, none in a cycle
        gc.disable()
        split = [self._words(t) if t and len(t) <= PART_CHARS else [] for t in texts]
        found = iter(self._values([w for words in split for w in words], known, value))
        result = [total(islice(found, len(words))) for words in split]
        for i, text in enumerate(texts):
            if text and len(text) > PART_CHARS:
                result[i] = total([total(self._values(self._words(part), known, value)) for part in safe_parts(text)])
        gc.enable()
        return result

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return self._apply(texts, self.words, bytes, b"".join)

    def count(self, texts: list[str | None]) -> list[int]:
        """Each text's number of ids."""
        return self._apply(texts, self.counts, lambda ids: len(ids) // 4, sum)


class RankEncoder:
    """Ids of texts under a byte-level vocabulary given as ranks (a .tiktoken file's text).

    Words are split as the vocabulary's training did. The end mark's string inside a text is
    that token, whose id follows the last rank."""

    END_MARK = "<|endoftext|>"
    #: The splitting pattern can't take much longer runs of white space than this.
    LONG_RUN = re.compile(f"[{WHITE}]{{100000,}}")
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, definition: str):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={self.END_MARK: len(ranks)})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def _pieces(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a text, long runs of white space apart. A run is one word, but for its last
        character if more text follows (the end mark is no text)."""
        start = 0
        for run in self.LONG_RUN.finditer(text) if len(text) >= 100_000 else ():
            end = run.end() - (run.end() < len(text) and not text.startswith(self.END_MARK, run.end()))
            yield self.encoding.encode_to_numpy(text[start : run.start()], allowed_special="all")
            yield self.unsplit.encode_to_numpy(text[run.start() : end])
            start = end
        yield self.encoding.encode_to_numpy(text[start:], allowed_special="all")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [b"".join(ids.astype("<u4").tobytes() for part in safe_parts(t) for ids in self._pieces(part)) if t else b"" for t in texts]


_encoders: dict[int, WordEncoder | RankEncoder] = {}


def shared_encoder(definition: str) -> WordEncoder | RankEncoder:
    """This worker's encoder for a tokenizer file's text, kept from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = (WordEncoder if definition.startswith("{") else RankEncoder)(definition)
    return _encoders[key]
