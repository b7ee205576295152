"""Encode texts with a byte-pair vocabulary by backtracking, and decode them again.

An Aho-Corasick automaton finds every vocabulary entry in a word, so the
longest one at each place is known. The encoder takes the longest that may
stand behind the token before it, and steps back where none fits. Two tokens
may stand side by side if merging their parts in rank order would not have
joined across the border; that answer is kept in a pair table. The outcome is
exactly that of merging pairs in rank order, in time linear in the text.

Decoding reads tokens from one block of bytes through a table of offsets.

Texts are normalised and cut into words as the tokenizer file says. Its
special strings inside a text become their own tokens. NULL and empty texts
have no tokens and decode to the empty text.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.common import shipped_file, text_or_empty, tokenizer_file
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

BEYOND_LATIN = re.compile("[^\0-\u024f]").search
END = "\0"  # stands for the vocabulary's end-of-word suffix
REMEMBERED_WORDS, REMEMBERED_LENGTH, REMEMBERED_PAIRS = 1 << 19, 48, 1 << 20


class OffsetTable:
    """Strings by number, in one block of bytes; each is followed by ``gap``."""

    def __init__(self, strings: list[str], gap: str = " "):
        parts = [(s + gap).encode() for s in strings]
        self.block = np.frombuffer(b"".join(parts), np.uint8)
        self.length = np.array([len(p) for p in parts], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.gap = len(gap.encode())

    def joined(self, ids: np.ndarray, step: int = 1 << 16) -> bytes:
        """The strings of ``ids``, joined by the gap; long texts go piece by piece."""
        out = []
        for i in range(0, len(ids), step):
            some = ids[i:i + step]
            length = self.length[some]
            shift = self.start[some] - (np.cumsum(length) - length)
            out.append(self.block[np.arange(length.sum()) + np.repeat(shift, length)].tobytes())
        joined = b"".join(out)
        return joined[:len(joined) - self.gap] if joined else joined


class Codec(dict):
    """Token numbers (as int32 bytes) by word, and the tables to read them back."""

    def __init__(self, spec: str):
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        data = json.loads(spec)
        model, suffix = data["model"], data["model"].get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or data.get("decoder") or data.get("post_processor"):
            raise ValueError("only byte-pair files without decoder and post-processor are read")
        self.library = Tokenizer.from_str(spec)
        inner = lambda s: s[:-len(suffix)] + END if suffix and s.endswith(suffix) and s != suffix else s
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {a.removesuffix(suffix) + b if suffix else a + b for a, b in merges}
        order = [t for t in model["vocab"] if t not in made] + [a + b for a, b in merges]
        self.rank = {inner(t): i for i, t in enumerate(order)}
        self.number = [model["vocab"][t] for t in order]
        self.split = [(i, i) for i in range(len(order))]
        self.pair = {}
        for a, b in merges:
            parts = self.rank[inner(a)], self.rank[inner(b)]
            self.split[self.rank[inner(a + b)]] = parts
            self.pair[parts] = self.rank[inner(a + b)]
        self.fits: dict[int, bool] = {}  # by a * len(order) + b
        self.automaton = ahocorasick.Automaton()
        for token, i in self.rank.items():
            self.automaton.add_word(token, i)
        self.lengths = [0] * len(order)
        self.shorter = [-1] * len(order)  # the longest other token that each token starts with
        for token, i in self.rank.items():
            self.lengths[i] = len(token)
            self.shorter[i] = next((j for k in range(len(token) - 1, 0, -1)
                                    if (j := self.rank.get(token[:k])) is not None), -1)
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        strings = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        names = [strings.get(i, "") for i in range(max(strings) + 1)]
        self.tokens, self.decimals = OffsetTable(names), OffsetTable([str(i) for i in range(len(names))])
        self.pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.suffix = END if suffix else ""

    def may_meet(self, a: int, b: int) -> bool:
        """Whether merging in rank order leaves ``a`` and ``b`` side by side."""
        below = len(self.split)  # merges from this rank on come too late to matter
        while True:
            if self.pair.get((a, b), below) < below:
                return False
            right, left = self.split[a][1], self.split[b][0]
            if right == a and left == b:
                return True
            if left == b or right != a and a > b:  # undo the later of the two merges
                below, a = a, right
            else:
                below, b = b + 1, left

    def encode_word(self, word: str) -> list[int]:
        text = "".join(map(self.letters.__getitem__, word.encode())) + self.suffix
        n, lengths, fits, size = len(text), self.lengths, self.fits, len(self.split)
        longest = [-1] * n
        for last, token in self.automaton.iter(text):
            longest[last + 1 - lengths[token]] = token  # longer ones come later
        out: list[int] = []
        dead = bytearray(n + 1)  # places from which no way leads on
        here, before, token = 0, -1, longest[0]
        while here < n:
            if token < 0:  # nothing fits here: step back and try a shorter token there
                if not out:
                    raise ValueError(f"the vocabulary can't spell {word[:40]!r}")
                dead[here] = 1
                token = out.pop()
                here -= lengths[token]
                before = out[-1] if out else -1
            elif not dead[here + lengths[token]]:
                if before < 0:
                    fit = True
                elif (fit := fits.get(pair := before * size + token)) is None:
                    if len(fits) >= REMEMBERED_PAIRS:
                        fits.clear()
                    fit = fits[pair] = self.may_meet(before, token)
                if fit:
                    out.append(token)
                    here += lengths[token]
                    before, token = token, longest[here] if here < n else -1
                    continue
            token = self.shorter[token]
        return [self.number[t] for t in out]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode_word(word), np.int32).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def words(self, text: str) -> list[str]:
        """The words of a normalised text. The library cuts those with letters that only some Unicode versions know."""
        if BEYOND_LATIN(text) and any(category(c) == "Cn" for c in set(text)):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return self.pattern(text)

    def encode(self, text: str) -> np.ndarray:
        normal = self.library.normalizer.normalize_str
        parts = self.cut(text) if self.special and any(s in text for s in self.special) else [text]
        ids = [np.int32(self.special[part]).tobytes() if i % 2 else
               b"".join(map(self.__getitem__, self.words(normal(part)))) for i, part in enumerate(parts) if part]
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.tokens.joined(ids).decode()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable in Latin-1, else the next from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def codec(spec: bytes) -> Codec:
    return Codec(spec.decode())


def encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """Number of tokens of each whole text, with digests of the tokens and of the text decoded from them."""
    ship_package(docs.sparkSession)
    spec = shipped_file(docs.sparkSession, path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        known = codec(spec.value)
        rows = []
        for text in texts:
            ids = known.encode(text)
            rows.append((len(ids), hashlib.sha256(known.decimals.joined(ids)).hexdigest(),
                         hashlib.sha256(known.tokens.joined(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(text_or_empty(docs)).alias("e")).select("doc_id", "e.*")


def document_encodings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document."""
    return encoded_digests(read_raw(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", folder))
