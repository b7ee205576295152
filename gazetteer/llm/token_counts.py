"""Count the tokens of a text under a merge-by-rank subword vocabulary, without making identifiers.

Every character starts as one symbol. A heap holds the adjacent pairs whose
joined text is a piece of the vocabulary, a linked list the symbols; the pair
of the lowest rank (leftmost on a tie) is merged until none is left. The
count is the number of symbols at the start minus the number of merges. A
character outside the vocabulary counts its UTF-8 bytes.

In the usual vocabularies no piece goes on past a word into the white space
behind it, so texts are cut into words there and each worker remembers the
counts of short words. If a vocabulary has such pieces, the text stays whole.

NULL and empty texts have no tokens. Texts of any length are read whole.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gazetteer.llm.common import shipped_file, text_or_empty, tokenizer_file
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

SPACE = "▁"  # the vocabulary's sign for a space
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1 << 20, 48


class WordCounts(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        n = count_merged(word, self.ranks)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


def count_merged(word: str, ranks: dict[str, int]) -> int:
    """Symbols left of ``word`` once no adjacent pair can be merged."""
    n = len(word)
    if n == 1 or word in ranks and n == 2:
        return 1 if word in ranks else len(word.encode())
    end = list(range(1, n + 1))  # end[i]: where the symbol that starts at i ends; 0 once merged into its left neighbour
    before = list(range(-1, n - 1))
    rank = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two has changed since
        end[i], end[middle] = stop, 0
        merges += 1
        if stop < n:
            before[stop] = i
            if (r := rank(word[i:end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
        if i and (r := rank(word[before[i]:stop])) is not None:
            heappush(heap, (r, before[i], stop))
    unknown = sum(len(c.encode()) - 1 for i, c in enumerate(word) if c not in ranks and end[i] == i + 1)
    return n - merges + unknown


@lru_cache(maxsize=2)
def _counter(model: bytes):
    """A function from a text to its number of tokens, made once per worker."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks = {sp.id_to_piece(i): -sp.get_score(i) for i in range(sp.vocab_size())
             if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
    by_word = all(SPACE not in piece.lstrip(SPACE) for piece in ranks)
    words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall if by_word else lambda text: [text]
    counts = WordCounts(ranks)
    return lambda text: sum(map(counts.__getitem__, words(sp.normalize(text)))) if text else 0


def with_token_count(docs: DataFrame, model_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text."""
    ship_package(docs.sparkSession)
    model = shipped_file(docs.sparkSession, model_path)

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(model.value)).astype("int64")

    return docs.withColumn(name, count(text_or_empty(docs, text)))


def document_token_counts(spark: SparkSession, root: str, folder: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it goes over ``limit`` tokens."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    counted = with_token_count(docs, tokenizer_file("piece_bpe_32k.model", folder))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
