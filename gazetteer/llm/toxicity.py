"""Score texts for toxicity by weak supervision.

Many simple voters look at each text: word lists and patterns written by
hand, and lists of words and word beginnings that stand out in texts labelled
as toxic. A generative label model estimates from their votes how often each
voter is right and which of them say the same, and gives every text a
probability of being toxic. A linear classifier learns these probabilities
from the words of the lists, and scores all texts. Insults listed by hand have
learnt weights too; only those in no labelled text get a fixed one.

Learning takes at most ``SAMPLE`` labelled texts, chosen by a hash of doc_id.
Scoring reads every text whole. Labels, language, source and doc_id are no
inputs of a score.

NULL and empty texts get the score of a text without any listed word. Rows
without a label, or with a NULL one, are scored but not learnt from. Without
any toxic label only insults that no labelled text has count. Repeated rows get
equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.common import stored, text_or_empty
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

SAMPLE = 20_000  # labelled texts to learn from
LISTED = 4_096  # words and word beginnings of the learnt lists
LISTS = 12  # voters that share them
LEAST_TEXTS = 3  # toxic texts that a listed word occurs in
LEAST_SHARE = 0.7  # of the texts with a listed word that are toxic, counting one clean text more
THRESHOLD = 0.3

WORDS = re.compile(r"\w+").findall
BEGINNINGS = (4, 5)
# Insults that rarely mean anything else.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumbass imbecile loser losers scum pathetic worthless disgusting trash clown jerk "
    "retard retarded bastard bitch asshole fuck fucking fucker shit bullshit cunt whore slut faggot "
    "idiotisch arschloch scheisse scheiße dummkopf vollidiot wichser hurensohn abschaum "
    "connard connasse salaud merde putain crétin abruti débile ordure "
    "idiota imbécil estúpido estúpida gilipollas mierda puta cabrón pendejo basura".split())
PATTERNS = tuple(re.compile(p, re.I) for p in (
    r"\b(?:you|u)(?:'re| are| r)\s+(?:such\s+)?(?:an?\s+)?(?:\w+\s+)?(?:idiot|moron|loser|clown|joke|disgrace|trash|pathetic|stupid)",
    r"\b(?:shut up|go to hell|drop dead|kill yourself|hate you|screw you)\b",
    r"\b[a-z][*@#$]{2,}[a-z]*\b"))


class Classifier(NamedTuple):
    weights: dict[str, float]
    bias: float


def listed_parts(text: str) -> set[str]:
    """The distinct words of a text, and their beginnings marked with an asterisk."""
    words = set(WORDS(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


def votes(text: str, found: set[str], lists: dict[str, int]) -> list[int]:
    """One vote of 0 or 1 from each learnt list, the insults, and each pattern."""
    cast = [0] * LISTS
    for part in found:
        if part in lists:
            cast[lists[part]] = 1
    return cast + [int(not INSULTS.isdisjoint(found))] + [int(bool(p.search(text))) for p in PATTERNS]


def label_model(cast: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from the votes (texts by voters) and the labels as one more voter.

    Alternates between the texts' probabilities and the voters' accuracies.
    Voters that go together more than their accuracies explain share their weight.
    """
    cast = np.c_[cast, labels].astype(float)
    toxic = np.clip(labels.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        share = toxic.mean()
        right = (toxic @ cast + 0.5) / (toxic.sum() + 1)  # votes of 1 among toxic texts
        wrong = ((1 - toxic) @ cast + 0.5) / ((1 - toxic).sum() + 1)  # and among the others
        rest = cast - np.outer(toxic, right) - np.outer(1 - toxic, wrong)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread))
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.where(together > 0.05, together, 0).sum(axis=1))
        weight[-1] = 1
        says = cast * np.log(right / wrong) + (1 - cast) * np.log((1 - right) / (1 - wrong))
        toxic = 1 / (1 + np.exp(-np.clip(says @ weight + np.log(share / (1 - share)), -30, 30)))
    return toxic


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, n_columns: int,
               steps: int = 500, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given as (row, column) pairs, by Adam steps over all rows."""
    w = np.zeros(n_columns + 1)
    w[-1] = -2.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], len(target)) + w[-1], -30, 30)))
        miss = (p - target) / len(target)
        slope = np.r_[np.bincount(columns, miss[rows], n_columns), miss.sum()] + decay * np.r_[w[:-1], 0]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) knows.

    The labels are sampled first, so their number is bounded when they are broadcast to the texts.
    """
    ship_package(docs.sparkSession)
    labels = labels.filter("toxic IS NOT NULL").select(F.col("doc_id").alias("labelled_id"), "toxic")
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    chosen = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"].astype(int), "text": batch["text"],
                                "parts": [list(listed_parts(t)) for t in batch["text"]]})

    texts = stored(chosen.select("toxic", text_or_empty(chosen).alias("text")).mapInPandas(
        split, "toxic int, text string, parts array<string>"), "labelled")
    n_toxic = texts.filter("toxic = 1").count()
    listed = (texts.select("toxic", F.explode("parts").alias("part")).groupBy("part")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
              .filter((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * (F.col("n") + 1)))
              .orderBy(F.col("toxic").desc(), "part").limit(LISTED).select("part").toPandas()["part"].tolist())
    by_hand = sorted(INSULTS.difference(listed))
    met = texts.select(F.explode("parts").alias("part")).filter(F.col("part").isin(by_hand)).distinct().toPandas()["part"]
    fixed = dict.fromkeys(sorted(set(by_hand).difference(met)), 4.0)
    if not n_toxic:
        return Classifier(fixed, -3.0)
    lists = {part: crc32(part.encode()) % LISTS for part in listed}
    number = {part: i for i, part in enumerate(listed + by_hand)}

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(p) for p in batch["parts"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "votes": [votes(t, f, lists) for t, f in zip(batch["text"], found)],
                                "parts": [sorted(number[p] for p in f if p in number) for f in found]})

    seen = texts.mapInPandas(look, "toxic int, votes array<int>, parts array<int>").toPandas()
    seen = seen.iloc[np.lexsort((seen["parts"].map(len), seen["toxic"]))]
    target = label_model(np.stack(seen["votes"].to_numpy()), seen["toxic"].to_numpy())
    rows = np.repeat(np.arange(len(seen)), seen["parts"].map(len))
    weights, bias = fit_linear(rows, np.concatenate(seen["parts"].to_numpy()).astype(int), target, len(number))
    return Classifier(dict(zip(number, weights.tolist())) | fixed, bias)


def with_toxicity(docs: DataFrame, classifier: Classifier, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text."""
    ship_package(docs.sparkSession)
    weights, bias = classifier
    words = frozenset(w for w in weights if not w.endswith("*"))
    starts = {n: frozenset(w[:-1] for w in weights if w.endswith("*") and len(w) == n + 1) for n in BEGINNINGS}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = []
        for text in texts:
            own = set(WORDS(text.lower()))
            total = bias + sum(map(weights.__getitem__, sorted(own & words)))
            for n, known in starts.items():
                total += sum(weights[w + "*"] for w in sorted({w[:n] for w in own if len(w) > n} & known))
            sums.append(total)
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return docs.withColumn(name, score(text_or_empty(docs)))


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, kept out of learning to measure it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learnt_from(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from the labels (doc_id, toxic) of documents that are not held out."""
    return learn(docs, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_raw(spark, root, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, learnt_from(docs, read_raw(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score at or over the threshold."""
    rows = docs.select("text", F.struct("*").alias("row"))  # so that no name of a column clashes
    return with_toxicity(rows, learnt_from(docs, labels)).filter(F.col("score") < threshold).select("row.*")
