"""Rank documents for many queries: an index in segments, searched with bounds on single terms and pairs of terms.

Terms are runs of ASCII letters and digits or any non-ASCII characters, with
A to Z in lower case. The index has a row per segment (some thousand
documents) and term: in which documents it occurs, and how often.

A segment gets the largest score that each term of the queries can add, and
for pairs of terms that stand side by side in a query's order of weight the
largest joint score, from the intersection of their lists. A query adds these
up, lightest term first, and takes the pair's bound where it is smaller than
the sum of both. Terms whose sum stays below the query's least useful score
cannot bring in a document by themselves: only documents with one of the
other terms are scored, and each is dropped once its score so far and the
rest's bound are too small. A segment whose bound is too small is skipped.

The least useful score comes from a first search in a few segments: k
documents with this score are known by then.

NULL and empty texts have no terms and match nothing. Documents and queries
with a NULL id take no part; rows that share a query id are one query. Empty
tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.common import stored, text_or_empty
from gazetteer.operators.ordering import top_k_per_group
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_ROWS, SEGMENT_BYTES = 8192, 32 << 20
FIRST_SEGMENTS = 4
BLOCK = 500  # queries of a block
# Bytes of other ASCII characters become spaces, those of capitals small letters.
LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
INDEX = "segment long, term string, docs array<long>, counts array<long>"


def terms_of(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(TERM), F.lit(0))


def _lists(values: list) -> pa.Array:
    ends = np.cumsum([0] + [len(v) for v in values])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(values), np.int64, ends[-1])))


def segment_index(docs: DataFrame) -> DataFrame:
    """Rows of the index: positions and counts per segment and term.

    The row without a term lists the segment's doc_ids and their numbers of terms.
    """
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        ids, lengths, size = [], [], 0
        docs_of, counts_of = defaultdict(list), defaultdict(list)

        def written() -> Iterator[pa.RecordBatch]:
            names = [None, *(t.decode() for t in docs_of)]
            rows = [pa.array([segment] * len(names), pa.int64()), pa.array(names, pa.string()),
                    _lists([ids, *docs_of.values()]), _lists([lengths, *counts_of.values()])]
            yield pa.RecordBatch.from_arrays(rows, ["segment", "term", "docs", "counts"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                counts = Counter(text.translate(LETTERS).split())
                for term, n in counts.items():
                    docs_of[term].append(len(ids))
                    counts_of[term].append(n)
                ids.append(doc_id)
                lengths.append(counts.total())
                size += len(text)
                if len(ids) == SEGMENT_ROWS or size > SEGMENT_BYTES:
                    yield from written()
                    segment, size = segment + 1, 0
                    for full in (ids, lengths, docs_of, counts_of):
                        full.clear()
        if ids:
            yield from written()

    rows = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), text_or_empty(docs).cast("binary").alias("text"))
    return rows.mapInArrow(read, INDEX)


def score_bounds(tops: np.ndarray, repeats: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """bounds[i]: the most that the first i terms of a query can add up to.

    ``tops`` are the terms' own bounds, ``pairs`` the joint ones of each term and the next, for one occurrence.
    """
    bounds = [0]
    for i, top in enumerate(tops.tolist()):
        bound = bounds[-1] + top
        if i:
            bound = min(bound, bounds[-2] + int(max(repeats[i - 1], repeats[i]) * pairs[i - 1]))
        bounds.append(bound)
    return np.array(bounds)


def search_segment(rows: pd.DataFrame, n_docs: int, n_terms: int, k: int) -> pd.DataFrame:
    """The best ``k`` documents of a segment for each query of a block, or fewer if others can't be among the best.

    ``rows`` has the postings of the queries' terms with weight, items, repeats and least.
    """
    own = rows["term"].isna()
    ids, lengths = (np.asarray(rows.loc[own, c].iloc[0]) for c in ("docs", "counts"))
    norm = 12 * (75 + 25 * lengths * n_docs // max(n_terms, 1))
    rows = rows[~own].sort_values(["weight", "term"], ignore_index=True)
    docs, impacts = [np.asarray(d) for d in rows["docs"]], []
    for places, counts, weight in zip(docs, rows["counts"], rows["weight"].astype("int64")):
        counts = np.asarray(counts)
        impacts.append(weight * (1_000_000_000 * counts // (1000 * counts + norm[places])))
    tops = np.array([i.max() for i in impacts], np.int64)

    sizes = [len(i) for i in rows["items"]]
    asked = pd.DataFrame({"term": np.repeat(np.arange(len(rows)), sizes), **{
        c: np.concatenate([np.asarray(x) for x in rows[c]]) if sizes else [] for c in ("items", "repeats", "least")}})
    asked = asked.sort_values(["items", "term"], kind="stable")
    queries = [(item, q["term"].to_numpy(), q["repeats"].to_numpy(), q["least"].iloc[0]) for item, q in asked.groupby("items")]

    joint, dense = {}, np.zeros(len(ids), np.int64)
    for first, second in sorted({pair for _, terms, _, _ in queries for pair in zip(terms[:-1].tolist(), terms[1:].tolist())}):
        dense[docs[first]] = impacts[first]
        joint[first, second] = max(tops[first], (dense[docs[second]] + impacts[second]).max())
        dense[docs[first]] = 0

    found = []
    for item, terms, repeats, least in queries:
        pairs = np.array([joint[pair] for pair in zip(terms[:-1].tolist(), terms[1:].tolist())], np.int64)
        bounds = score_bounds(tops[terms] * repeats, repeats, pairs)
        light = np.searchsorted(np.maximum.accumulate(bounds), least) - 1  # so many terms can't do it alone
        if light == len(terms):
            continue
        score = np.zeros(len(ids), np.int64)
        for t, times in zip(terms[light:], repeats[light:]):
            score[docs[t]] += times * impacts[t]
        best = np.flatnonzero(score)
        for i in range(light, -1, -1):
            if len(best) > k:
                least = max(least, np.partition(score[best], -k)[-k])
            best = best[score[best] + bounds[i] >= least]
            if i:
                places, t = np.searchsorted(docs[terms[i - 1]], best), terms[i - 1]
                places = np.minimum(places, len(docs[t]) - 1)
                score[best] += np.where(docs[t][places] == best, repeats[i - 1] * impacts[t][places], 0)
        best = best[np.lexsort((ids[best], -score[best]))[:k]]
        found.append(pd.DataFrame({"item_id": item, "doc_id": ids[best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"item_id": [], "doc_id": [], "score": []}, dtype="int64")


def ranked(items: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents of each item, ties to the smaller doc_id."""
    index = stored(segment_index(docs), "index")
    return search(items, index, k)


def search(items: DataFrame, index: DataFrame, k: int = 20) -> DataFrame:
    """:func:`ranked` in a stored index."""
    terms = stored(items.filter("item_id IS NOT NULL").select("item_id", F.explode(terms_of(F.col("text"))).alias("term"))
                   .groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
                   .withColumn("item_id", F.col("item_id").cast("long")), "query-terms")
    blocks = -(-terms.select("item_id").distinct().count() // BLOCK) or 1
    lengths = index.filter("term IS NULL")
    n_docs, n_terms = lengths.agg(
        F.sum(F.size(F.filter("counts", lambda n: n > 0)).cast("long")),
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_terms = n_docs or 0, n_terms or 0
    postings = stored(index.join(terms.select("term").distinct(), "term", "left_semi"), "postings")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum(F.size("docs").cast("long")) + 1)))
    weights = postings.groupBy("term").agg(weight.alias("weight"))
    terms = terms.join(weights.filter("weight > 0"), "term").withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    some = [row[0] for row in lengths.select("segment").orderBy("segment").limit(FIRST_SEGMENTS).collect()]

    def best(terms: DataFrame, segments: Column) -> DataFrame:
        asked = terms.groupBy("block", "term", "weight").agg(F.collect_list(F.struct("item_id", "repeats", "least")).alias("rows"))
        asked = asked.select("block", "term", "weight", *[F.col("rows")[c].alias(name) for c, name in (
            ("item_id", "items"), ("repeats", "repeats"), ("least", "least"))])
        nothing = [F.lit(None).cast(t).alias(c) for c, t in asked.dtypes if c in ("weight", "items", "repeats", "least")]
        rows = postings.join(asked, "term").unionByName(lengths.select(
            "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"), *nothing))
        found = rows.filter(segments).groupBy("segment", "block").applyInPandas(
            lambda group: search_segment(group, n_docs, n_terms, k), "item_id long, doc_id long, score long")
        return top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, out="rank")

    first = best(terms.withColumn("least", F.lit(1).cast("long")), F.col("segment").isin(some))
    least = stored(first.filter(F.col("rank") == k).select("item_id", F.col("score").alias("least")), "least-scores")
    terms = terms.join(least, "item_id", "left").withColumn("least", F.coalesce("least", F.lit(1).cast("long")))
    return best(terms, F.lit(True)).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return ranked(read_raw(spark, root, "benchmark"), read_raw(spark, root, "documents"))
