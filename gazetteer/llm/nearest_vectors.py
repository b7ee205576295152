"""Find the vectors with the largest inner product through a few stable projections and a kd-tree.

One more component makes all vectors equally long, so that the largest inner
product is the smallest distance. Vectors are projected to ``PROJECTED``
dimensions by a Gaussian matrix: the squared projected distance over the
squared distance then follows a chi-square law. A kd-tree over the projected
vectors gives a query its neighbours by projected distance, leaf after leaf,
and their inner products are computed on the original vectors. A query stops
when a closer vector than its k-th would by now have turned up with
probability ``SURE``.

Queries and vectors meet in blocks of bounded size, each with its own tree;
every vector is indexed. The best of all blocks are merged per query.

Vectors that are NULL, zero, or hold NULL or non-finite components take no
part. Only vectors of the same length meet. Equal products are ordered by
vec_id, which has to be unique. An empty table gives an empty result.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.common import stored
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

PROJECTED = 8  # has to be even
SURE = 0.97
LEAF = 128
ROUNDS = 8  # each visits this part of a tree's leaves
VECTOR_BLOCK, QUERY_BLOCK = 8_192, 1_024


def chi_square_below(x: np.ndarray, freedom: int = PROJECTED) -> np.ndarray:
    """Probability that a chi-square value with an even number of degrees of freedom is at most x."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(freedom // 2))


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Split at the median of the widest dimension until no part has more than ``leaf`` points."""
    parts, leaves = [np.arange(len(points))], []
    while parts:
        part = parts.pop()
        if len(part) <= leaf:
            leaves.append(part)
            continue
        spread = np.ptp(points[part], axis=0)
        order = part[np.argpartition(points[part, spread.argmax()], len(part) // 2)]
        parts += [order[:len(part) // 2], order[len(part) // 2:]]
    return leaves


def block_neighbours(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                     longest: float, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, vec_ids and inner products of the nearest vectors of this block that are found."""
    matrix = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, PROJECTED))
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    points = np.c_[vectors, rest] @ matrix
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    at = queries @ matrix[:-1]
    gap = np.zeros((len(queries), len(leaves)))  # squared projected distance to each leaf's box
    for d in range(PROJECTED):
        gap += np.maximum(0, np.maximum(low[:, d] - at[:, d:d + 1], at[:, d:d + 1] - high[:, d]))**2
    order = np.argsort(gap, axis=1, kind="stable")
    products = np.full((len(queries), len(ids)), -np.inf)
    base = np.einsum("ij,ij->i", queries, queries) + longest**2
    active = np.arange(len(queries))
    step = -(-len(leaves) // ROUNDS)
    for first in range(0, len(leaves), step):
        visits = order[active, first:first + step]
        for n in range(len(leaves)):
            rows = active[(visits == n).any(axis=1)]
            if len(rows):
                products[np.ix_(rows, leaves[n])] = queries[rows] @ vectors[leaves[n]].T
        if first == 0:
            own = np.searchsorted(ids, query_ids)
            own_rows = np.flatnonzero(ids[np.minimum(own, len(ids) - 1)] == query_ids)
        products[own_rows, own[own_rows]] = -np.inf
        if first + step >= len(leaves) or len(ids) <= k:
            continue
        worst = np.partition(products[active], -k, axis=1)[:, -k]
        distance = np.where(np.isfinite(worst), np.maximum(base[active] - 2 * worst, 1e-12), np.inf)
        active = active[chi_square_below(gap[active, order[active, first + step]] / distance) < SURE]
        if not len(active):
            break
    found = []
    for q, row in zip(queries, products):
        seen = np.flatnonzero(np.isfinite(row))
        if len(seen) > k:
            worst = np.partition(row[seen], -k)[-k]
            seen = seen[row[seen] >= worst - 1e-9 * max(1.0, abs(worst))]
        exact = (vectors[seen] * q).sum(axis=1)  # the same sum for equal vectors, wherever they stand
        best = np.lexsort((ids[seen], -exact))[:k]
        found.append((ids[seen][best], exact[best]))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest ``vectors`` (vec_id, embedding) of each of the ``queries``."""
    ship_package(vectors.sparkSession)
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    fit = lambda df: (df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).withColumn("square", square)
                      .filter("square > 0 AND square < double('Infinity')").withColumn("width", F.size("v")))
    vectors, queries = stored(fit(vectors), "vectors"), stored(fit(queries), "queries")
    n_vectors, longest = vectors.agg(F.count("*"), F.sqrt(F.max("square"))).first()
    vector_blocks, query_blocks = n_vectors // VECTOR_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    both = vectors.withColumns({"vb": own(vector_blocks), "asks": F.lit(False)}).withColumn("qb", every(query_blocks)).unionByName(
        queries.withColumns({"qb": own(query_blocks), "asks": F.lit(True)}).withColumn("vb", every(vector_blocks)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        asks = rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame(columns=["query_id", "ids", "scores"], dtype=object)
        values, ids = np.stack(rows["v"].to_numpy()).astype(float), rows["vec_id"].to_numpy()
        found = block_neighbours(values[asks], ids[asks], values[~asks], ids[~asks], longest, k)
        return pd.DataFrame({"query_id": ids[asks], "ids": [f[0] for f in found], "scores": [f[1] for f in found]})

    hits = both.select("width", "vb", "qb", "vec_id", "v", "asks").groupBy("width", "vb", "qb").applyInPandas(
        search, "query_id long, ids array<long>, scores array<double>")
    one = F.zip_with("ids", "scores", lambda i, s: F.struct((-s).alias("order"), i.alias("vec_id"), s.alias("score")))
    return (hits.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list(one))), 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def embedding_neighbours(spark: SparkSession, root: str, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest other embeddings of each embedding whose vec_id is divisible by ``every``."""
    vectors = read_raw(spark, root, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
