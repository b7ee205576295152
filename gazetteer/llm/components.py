"""Connected components of a table of links, by joins that pull every node to the smallest one it can reach."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetteer.llm.common import stored


def components(links: DataFrame, max_steps: int = 50) -> DataFrame:
    """node and root (the smallest node of its component) for every linked node but the roots.

    ``links`` has two columns of the same type, in any direction; loops and repeats do no harm.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct(), "links")
    before = None
    for _ in range(max_steps):
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Larger neighbours go to the smallest neighbour, then so do the smaller ones.
        edges = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a != b").distinct(), "links")
    raise RuntimeError(f"components did not settle in {max_steps} steps")


def merged_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, the smallest position that each position is linked with, after linking every i[k] with j[k]."""
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
