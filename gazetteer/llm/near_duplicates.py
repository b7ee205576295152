"""Find near-duplicate documents: a similarity join on word shingles with Bayesian pruning.

Two documents are linked when the Jaccard similarity of their sets of
``SHINGLE`` words in a row (lower case, without punctuation) is at least
``threshold``. Steps:

1. Each text gets MinHash values. Texts with the same shingles form a class,
   and one document speaks for it from here on.
2. Documents that share a band of MinHash values meet in a block. There their
   values are compared a few at a time. A pair is dropped as soon as the
   posterior probability that it reaches the threshold is under ``TOLERANCE``.
   Of the bands that a pair shares, only the first one counts it.
3. For the pairs that are left, the shingle sets are read again and compared
   exactly. A block returns sums and a spanning forest, not pairs.

Frequent bands are split into blocks of ``CHUNK`` by ``CHUNK`` documents, so
no task gets a whole group, and no partner is left out.

A text of fewer words than a shingle is one shingle; NULL, empty and wordless
texts have none and no links. Repeated rows count as copies of each other; one
``doc_id`` must not stand for different texts. Rows without a doc_id can't be
named by a link: they have none, and the filter keeps them. An empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from math import comb
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.common import stored, with_ids
from gazetteer.llm.components import components
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

SHINGLE = 5
ROWS, BANDS = 5, 25  # MinHash values of a band; a pair at 0.8 shares none of them in 1 of 20,000 cases
STEP = 25  # values compared at a time
TOLERANCE = 1e-4
CHUNK = 512
MARKS = 1 << 23  # bits of the field that marks candidates; 8 MB once unpacked
TASK_ROWS = 4_000  # rows of a group of blocks on average
FACTORS = np.random.default_rng(7).integers(1, 2**32, (2, ROWS * BANDS, 1), dtype=np.uint32) | np.uint32(1)
WORDS = re.compile(r"\w+").findall


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles."""
    words = np.fromiter(map(crc32, map(str.encode, WORDS(text.lower()))), np.uint64)
    n = min(SHINGLE, len(words))
    mixed = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        mixed = (mixed ^ words[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minhashes(hashes: np.ndarray, step: int = 4096) -> np.ndarray:
    low = np.full(ROWS * BANDS, 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), step):
        low = np.minimum(low, (short[i:i + step] * FACTORS[0] + FACTORS[1]).min(axis=1))
    return low


def least_agreeing(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """For each step, the fewest equal values with which a pair may still reach the threshold.

    With an even prior, the posterior that the similarity is at least t after m of n
    equal values is the chance of at most m successes in n + 1 trials of probability t.
    """
    least = []
    for n in range(STEP, ROWS * BANDS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        least.append(m)
    return least


def surviving_pairs(rows: pd.DataFrame, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of ``rows`` (sorted by block) that the comparison of MinHash values leaves."""
    values = np.frombuffer(b"".join(rows["minhash"]), np.uint16).reshape(len(rows), -1)
    block, chunk, band = (rows[c].to_numpy() for c in ("block", "chunk", "band"))
    across = rows["across"].to_numpy()
    found, waiting, n_waiting = [], [], 0

    def compare() -> None:
        i, j = (np.concatenate(x) for x in zip(*waiting))
        agree = np.zeros(len(i), np.int64)
        for step, need in enumerate(least):
            some = slice(step * STEP, (step + 1) * STEP)
            agree += np.count_nonzero(values[i, some] == values[j, some], axis=1)
            keep = agree >= need
            i, j, agree = i[keep], j[keep], agree[keep]
        shared = (values[i] == values[j]).reshape(-1, BANDS, ROWS).all(axis=2)
        first = shared.argmax(axis=1) == band[i]
        found.append((i[first], j[first]))
        waiting.clear()

    for gap in range(1, len(rows)):
        i = np.flatnonzero(block[gap:] == block[:-gap])
        if not len(i):
            break
        i = i[~across[i] | (chunk[i] != chunk[i + gap])]
        waiting.append((i, i + gap))
        n_waiting += len(i)
        if n_waiting > 20_000:
            compare()
            n_waiting = 0
    if waiting:
        compare()
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def exact_links(i: np.ndarray, j: np.ndarray, sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the pairs (i, j) reach the threshold."""
    linked = np.zeros(len(i), bool)
    order = np.argsort(i, kind="stable")
    for pairs in np.split(order, np.flatnonzero(np.diff(i[order])) + 1) if len(i) else []:
        own = sets[i[pairs[0]]]
        for some in np.array_split(pairs, len(pairs) // 256 + 1):
            sizes = np.array([len(sets[k]) for k in j[some]])
            other = np.concatenate([sets[k] for k in j[some]])
            hit = own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other
            common = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
            linked[some] = common >= threshold * (len(own) + sizes - common) - 1e-9
    return linked


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of n positions is linked with, directly or over others."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def marks(candidates: DataFrame):
    """Broadcast a field of MARKS bits with those of the candidates' ids set, so that few other texts are read again."""
    place = F.pmod("doc", F.lit(MARKS)) + 1
    parts = (candidates.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    field = np.zeros((MARKS // 32768, 4096), np.uint8)
    for part in parts:
        field[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return candidates.sparkSession.sparkContext.broadcast(np.unpackbits(field.ravel(), bitorder="little").astype(bool))


def similarity_join(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and copy_of.

    n_links counts the other documents at or over the threshold; class_id is the smallest doc_id that
    links lead to, directly or over others; copy_of is the smallest with the same shingles.
    """
    ship_package(docs.sparkSession)
    least = least_agreeing(threshold)
    unnamed = docs.filter("doc_id IS NULL").select(*[F.lit(None).cast("long").alias(c) for c in ("doc_id", "class_id")],
                                                   F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("copy_of"))
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = shingles(text or "")
                if not len(hashes):
                    rows.append((doc_id, None, None, None))
                    continue
                values = minhashes(hashes)
                bands = [int.from_bytes(blake2b(b.tobytes(), digest_size=8, salt=bytes([k])).digest(), "little", signed=True)
                         for k, b in enumerate(values.astype(np.uint16).reshape(BANDS, ROWS))]
                rows.append((doc_id, blake2b(hashes.tobytes(), digest_size=16).digest(),
                             values.astype(np.uint16).tobytes(), bands))
            yield pd.DataFrame(rows, columns=["doc_id", "same", "minhash", "bands"])

    sketches = stored(docs.mapInPandas(sketch, "doc_id long, same binary, minhash binary, bands array<long>"), "sketches")
    classes = stored(sketches.filter("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("copies")), "classes")
    speakers = sketches.join(classes.select("doc", "copies"), F.col("doc_id") == F.col("doc")).dropDuplicates(["doc"])

    keys = stored(speakers.select("doc", F.posexplode("bands").alias("band", "key")), "bands")
    repeated = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK)
    met = (keys.join(repeated, "key").withColumn("chunk", F.pmod(F.xxhash64("doc"), chunks))
           .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
           .select("doc", "band", "chunk", (F.col("chunk") != F.col("other")).alias("across"),
                   F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block")))
    met = stored(met.join(speakers.select("doc", "copies", "minhash"), "doc"), "blocks")
    tasks = lambda df: F.pmod(F.xxhash64("block"), F.lit(df.count() // TASK_ROWS + 1)).alias("task")

    def prune(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", kind="stable", ignore_index=True)
        return rows.iloc[np.unique(np.concatenate(surviving_pairs(rows, least)))]

    candidates = stored(met.groupBy(tasks(met)).applyInPandas(prune, met.schema), "candidates")

    marked = marks(candidates)

    def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[marked.value[batch["doc_id"].to_numpy() % MARKS]]
            if len(batch):
                yield pd.DataFrame({"doc": batch["doc_id"], "hashes": [shingles(t or "").tobytes() for t in batch["text"]]})

    sets = docs.mapInPandas(shingle_sets, "doc long, hashes binary").dropDuplicates(["doc"])

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "doc"], kind="stable", ignore_index=True)
        i, j = surviving_pairs(rows, least)
        linked = exact_links(i, j, [np.frombuffer(h, np.uint64) for h in rows["hashes"]], threshold)
        i, j, copies, doc = i[linked], j[linked], rows["copies"].to_numpy(), rows["doc"].to_numpy()
        links = (np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))).astype(np.int64)
        out = pd.DataFrame({"doc": doc, "root": doc[_roots(len(rows), i, j)], "links": links})
        return out[links > 0]

    linked = stored(candidates.join(sets, "doc").groupBy(tasks(candidates)).applyInPandas(
        verify, "doc long, root long, links long"), "verified")
    links = linked.groupBy("doc").agg(F.sum("links").alias("links"))
    roots = components(linked.select("doc", "root")).withColumnRenamed("node", "doc")
    known = classes.join(links, "doc", "left").join(roots, "doc", "left").select(
        "same", "doc", F.coalesce("root", "doc").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc_id", "same").join(known, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("doc", "doc_id").alias("copy_of")).unionByName(unnamed)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes and numbers of links of all documents."""
    return similarity_join(read_raw(spark, root, "documents"))


def without_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate class."""
    return with_ids(docs, similarity_join(docs, threshold).filter("doc_id = class_id")).unionByName(docs.filter("doc_id IS NULL"))
