"""Remove repeated texts by looking digests up in a minimal perfect hash of known ones.

Texts are equal when they are identical after lower-casing A to Z. Known
distinct digests are dealt into parts of about ``PART`` keys. In each part,
small buckets of keys get a seed such that all keys fall into slots of their
own, as many slots as keys. A slot holds the full digest, where its winner is
(the largest doc_id) and how many rows share the text. The index is two
tables: the seeds, and the slots.

A lookup joins a document's bucket to its seed and its slot to the slot's
row, and compares all bytes of the digest. What is not in the index is
grouped by digest on its own.

An index can be stored in a folder. Later runs open it to drop what earlier
corpora hold, and make the next index from it and their own documents.

NULL texts count as empty, and empty texts equal each other. Rows that share
a doc_id and a text all count and all are kept if that doc_id wins. Rows
without a doc_id count too, but never win over one that has it, and are kept.
Empty tables give empty results; other columns of the input are ignored.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.common import stored, text_or_empty, with_ids
from gazetteer.session import new_store, ship_package
from gazetteer.sources.tables import read_raw

PART = 20_000  # keys of a part on average
BUCKET = 4  # keys of a bucket on average
PRIME = 2**31 - 1


class DigestIndex(NamedTuple):
    """Seeds (part, bucket, seed, n_slots) and slots (part, slot, known, keep_id, group_size)."""
    seeds: DataFrame
    slots: DataFrame
    parts: int


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A to Z in lower case."""
    return F.unhex(F.sha2(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), 256))


def document_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest(text_or_empty(docs)).alias("digest"))


def grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: its winner and its number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _places(df: DataFrame, parts: int) -> DataFrame:
    """Add part, bucket and the two numbers from which seeds make slots."""
    h, g = F.xxhash64("digest"), F.xxhash64("digest", F.lit(1))
    return df.withColumns({
        "part": F.pmod(g, F.lit(parts)).cast("int"),
        "bucket": F.pmod(F.shiftright(g, 32), F.lit(PART // BUCKET)).cast("int"),
        "a": F.pmod(h, F.lit(PRIME)), "b": F.pmod(F.shiftright(h, 32), F.lit(PRIME))})


def _slot(a, b, seed, n):
    """Slot of a key under a seed. Seeds below 0 name the slot of a bucket's only key."""
    return (a + seed * b) % PRIME % n


def perfect_seeds(bucket: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A seed for each key's bucket, and each key's slot: all of 0 to n - 1, each once.

    Large buckets choose first. Those with one key take the slots that are left.
    """
    n = len(bucket)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
    sizes = np.diff(np.r_[starts, n])
    seeds, slots, free = np.zeros(n, np.int64), np.zeros(n, np.int64), np.ones(n, bool)
    tries = np.arange(64, dtype=np.int64)[:, None]
    for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
        keys = order[starts[i]:starts[i] + sizes[i]]
        first = 0
        while True:
            places = _slot(a[keys], b[keys], first + tries, n)
            ranked = np.sort(places, axis=1)
            good = free[places].all(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if good.any():
                break
            first += len(tries)
            if first > 1 << 24:
                raise RuntimeError("no seed separates a bucket of digests")
        k = int(good.argmax())
        seeds[keys], slots[keys], free[places[k]] = first + k, places[k], False
    single = order[starts[sizes == 1]]
    slots[single] = np.flatnonzero(free)
    seeds[single] = -slots[single] - 1
    return seeds, slots


def build_index(groups: DataFrame, folder: str | None = None) -> DigestIndex:
    """Index distinct digests (digest, keep_id, group_size) and store the index in ``folder``, which must not exist yet."""
    ship_package(groups.sparkSession)
    parts = max(1, -(-groups.count() // PART))

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        keys["seed"], keys["slot"] = perfect_seeds(*(keys[c].to_numpy() for c in ("bucket", "a", "b")))
        keys["n_slots"] = len(keys)
        return keys[["part", "bucket", "seed", "n_slots", "slot", "digest", "keep_id", "group_size"]]

    kind = dict(groups.dtypes)["keep_id"]
    folder = folder or new_store(groups.sparkSession, "digest-index")
    _places(groups, parts).groupBy("part").applyInPandas(
        build, f"part int, bucket int, seed long, n_slots long, slot long, digest binary, keep_id {kind}, group_size long"
    ).withColumn("parts", F.lit(parts)).write.parquet(folder)
    return open_index(groups.sparkSession, folder)


def open_index(spark: SparkSession, folder: str) -> DigestIndex:
    """The index that :func:`build_index` stored in ``folder``."""
    built = spark.read.parquet(folder)
    parts = built.agg(F.coalesce(F.max("parts"), F.lit(1))).first()[0]
    return DigestIndex(built.groupBy("part", "bucket").agg(F.first("seed").alias("seed"), F.first("n_slots").alias("n_slots")),
                       built.select("part", "slot", F.col("digest").alias("known"), "keep_id", "group_size"), parts)


def extended(index: DigestIndex, digests: DataFrame, folder: str | None = None) -> DigestIndex:
    """A new index of what ``index`` knows and of ``digests`` (doc_id, digest). Known texts keep their winner."""
    known = index.slots.select(F.col("known").alias("digest"), "keep_id", "group_size", F.lit(0).alias("age"))
    both = known.unionByName(grouped(digests).withColumn("age", F.lit(1)))
    return build_index(both.groupBy("digest").agg(F.min_by("keep_id", "age").alias("keep_id"), F.sum("group_size").alias("group_size")), folder)


def look_up(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """``digests`` with keep_id and group_size of the index, NULL for those it doesn't hold."""
    slot = F.when(F.col("seed") < 0, -F.col("seed") - 1).otherwise(
        _slot(F.col("a"), F.col("b"), F.col("seed"), F.col("n_slots")))
    placed = (_places(digests, index.parts).join(index.seeds, ["part", "bucket"], "left")
              .select(*digests.columns, "part", slot.alias("slot")))
    found = placed.join(index.slots, ["part", "slot"], "left")
    same = F.col("known") == F.col("digest")
    return found.select(*digests.columns, F.when(same, F.col("keep_id")).alias("keep_id"),
                        F.when(same, F.col("group_size")).alias("group_size"))


def deduplicated(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest of every row of ``digests`` (doc_id, digest).

    A text that the index knows follows its winner there. Rows with a text
    new to the index are grouped among themselves, and the largest doc_id wins.
    """
    looked_up = look_up(digests, index)
    new = looked_up.filter("keep_id IS NULL").select("doc_id", "digest")
    new = new.join(grouped(new).withColumnRenamed("digest", "same"), F.col("digest") == F.col("same")).drop("same")
    both = looked_up.filter("keep_id IS NOT NULL").unionByName(new)
    return both.select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"), "digest")


def repeated_documents(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Every document with the one that stays of its text, looked up in ``index`` or else in one of the whole table."""
    digests = stored(document_digests(docs), "digests")
    return deduplicated(digests, index or build_index(grouped(digests)))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return repeated_documents(read_raw(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """``docs`` with one row of each text; with an ``index`` of earlier corpora, only texts that are new to it."""
    return with_ids(docs, repeated_documents(docs, index).filter("kept")).unionByName(docs.filter("doc_id IS NULL"))
