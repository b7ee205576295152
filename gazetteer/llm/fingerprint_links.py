"""Link documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits. Each is 1 if it is set in over half of the hashes
of the text's shingles (``SHINGLE`` words in a row, repeats included, A to Z
in lower case). Two documents are linked at ``RADIUS`` or fewer differing
bits, and links join documents to components.

Finding the links:

1. Fingerprints are cut into a few parts. Two that differ in at most
   ``RADIUS`` bits agree in all parts but that many, so each choice of equal
   parts gives a key under which they meet. More fingerprints get more parts,
   which keeps the groups small; no choice of parts loses a link.
2. In a group, 64 fingerprints at a time are stored as bit planes: one number
   holds the same bit of all of them. One fingerprint is compared with 64 at
   once: bitwise counters add up the planes that differ, and a block is left
   as soon as all its distances are over the radius.
3. A task returns a spanning forest of its links, not the links. Blocks whose
   fingerprints all hang together already are not compared again.

A group of more than ``CHUNK`` fingerprints is compared chunk by chunk in
many tasks. Equal texts share one fingerprint and are compared once.

NULL, empty and wordless texts have the fingerprint 0 and are linked like any
other. ``doc_id`` may repeat; NULL ones get a component but never name one.
An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gazetteer.llm.common import stored, text_or_empty
from gazetteer.llm.components import components, merged_roots
from gazetteer.session import ship_package
from gazetteer.sources.tables import read_raw

SHINGLE = 4
SEED = 42
BITS = 64
RADIUS = 4  # at most 7, the largest number that the counters hold
GROUP = 512  # fingerprints that share a key by chance, at most
CHUNK = 8192
TASK_ROWS = 100_000
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes) -> int:
    """SimHash of a text in UTF-8, as a signed number."""
    words = text.lower().split()  # of bytes: ASCII letters and white space only
    size = min(SHINGLE, len(words))
    if not size:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]][:len(words) - size + 1].tolist()
    hashes = np.fromiter((xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    counts = sum(np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
                 for i in range(0, len(hashes), 4096))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def key_masks(n: int, radius: int = RADIUS) -> list[int]:
    """Masks of the parts that have to be equal, so that up to GROUP of ``n`` random fingerprints share a key."""
    parts = radius + 1
    while n > GROUP * 2 ** (BITS * (parts - radius) // parts) and parts < 2 * radius:
        parts += 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(masks, parts - radius)]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Turn fingerprints (blocks, 64) into planes (64, blocks): bit i of a plane's number belongs to the block's i-th."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def close_pairs(planes: np.ndarray, filled: np.ndarray, a: np.ndarray, b: np.ndarray,
                radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of block a[k] and block b[k] within ``radius``, for every k.

    ``filled`` has the bits of a block's real fingerprints set.
    """
    for lane in range(64):
        at = np.flatnonzero(filled[a] >> np.uint64(lane) & np.uint64(1))
        if not len(at):
            return
        # A block meets itself once: only with the fingerprints behind this one.
        behind = ALL - np.uint64(2 ** (lane + 1) - 1)
        far = ~np.where(a[at] == b[at], filled[b[at]] & behind, filled[b[at]])
        # Counters of three bits that overflow at radius + 1 differences.
        counters = [np.full(len(at), ALL if 7 - radius >> k & 1 else 0, np.uint64) for k in range(3)]
        for i in range(0, BITS, 8):
            live = far != ALL
            at, far, counters = at[live], far[live], [c[live] for c in counters]
            for plane in planes[i:i + 8]:
                carry = plane[b[at]] ^ np.negative(plane[a[at]] >> np.uint64(lane) & np.uint64(1))
                for k in range(3):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                far |= carry
        pair, other = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield a[at[pair]] * 64 + lane, b[at[pair]] * 64 + other


def spanning_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that join all fingerprints that are linked within the blocks of ``rows``."""
    rows = rows.sort_values(["block", "chunk"], kind="stable")
    block, chunk, across = (rows[c].to_numpy() for c in ("block", "chunk", "across"))
    first = np.r_[True, (block[1:] != block[:-1]) | (chunk[1:] != chunk[:-1])]
    index = np.arange(len(rows))
    lane = (index - np.maximum.accumulate(np.where(first, index, 0))) % 64
    place = (np.cumsum(lane == 0) - 1) * 64 + lane
    block, chunk, across = (x[lane == 0] for x in (block, chunk, across))
    prints, real = np.zeros((len(block), 64), np.int64), np.zeros((len(block), 64), bool)
    prints.flat[place], real.flat[place] = rows["fingerprint"], True
    planes, filled = bit_planes(prints), np.packbits(real, axis=1, bitorder="little").view(np.uint64)[:, 0]
    root = np.arange(prints.size)
    for gap in range(len(block)):
        a = np.flatnonzero(block[gap:] == block[:len(block) - gap])
        if not len(a):
            break
        roots = np.where(real, root.reshape(-1, 64), root.reshape(-1, 64)[:, :1])
        joined = np.where(roots.min(axis=1) == roots.max(axis=1), roots[:, 0], -1 - np.arange(len(block)))
        a = a[(~across[a] | (chunk[a] != chunk[a + gap])) & ((joined[a] != joined[a + gap]) | ((gap == 0) & (joined[a] < 0)))]
        for i, j in close_pairs(planes, filled, a, a + gap):
            apart = root[i] != root[j]
            root = merged_roots(root, i[apart], j[apart])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": prints.flat[linked], "b": prints.flat[root[linked]]})


def print_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to join every component."""
    n = prints.count()
    own = F.col("fingerprint")
    signed = lambda mask: F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    masks = key_masks(n)
    keys = prints.select(own, F.explode(F.array(*[F.xxhash64(F.lit(k), own.bitwiseAND(signed(mask)))
                                                  for k, mask in enumerate(masks)])).alias("key"))
    chunks = F.ceil(F.col("n") / CHUNK)
    met = (keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "key")
           .withColumn("chunk", F.pmod(F.xxhash64(own), chunks))
           .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
           .select(own, "chunk", (F.col("chunk") != F.col("other")).alias("across"),
                   F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("block")))
    task = F.pmod(F.xxhash64("block"), F.lit(n * len(masks) // TASK_ROWS + 1))
    return met.groupBy(task.alias("task")).applyInPandas(spanning_links, "a long, b long")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every document."""
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", text_or_empty(docs).cast("binary").alias("text"))
    return rows.mapInArrow(read, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint long")


def linked_components(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id that links lead to) of every document."""
    read = stored(fingerprints(docs), "fingerprints")
    prints = stored(read.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "prints")
    roots = components(print_links(prints)).withColumnRenamed("node", "fingerprint")
    known = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    return read.join(known.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")


def hex_digits(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of all documents."""
    return linked_components(read_raw(spark, root, "documents")).select(
        "doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
