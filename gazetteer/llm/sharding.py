"""Deal documents into shards of equal row counts, with equal texts side by side where they fit.

Documents with equal texts are linked. Balanced label propagation moves them:
every document starts in a shard by its hash; in each round the documents of
a text move towards the shard with room that holds most of their equals.
If more want to move into a shard than it has room for, a hash picks who may.
Only counts per text and starting shard take part, so a text that a third of
all rows share is as cheap as any other; it fills one shard after another.

Texts that are still split after that are placed whole, largest first, into
shards with room. If that leaves some split, all linked texts are placed anew
in this way, and the plan with fewer cuts is taken. Only texts that fit into no
shard are cut. All other documents fill the free slots in order, so row counts
differ by one at most.

A NULL text is an empty one. ``doc_id`` decides between rows; repeated rows
are rows of their own. Results don't depend on the order or partitions of the
input. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.llm.common import stored, text_or_empty
from gazetteer.sources.tables import read_raw

ROUNDS = 16
SPARE = 0.02  # part of a shard that linked documents leave free while they move
BUCKET_ROWS = 50_000  # rows that one window numbers, on average


def numbered(df: DataFrame, key: str, name: str, n_rows: int) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps; windows hold hashed buckets, not whole keys."""
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(n_rows // BUCKET_ROWS + 1))
    df = df.withColumn("bucket", bucket)
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(key, "bucket").count().select(
        F.col(key).alias("of"), F.col("bucket").alias("b"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(key, "bucket").orderBy("doc_id", "text_crc32")) - 1
    return (df.withColumn(name, place).join(starts, (F.col(key) == F.col("of")) & (F.col("bucket") == F.col("b")))
            .withColumn(name, F.col(name) + F.col("first")).drop("of", "b", "first", "bucket"))


def _by_shard(values: dict[int, float], shard: Column) -> Column:
    """Look a shard's value up; there is one for each shard."""
    return F.element_at(F.array(*(F.lit(float(values[s])) for s in sorted(values))), (shard + 1).cast("int"))


def propagated(cells: DataFrame, shards: int, capacity: float, rounds: int = ROUNDS) -> DataFrame:
    """Move the cells (text, start, n) of linked documents between shards; adds column shard."""
    cells = stored(cells.withColumn("shard", F.col("start")), "cells")
    for turn in range(rounds):
        load = dict.fromkeys(range(shards), 0) | dict(cells.groupBy("shard").agg(F.sum("n")).collect())
        room = {s: max(0, capacity - n) for s, n in load.items()}
        here = cells.groupBy("text", "shard").agg(F.sum("n").alias("here"))
        pull = (here.filter(_by_shard(room, F.col("shard")) > 0).groupBy("text")
                .agg(F.max(F.struct("here", (-F.col("shard")).alias("to"))).alias("best"))
                .select("text", (-F.col("best.to")).alias("to"), F.col("best.here").alias("there")))
        wish = stored(cells.join(here, ["text", "shard"]).join(pull, "text", "left")
                      .withColumn("to", F.when((F.col("there") >= F.col("here")) & (F.col("to") != F.col("shard")), F.col("to")))
                      .select("text", "start", "n", "shard", "to"), "wishes")
        demand = dict.fromkeys(range(shards), 0) | dict(wish.filter("to IS NOT NULL").groupBy("to").agg(F.sum("n")).collect())
        if not any(demand.values()):
            break
        chance = {s: min(1.0, room[s] / demand[s]) if demand[s] else 0.0 for s in demand}
        draw = F.shiftrightunsigned(F.xxhash64("text", "start", F.lit(turn)), 11) / float(1 << 53)
        cells = wish.select("text", "start", "n", F.when(draw < _by_shard(chance, F.coalesce("to", F.lit(0))), F.col("to")).alias("to"), "shard") \
            .select("text", "start", "n", F.coalesce("to", "shard").alias("shard"))
    return cells


def plan(sizes: dict[int, int], room: list[int]) -> tuple[dict[int, list[tuple[int, int]]], int]:
    """Deal groups of equal texts, given as number of groups by size, into shards with ``room``.

    Returns, for each size, where its rows go: (first row, shard) in ascending
    order, the rows of one group after those of another; and the number of cuts.
    """
    room, places, waiting, cuts = list(room), {}, [], 0
    largest = max(room)

    def fill(size: int, first: int, n_rows: int) -> int:
        pieces = 0
        while n_rows:
            s = max(range(len(room)), key=room.__getitem__)
            taken = min(n_rows, room[s])
            places[size].append((first, s))
            room[s] -= taken
            first, n_rows, pieces = first + taken, n_rows - taken, pieces + 1
        return pieces

    for size in sorted(sizes, reverse=True):
        left, first, places[size] = sizes[size], 0, []
        if size > largest:
            cuts += fill(size, 0, left * size)
            continue
        for s in sorted(range(len(room)), key=room.__getitem__, reverse=True):
            if fits := min(left, room[s] // size):
                places[size].append((first, s))
                room[s] -= fits * size
                first, left = first + fits * size, left - fits
        if left:
            waiting.append((size, first, left * size))
    return places, cuts + sum(fill(*rest) for rest in waiting)


def _shard_at(row: Column) -> Column:
    """The shard of a row of its size, by the column places."""
    return F.element_at(F.filter("places", lambda p: p["first"] <= row), -1)["shard"]


def made_whole(cells: DataFrame, capacity: list[int], n_rows: int) -> DataFrame:
    """Place split texts whole. Cells that have to be cut get no shard, but their first row and places."""
    groups = stored(cells.groupBy("text").agg(
        F.sum("n").alias("size"), F.when(F.min("shard") == F.max("shard"), F.min("shard")).alias("home")), "groups")
    load = dict(groups.filter("home IS NOT NULL").groupBy("home").agg(F.sum("size")).collect())
    room = [c - load.get(s, 0) for s, c in enumerate(capacity)]
    sizes = groups.groupBy("size").agg(F.count("*").alias("all"), F.count_if(F.col("home").isNull()).alias("split")).collect()
    places, cuts = plan({r["size"]: r["split"] for r in sizes if r["split"]}, room) if min(room) >= 0 else ({}, None)
    if cuts != 0:
        anew, fewer = plan({r["size"]: r["all"] for r in sizes}, capacity)
        if cuts is None or fewer < cuts:
            places, groups = anew, groups.withColumn("home", F.lit(None).cast("int"))

    rows = json.dumps([{"of": size, "places": [{"first": f, "shard": s} for f, s in p]} for size, p in places.items()])
    table = cells.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(rows), "array<struct<of: bigint, places: array<struct<first: bigint, shard: int>>>>")))
    moving = groups.filter("home IS NULL").select(F.col("text").alias("doc_id"), F.lit(0).alias("text_crc32"), "size")
    moving = numbered(moving, "size", "rank", n_rows).select(F.col("doc_id").alias("text"), "size", "rank")
    earlier = Window.partitionBy("text").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("rank") * F.col("size") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    moved = (cells.drop("shard").join(moving, "text").withColumn("begins", begins)
             .join(F.broadcast(table), F.col("size") == F.col("of"))
             .withColumn("shard", _shard_at(F.col("begins")))
             .withColumn("shard", F.when(_shard_at(F.col("begins") + F.col("n") - 1) == F.col("shard"), F.col("shard"))))
    stay = cells.drop("shard").join(groups.filter("home IS NOT NULL").select("text", F.col("home").alias("shard")), "text")
    return stored(stay.select("text", "start", "shard").unionByName(moved.select(
        "text", "start", "shard", "begins", F.when(F.col("shard").isNull(), F.col("places")).alias("places")), True), "whole")


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (from 0 in each shard) of every document."""
    text = text_or_empty(docs)
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text.cast("binary"))).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("start")), "rows")
    total = rows.count()
    cells = rows.groupBy("text", "start").agg(F.count("*").alias("n"))
    linked = cells.groupBy("text").agg(F.sum("n").alias("equal")).filter("equal > 1").select("text")
    least = total // shards
    capacity = [least + (s < total % shards) for s in range(shards)]
    moved = made_whole(propagated(cells.join(linked, "text"), shards, least * (1 - SPARE)), capacity, total)

    placed = rows.join(moved.withColumn("linked", F.lit(True)), ["text", "start"], "left")
    cut = placed.filter("linked AND shard IS NULL").withColumn("cell", F.xxhash64("text", "start"))
    cut = numbered(cut, "cell", "row", total).withColumn("shard", _shard_at(F.col("begins") + F.col("row")))
    columns = ["doc_id", "size", "text_crc32", "shard"]
    kept = placed.filter("shard IS NOT NULL").select(columns).unionByName(cut.select(columns))
    kept = stored(numbered(kept, "shard", "slot", total), "kept")
    taken = dict.fromkeys(range(shards), 0) | dict(kept.groupBy("shard").count().collect())

    first, firsts = 0, {}  # number of the first free document of each shard
    for s in range(shards):
        firsts[s] = first
        first += capacity[s] - taken[s]
    free = placed.filter("linked IS NULL").select("doc_id", "size", "text_crc32")
    free = numbered(free.withColumn("every", F.lit(0)), "every", "number", total)
    starts = F.array(*(F.lit(firsts[s]).cast("long") for s in range(shards)))
    free = free.withColumn("shard", F.size(F.filter(starts, lambda x: x <= F.col("number"))) - 1)
    slot = F.col("number") - _by_shard(firsts, F.col("shard")) + _by_shard(taken, F.col("shard"))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return kept.select(columns).unionByName(free.withColumn("slot", slot.cast("long")).select(columns))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All documents in shards whose row counts differ by one at most."""
    return sharded(read_raw(spark, root, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
