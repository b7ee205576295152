"""Restarts in the middle of a release, stored positions, cycles, large regions, and patterns with newlines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from gazetteer.operators.hierarchy import HierarchyTooDeep, descendant_walk
from gazetteer.operators.ordering import ordered_positions
from gazetteer.plans import loads
from gazetteer.session import new_store
from gazetteer.sources.tables import read_raw, write_partitioned
from gazetteer.streaming.releases import release_stream_ingest


def _land(rows, folder, name):
    """Add the rows to a landing folder as one file."""
    rows.coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    for file in os.listdir(f"{folder}-{name}"):
        if file.endswith(".parquet"):
            os.symlink(f"{folder}-{name}/{file}", f"{folder}/{name}.parquet")


def test_ingest_stopped_within_a_release_loses_nothing(spark, data_dir):
    root, work = os.path.join(data_dir, "sf0.001"), new_store(spark, "ingest-test").removeprefix("file:")
    half = F.pmod(F.xxhash64(F.col("source_file")), F.lit(2)) == 0
    sources = {}
    for table in ("addrobj", "house"):
        rows = read_raw(spark, root, table).filter("release_id <= 3")
        sources[table] = f"{work}/{table}"
        _land(rows.filter(half & (F.col("release_id") == 1)), sources[table], "a")
    release_stream_ingest(spark, root, folder=f"{work}/job", sources=sources).collect()
    for table in sources:
        rows = read_raw(spark, root, table).filter("release_id <= 3")
        _land(rows.filter(~half & (F.col("release_id") == 1)), sources[table], "b")
        _land(rows.filter("release_id > 1"), sources[table], "c")
    found = {(r.table_name, r.regioncode): r.rows_loaded
             for r in release_stream_ingest(spark, root, folder=f"{work}/job", sources=sources).collect()}
    for table, load in (("addrobj", loads.address_load), ("house", loads.house_load)):
        wanted = load(spark, root).filter("release_id <= 3").groupBy("regioncode").count().collect()
        assert {k[1]: n for k, n in found.items() if k[0] == table} == {r.regioncode: r["count"] for r in wanted}


def test_positions_stay_right_after_coalesce_and_union(spark):
    df = spark.range(200).select((F.col("id") % 50).alias("v"))
    for ties_share in (True, False):
        placed = ordered_positions(df, [F.col("v")], ["v"], ties_share=ties_share)
        wanted = [4 * (i // 4) + 1 if ties_share else i + 1 for i in range(200)]
        for frame in (placed, placed.coalesce(1), placed.filter("v < 0").union(placed)):
            assert sorted(r.position for r in frame.collect()) == wanted


def test_cycle_below_a_start_fails_the_walk(spark):
    links = spark.createDataFrame([("a", "top"), ("b", "a"), ("a", "b"), ("c", "other")], "aoguid string, parentguid string")
    start = lambda key: spark.createDataFrame([(1, key)], "start_key long, aoguid string")
    with pytest.raises(HierarchyTooDeep):
        descendant_walk(links, start("top"))
    assert [tuple(r) for r in descendant_walk(links, start("other")).collect()] == [(1, "c", 1)]


def test_large_region_is_written_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        path = new_store(spark, "regions")
        write_partitioned(spark.range(200_000).select("id", F.lit("50").alias("regioncode")), path)
        assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
