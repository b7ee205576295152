"""Address and house tables stored load by load.

Every load writes to a folder of its own; one row in the list of loads then
makes it visible. Readers take from each load what no later one replaced: a
full release replaces all rows of its regions, a delta only the same releases
of its regions. So a load that stopped halfway is never read, a repeated one
adds nothing, and a region that a new full release leaves empty becomes empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import loading
from gazetteer.sources.tables import write_partitioned

LOADS = "load string, regions array<string>, releases array<bigint>, full boolean"


def store_load(folder: str, addresses: DataFrame, houses: DataFrame, dictionary: DataFrame,
               releases: list[int], full: bool, regions: list[str] | None) -> None:
    """Store classified records and the dictionary as one load; ``regions`` None stands for all.

    The refused records are stored beside the tables, with the reason for each.
    """
    spark = addresses.sparkSession
    load = f"load-{uuid.uuid4().hex[:12]}"
    write_partitioned(loading.loaded_addresses(addresses), f"{folder}/{load}/addrobj")
    write_partitioned(loading.loaded_houses(houses), f"{folder}/{load}/house")
    dictionary.write.parquet(f"{folder}/{load}/socrbase")
    refused = loading.union_all([loading.quarantine_rows(addresses, "addrobj", "aoid"),
                                 loading.quarantine_rows(houses, "house", "houseid")])
    refused.write.parquet(f"{folder}/{load}/quarantine")
    (addresses.filter(F.col("stage") == "rejected").select("release_id", "source_file").distinct()
     .write.parquet(f"{folder}/{load}/rejected_files"))
    (spark.createDataFrame([(load, regions, releases, full)], LOADS)
     .withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/loads"))


def _in_force(table_columns: list[str], load, later: list):
    """What later loads left of a load's rows: a condition, or None if nothing is left."""
    if "release_id" not in table_columns:  # the dictionary as a whole
        return None if later else F.lit(True)
    kept, replaced = F.lit(True), set()
    for other in later:
        by_region = other["regions"] is not None and "regioncode" in table_columns
        if other["full"] and other["regions"] is None:
            return None
        if other["full"] and by_region:
            replaced.update(other["regions"])
        elif releases := sorted(set(other["releases"]) & set(load["releases"])):
            again = F.col("release_id").isin(releases)
            kept &= ~(again & F.col("regioncode").isin(other["regions"]) if by_region else again)
    return kept & ~F.col("regioncode").isin(sorted(replaced)) if replaced else kept


def stored_rows(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """The current rows of ``table``. The dictionary has no regions: its releases, or all of it, are replaced.

    The plan grows with the number of loads: most of them replace nothing of others and add no condition.
    """
    loads = spark.read.parquet(f"{folder}/loads").orderBy("committed_at").collect()
    frames = []
    for i, load in enumerate(loads):
        kept = _in_force(schema.fieldNames(), load, loads[i + 1:])
        if kept is not None:
            rows = spark.read.schema(schema).parquet(f"{folder}/{load['load']}/{table}").select(*schema.fieldNames())
            frames.append(rows.filter(kept))
    return loading.union_all(frames)
