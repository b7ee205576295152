"""Reading the raw release tables and the stored registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("socrbase", "release_log", "addrobj", "house", "search_requests", "guid_lookups")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite",
                      by: str = "regioncode") -> None:
    """Write a registry table as Parquet partitioned by region.

    Rows are clustered by region first so each task writes few files, and
    adaptive execution splits a region that is too large for one task. Only
    the region partitions present in ``df`` are replaced on overwrite.
    """
    (df.hint("rebalance", F.col(by)).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    """Read a region-partitioned table back with region codes kept as text."""
    return spark.read.schema(schema).parquet(path).select(*columns)
