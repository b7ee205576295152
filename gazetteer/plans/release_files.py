"""Published DBF files: load chosen regions of any releases into search tables, and write records to new files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.functions.files import ADDRESS_PREFIX, HOUSE_PREFIX, region_after
from gazetteer.operators import loading
from gazetteer.plans.registry import Registry
from gazetteer.plans.storage import store_search_tables
from gazetteer.plans.stored_loads import store_load, stored_rows
from gazetteer.schemas import ADDRESS_COLUMNS, HOUSE_COLUMNS
from gazetteer.session import new_store
from gazetteer.sources.release_files import file_records, record_fields, written_files
from gazetteer.sources.tables import read_raw

DICTIONARY_PREFIX = "SOCRBASE"
DICTIONARY_COLUMNS = ["level", "scname", "socrname"]


def load_release_files(files: DataFrame, folder: str, regions: list[str] | None = None) -> Registry:
    """Load DBF files (file_id, release_no, kind, file_name, content) into the tables under ``folder``.

    ``files`` may hold the full release, deltas or both. Of address and house
    files only those of ``regions`` are read (None: all); stored rows of other
    regions stay as they are. A file with a row of another region is refused
    alone, also when others share its name. Returns the registry as it is now stored.
    """
    spark = files.sparkSession

    def records(prefix: str, columns: list[str]) -> DataFrame:
        chosen = files.filter(F.col("file_name").startswith(prefix))
        if regions is not None and prefix != DICTIONARY_PREFIX:
            chosen = chosen.filter(region_after("file_name", prefix).isin(regions))
        return file_records(chosen, columns).checkpoint(eager=True)

    addresses = loading.classify_addresses(records(ADDRESS_PREFIX, ADDRESS_COLUMNS), file_key=["file_id"])
    houses = loading.classify_houses(records(HOUSE_PREFIX, HOUSE_COLUMNS))
    dictionary = records(DICTIONARY_PREFIX, DICTIONARY_COLUMNS).filter("NOT is_deleted").select(
        "release_id", "file_id", "record_no", *DICTIONARY_COLUMNS)
    releases = files.select("release_no", "kind").distinct().collect()
    store_load(folder, addresses, houses, dictionary, [r["release_no"] for r in releases],
               any(r["kind"] == "full" for r in releases), regions)

    # One short dictionary per release, so a single task can number its entries.
    in_order = Window.orderBy("release_id", "file_id", "record_no")
    entries = stored_rows(spark, folder, "socrbase", dictionary.schema).withColumn("recno", F.row_number().over(in_order))
    return Registry(spark, folder, addresses=stored_rows(spark, folder, "addrobj", loading.loaded_addresses(addresses).schema),
                    houses=stored_rows(spark, folder, "house", loading.loaded_houses(houses).schema), socrbase=entries)


def release_files_to_search(spark: SparkSession, root: str, regions: list[str] | None = None,
                            folder: str | None = None) -> DataFrame:
    """Set a registry up from its published files; returns the rows of both stored search tables."""
    folder = folder or new_store(spark, "registry")
    registry = load_release_files(read_raw(spark, root, "release_files"), folder, regions)
    tables = store_search_tables(registry, folder=f"{folder}/search-{uuid.uuid4().hex[:12]}")
    return loading.union_all([
        table.select(F.lit(name).alias("table_name"), "aoguid", "regioncode", "aolevel", "search_name", "addr_strucs", "house_struc")
        for name, table in zip(("address_search", "house_search"), tables)])


def dbf_release_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the release files; the job writes them to new files and fails unless those read back equal."""
    folder = new_store(spark, "release-files")
    files = read_raw(spark, root, "release_files")
    record_fields(files).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    written_files(files, records).write.parquet(f"{folder}/release_files.parquet")
    again = record_fields(read_raw(spark, folder, "release_files"))
    digest = [F.count("*"), F.sum(F.xxhash64("file_id", "record_no", "deleted", "fields").cast("decimal(38,0)"))]
    if records.agg(*digest).first() != again.agg(*digest).first():
        raise RuntimeError("the written release files do not read back equal")
    return records
