"""Load rules for address and house records and the abbreviation dictionary.

Every input record ends in exactly one stage, checked in this order:
``deleted`` (the file's deletion mark), ``rejected`` (its address file holds a
row of another region), ``purged`` (both status flags non-NULL and not 1),
``quarantined`` (a text value wider than its column) or ``loaded``.  The stage
is one column, so the load, its report and the quarantine list come from one
classification.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.functions.dates import repaired_date
from gazetteer.functions.files import ADDRESS_PREFIX, HOUSE_PREFIX, region_after
from gazetteer.operators.common import stored
from gazetteer.schemas import (ADDRESS_COLUMNS, ADDRESS_QUARANTINE_WIDTHS, DATE_COLUMNS,
                               HOUSE_COLUMNS, HOUSE_QUARANTINE_WIDTHS)

STAGES = ["deleted", "rejected", "purged", "quarantined", "loaded"]

# What tells one release file from another.
FILE_KEY = ["release_id", "source_file"]

ADDRESS_LOAD_COLUMNS = ADDRESS_COLUMNS + ["release_id"]
HOUSE_LOAD_COLUMNS = HOUSE_COLUMNS + ["regioncode", "release_id"]


def purged(livestatus: Column, actstatus: Column) -> Column:
    """Both flags known and both different from 1; a NULL flag keeps the row."""
    return (livestatus.isNotNull() & actstatus.isNotNull()
            & (livestatus != 1) & (actstatus != 1))


def active(livestatus: Column, actstatus: Column) -> Column:
    """The rows every search and walk starts from."""
    return F.coalesce((livestatus == 1) & (actstatus == 1), F.lit(False))


def first_too_wide(widths: dict[str, int]) -> Column:
    """Name of the first column, in table order, longer than its width."""
    return F.coalesce(*[F.when(F.length(F.col(c)) > w, F.lit(c)) for c, w in widths.items()])


def foreign_row(regioncode: Column, file_region: Column) -> Column:
    return regioncode.isNull() | (regioncode != file_region)


def rejected_address_files(raw: DataFrame, file_key: list[str] = FILE_KEY) -> DataFrame:
    """The ``file_key`` of address files holding another region's row.

    One row per refused file; files number regions times releases.
    """
    return (raw.filter(~F.col("is_deleted"))
            .filter(foreign_row(F.col("regioncode"), region_after("source_file", ADDRESS_PREFIX)))
            .select(*file_key).distinct())


def classify_addresses(raw: DataFrame, file_key: list[str] = FILE_KEY) -> DataFrame:
    """Raw address records with ``file_region``, ``stage`` and ``reason_column``.

    The refused-file list is small and broadcast after a size check, so the
    record side is never shuffled by file (one file can hold a third of all rows).
    """
    bad = stored(rejected_address_files(raw, file_key).withColumn("_rejected", F.lit(True)), "rejected")
    df = (raw.withColumn("file_region", region_after("source_file", ADDRESS_PREFIX))
          .join(bad, file_key, "left"))
    wide = first_too_wide(ADDRESS_QUARANTINE_WIDTHS)
    stage = (F.when(F.col("is_deleted"), "deleted")
             .when(F.col("_rejected").isNotNull(), "rejected")
             .when(purged(F.col("livestatus"), F.col("actstatus")), "purged")
             .when(wide.isNotNull(), "quarantined")
             .otherwise("loaded"))
    return (df.withColumn("stage", stage)
            .withColumn("reason_column", F.when(F.col("stage") == "quarantined", wide))
            .drop("_rejected"))


def classify_houses(raw: DataFrame) -> DataFrame:
    """Raw house records with ``regioncode`` from the file, ``stage`` and ``reason_column``."""
    wide = first_too_wide(HOUSE_QUARANTINE_WIDTHS)
    stage = (F.when(F.col("is_deleted"), "deleted")
             .when(wide.isNotNull(), "quarantined")
             .otherwise("loaded"))
    return (raw.withColumn("regioncode", region_after("source_file", HOUSE_PREFIX))
            .withColumn("file_region", F.col("regioncode"))
            .withColumn("stage", stage)
            .withColumn("reason_column", F.when(F.col("stage") == "quarantined", wide)))


def typed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[repaired_date(F.col(c), c).alias(c) if c in DATE_COLUMNS else F.col(c)
                       for c in columns])


def loaded_addresses(classified: DataFrame) -> DataFrame:
    """Stored form of the address records that pass every rule."""
    return typed(classified.filter(F.col("stage") == "loaded"), ADDRESS_LOAD_COLUMNS)


def loaded_houses(classified: DataFrame) -> DataFrame:
    """Stored form of the house records that pass every rule."""
    return typed(classified.filter(F.col("stage") == "loaded"), HOUSE_LOAD_COLUMNS)


def address_load(raw: DataFrame) -> DataFrame:
    """All releases appended: the address table as the registry stores it."""
    return loaded_addresses(classify_addresses(raw))


def house_load(raw: DataFrame) -> DataFrame:
    """All releases appended: the house table as the registry stores it."""
    return loaded_houses(classify_houses(raw))


def abbreviation_load(socrbase: DataFrame) -> DataFrame:
    """The dictionary with its file position as ``seq``; nothing is deduplicated."""
    return socrbase.select(F.col("recno").cast("bigint").alias("seq"), "level", "scname", "socrname")


def stage_report(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Per-key counts of rows read and of rows ending in each stage."""
    counts = [F.count(F.lit(1)).alias("rows_read")] + [
        F.count(F.when(F.col("stage") == s, 1)).alias(f"rows_{s}") for s in STAGES]
    return classified.groupBy(*keys).agg(*counts)


def quarantine_rows(classified: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Refused non-deleted records other than purged ones, with the reason."""
    foreign = (F.col("stage") == "rejected") & foreign_row(F.col("regioncode"), F.col("file_region"))
    reason = (F.when(foreign, "foreign_region")
              .when(F.col("stage") == "rejected", "rejected_file")
              .otherwise("too_wide"))
    return (classified.filter(F.col("stage").isin("rejected", "quarantined"))
            .select(F.lit(table_name).alias("table_name"), "release_id", "source_file",
                    F.col(id_column).alias("record_id"), reason.alias("reason"),
                    F.col("reason_column").alias("column_name")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
