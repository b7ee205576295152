"""Writing and reading back the stored registry and search tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazetteer.operators.pattern_index import TextIndex, index_texts
from gazetteer.operators.search_tables import (ADDRESS_SEARCH_COLUMNS, HOUSE_SEARCH_COLUMNS, address_order,
                                               house_order)
from gazetteer.schemas import ADDRESS_PATH, HOUSE_PART
from gazetteer.session import new_store

TABLES = ("address_search", "house_search")
TEXTS_PER_FILE = 20_000  # of the trigram postings; their rows are sorted in memory
_TYPES = {"addr_strucs": ADDRESS_PATH, "house_struc": HOUSE_PART, "aolevel": T.IntegerType(), "house_sort": T.IntegerType()}


def write_sorted(df: DataFrame, path: str, order) -> None:
    """Write rows range-partitioned and sorted in ``order``, one folder per region.

    The order starts with the region, so the writer's own grouping by the
    partition column needs no second sort. ``row_id`` grows in that order, with gaps.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("row_id", F.monotonically_increasing_id()).write.mode("overwrite").partitionBy("regioncode").parquet(path))


def read_stored(spark, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def write_search_tables(address_search: DataFrame, house_search: DataFrame | None,
                        folder: str) -> tuple[str, str | None]:
    """Store the search tables with their sort keys under ``folder``."""
    a_path = f"{folder}/address_search"
    write_sorted(address_search.select(*ADDRESS_SEARCH_COLUMNS), a_path, address_order())
    h_path = None
    if house_search is not None:
        h_path = f"{folder}/house_search"
        write_sorted(house_search.select(*HOUSE_SEARCH_COLUMNS), h_path, house_order())
    return a_path, h_path


def numbered_search_tables(reg, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build and store both search tables, and read them back with ``row_id``, which follows their order."""
    write_search_tables(reg.address_search, reg.house_search, folder)
    return open_search_tables(reg.spark, folder)


def spread_texts(texts: DataFrame) -> DataFrame:
    """Stored texts (table_name, search_name) in as many tasks as their postings need; equal ones meet in one task."""
    files = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), texts.count() // TEXTS_PER_FILE + 1)
    return texts.repartition(files, "table_name", "search_name")


def write_postings(postings: DataFrame, path: str) -> None:
    """Store the trigrams of :func:`spread_texts`, one file a task and sorted by trigram."""
    # Parquet keeps its dictionary of texts only if it has room for all and the first page repeats them.
    (postings.sortWithinPartitions("trigram").write.option("parquet.dictionary.page.size", 1 << 24)
     .option("parquet.page.row.count.limit", 5 * TEXTS_PER_FILE).parquet(path))


def open_search_tables(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both search tables that are stored in ``folder``, with ``row_id``."""
    return tuple(spark.read.schema(T.StructType(
        [T.StructField(c, _TYPES.get(c, T.StringType())) for c in columns] + [T.StructField("row_id", T.LongType())]))
        .parquet(f"{folder}/{name}") for name, columns in zip(TABLES, (ADDRESS_SEARCH_COLUMNS, HOUSE_SEARCH_COLUMNS)))


def index_search_tables(tables: tuple[DataFrame, DataFrame], folder: str) -> list[TextIndex]:
    """Store the index of each numbered search table beside them."""
    return [index_texts(table, f"{folder}/{name}_index") for table, name in zip(tables, TABLES)]


def open_indexes(spark, folder: str) -> list[TextIndex]:
    return [TextIndex(spark, f"{folder}/{name}_index") for name in TABLES]


def store_search_tables(reg, houses: bool = True, folder: str | None = None):
    """Build, store and read back the search tables of a registry."""
    folder = folder or new_store(reg.spark, "search")
    a = reg.address_search.select(*ADDRESS_SEARCH_COLUMNS)
    h = reg.house_search.select(*HOUSE_SEARCH_COLUMNS) if houses else None
    a_path, h_path = write_search_tables(a, h, folder)
    a_read = read_stored(reg.spark, a_path, a.schema, ADDRESS_SEARCH_COLUMNS)
    h_read = read_stored(reg.spark, h_path, h.schema, HOUSE_SEARCH_COLUMNS) if houses else None
    return a_read, h_read
