"""The two stored search tables: one line per active address, and per house.

Address rows come straight out of the path aggregation (no join back to the
address table).  House rows are an inner join of distinct houses to address
rows plus one placeholder per address without houses.  The inner join lets
adaptive execution split the house side's hot key (one settlement can hold a
tenth of all houses); a left outer join could not split that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazetteer.functions.houses import house_label, house_sort_key, with_house_name
from gazetteer.schemas import ADDRESS_PATH, HOUSE_PART

ADDRESS_SEARCH_COLUMNS = ["search_name", "addr_strucs", "house_struc", "aoguid", "regioncode", "aolevel"]
HOUSE_SEARCH_COLUMNS = ADDRESS_SEARCH_COLUMNS + ["house_sort"]
HOUSE_KEY = ["aoguid", "regioncode", "housenum", "buildnum", "strucnum"]

def address_order() -> list:
    """Stored order of address rows: region, level, text, GUID, NULLs last."""
    return [F.asc_nulls_last(c) for c in ("regioncode", "aolevel", "search_name", "aoguid")]


def house_order() -> list:
    """Stored order of house rows: region, house key, text, GUID, number parts."""
    return [F.asc_nulls_last(c) for c in ("regioncode", "house_sort", "search_name", "aoguid")] + [
        F.asc_nulls_last(F.col("house_struc")[f]) for f in ("housenum", "buildnum", "strucnum")]


def address_search_build(paths: DataFrame) -> DataFrame:
    """One row per active address row, with its object's line and path."""
    return (paths.select("seed_aoguid", "search_name", "addr_struc", F.explode("own_rows").alias("own"))
            .select("search_name",
                    F.col("addr_struc").cast(ADDRESS_PATH).alias("addr_strucs"),
                    F.lit(None).cast(HOUSE_PART).alias("house_struc"),
                    F.col("seed_aoguid").alias("aoguid"),
                    F.col("own.regioncode").alias("regioncode"),
                    F.col("own.aolevel").alias("aolevel")))


def house_dedup(houses: DataFrame) -> DataFrame:
    """Distinct houses by address, region and number parts, with record counts.

    NULL and '' are different keys; grouping on all five columns spreads one
    street's many houses across tasks, with map-side partial counts.
    """
    return houses.groupBy(*HOUSE_KEY).agg(F.count(F.lit(1)).alias("record_count"))


def house_rows(joined: DataFrame, *carried: str) -> DataFrame:
    """Search rows of address rows joined to distinct houses (with ``h_aoguid``), and the columns to carry along."""
    return joined.select(
        with_house_name(F.col("search_name"), F.col("housenum"),
                        house_label(F.col("housenum"), F.col("buildnum"), F.col("strucnum"))).alias("search_name"),
        "addr_strucs",
        F.struct(F.col("h_aoguid").alias("aoguid"), "housenum", "buildnum", "strucnum").cast(HOUSE_PART).alias("house_struc"),
        "aoguid", "regioncode", "aolevel", house_sort_key(F.col("housenum")).alias("house_sort"), *carried)


def placeholder_rows(addresses: DataFrame, *carried: str) -> DataFrame:
    """Search rows of addresses without houses, and the columns to carry along."""
    return addresses.select(
        "search_name", "addr_strucs",
        F.struct(*[F.lit(None).cast("string").alias(f) for f in HOUSE_PART.fieldNames()]).cast(HOUSE_PART).alias("house_struc"),
        "aoguid", "regioncode", "aolevel", F.lit(None).cast("int").alias("house_sort"), *carried)


def house_search_build(address_search: DataFrame, distinct_houses: DataFrame) -> DataFrame:
    """Each address row with each of its houses, or one placeholder row."""
    addr = address_search.select("aoguid", "search_name", "addr_strucs", "regioncode", "aolevel")
    h = distinct_houses.select(F.col("aoguid").alias("h_aoguid"), "housenum", "buildnum", "strucnum")
    with_houses = h.select(F.col("h_aoguid").alias("aoguid")).distinct()
    return house_rows(h.join(addr, h["h_aoguid"] == addr["aoguid"])).unionByName(
        placeholder_rows(addr.join(with_houses, "aoguid", "left_anti")))
