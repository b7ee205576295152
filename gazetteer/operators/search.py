"""Pattern search over the stored search tables.

A limited search is a filtered scan planned as a top-k
(``TakeOrderedAndProject``), so only n rows per task reach the final merge.
An unlimited search (NULL n) numbers its rows with the distributed ordering of
:mod:`gazetteer.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazetteer.functions.patterns import matches_literal
from gazetteer.operators.ordering import ordered_positions
from gazetteer.operators.search_tables import address_order, house_order
from gazetteer.schemas import RESULT_COLUMNS

ADDRESS_KEYS = ["regioncode", "aolevel", "search_name", "aoguid"]
HOUSE_KEYS = ["regioncode", "house_sort", "search_name", "aoguid", "_hn", "_bn", "_sn"]


def pattern_filter(search_table: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose whole text matches the case-insensitive LIKE pattern."""
    return search_table.filter(matches_literal(F.col("search_name"), pattern))


def _check_limit(n: int | None) -> None:
    if n is not None and n < 0:
        raise ValueError(f"row limit must not be negative: {n}")


def _ranked(matches: DataFrame, order, keys: list[str], n: int | None) -> DataFrame:
    _check_limit(n)
    if n is None:
        return ordered_positions(matches, order, keys, out="rank", ties_share=False)
    if n == 0:
        return matches.limit(0).withColumn("rank", F.lit(0).cast("long"))
    top = matches.orderBy(*order).limit(n)
    # At most n rows remain, so the numbering window runs on a bounded input.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def search_addresses(address_search: DataFrame, pattern: str | None, n: int | None) -> DataFrame:
    """Up to n matching address rows in stored order, ranked from 1."""
    ranked = _ranked(pattern_filter(address_search, pattern), address_order(), ADDRESS_KEYS, n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *RESULT_COLUMNS)


def _house_keys(df: DataFrame) -> DataFrame:
    return (df.withColumn("_hn", F.col("house_struc.housenum"))
            .withColumn("_bn", F.col("house_struc.buildnum"))
            .withColumn("_sn", F.col("house_struc.strucnum")))


def search_houses(house_search: DataFrame, pattern: str | None, n: int | None) -> DataFrame:
    """Up to n matching house rows in stored order, ranked from 1."""
    matches = _house_keys(pattern_filter(house_search, pattern))
    ranked = _ranked(matches, house_order(), HOUSE_KEYS, n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *RESULT_COLUMNS)


def find_address(address_search: DataFrame, house_search: DataFrame,
                 pattern: str | None, n: int | None) -> DataFrame:
    """Up to n rows: matching addresses first, then houses for what is left.

    The address top-n is counted first; when it fills the budget the house
    table, the largest one, is never scanned.
    """
    _check_limit(n)
    addresses = search_addresses(address_search, pattern, n).withColumn("tier", F.lit(0))
    if n is None or n == 0 or pattern is None:
        return addresses.select("rank", "tier", *RESULT_COLUMNS)
    found = addresses.count()
    if found >= n:
        return addresses.select("rank", "tier", *RESULT_COLUMNS)
    houses = (search_houses(house_search, pattern, n - found)
              .withColumn("rank", (F.col("rank") + F.lit(found)).cast("int"))
              .withColumn("tier", F.lit(1)))
    return addresses.unionByName(houses).select("rank", "tier", *RESULT_COLUMNS)
