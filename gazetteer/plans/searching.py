"""Pattern search jobs over the search tables of a registry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import search
from gazetteer.plans.registry import Registry
from gazetteer.plans.registry_sql import REGISTRY_CTES, like_sql

# The search a job answers when it is run without parameters.
DEFAULT_PATTERN = "%ул мира%"
DEFAULT_LIMIT = 10


def pattern_filter(spark: SparkSession, root: str, pattern: str | None = DEFAULT_PATTERN) -> DataFrame:
    """Address rows whose text matches the pattern."""
    rows = Registry(spark, root).address_search
    return search.pattern_filter(rows, pattern).select("aoguid", "search_name")


def search_addresses(spark: SparkSession, root: str, pattern: str | None = DEFAULT_PATTERN,
                     n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Up to n matching address rows in stored order."""
    return search.search_addresses(Registry(spark, root).address_search, pattern, n)


def search_houses(spark: SparkSession, root: str, pattern: str | None = DEFAULT_PATTERN,
                  n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Up to n matching house rows in stored order."""
    return search.search_houses(Registry(spark, root).house_search, pattern, n)


def find_address(spark: SparkSession, root: str, pattern: str | None = DEFAULT_PATTERN,
                 n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Combined search: addresses first, then houses to fill the budget."""
    reg = Registry(spark, root)
    return search.find_address(reg.address_search, reg.house_search, pattern, n)


# Reference SQL (DuckDB) for the default search; see gazetteer.plans.registry_sql.
_HOUSE_STRUCT_NULL = "NULL::STRUCT(aoguid VARCHAR, housenum VARCHAR, buildnum VARCHAR, strucnum VARCHAR)"
_ADDRESS_ORDER_SQL = ("regioncode ASC NULLS LAST, aolevel ASC NULLS LAST, search_name ASC NULLS LAST, "
                      "aoguid ASC NULLS LAST")
_HOUSE_ORDER_SQL = ("regioncode ASC NULLS LAST, house_sort ASC NULLS LAST, search_name ASC NULLS LAST, "
                    "aoguid ASC NULLS LAST, house_struc.housenum ASC NULLS LAST, "
                    "house_struc.buildnum ASC NULLS LAST, house_struc.strucnum ASC NULLS LAST")


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def pattern_filter_sql(pattern: str = DEFAULT_PATTERN) -> str:
    return REGISTRY_CTES + f"""
SELECT aoguid, search_name FROM address_search WHERE {like_sql('search_name', _quoted(pattern))}"""


def search_addresses_sql(pattern: str = DEFAULT_PATTERN, n: int = DEFAULT_LIMIT) -> str:
    return REGISTRY_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY {_ADDRESS_ORDER_SQL}) AS INTEGER) AS rank,
       search_name, addr_strucs, {_HOUSE_STRUCT_NULL} AS house_struc
FROM address_search WHERE {like_sql('search_name', _quoted(pattern))}
QUALIFY rank <= {n}"""


def search_houses_sql(pattern: str = DEFAULT_PATTERN, n: int = DEFAULT_LIMIT) -> str:
    return REGISTRY_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY {_HOUSE_ORDER_SQL}) AS INTEGER) AS rank,
       search_name, addr_strucs, house_struc
FROM house_search WHERE {like_sql('search_name', _quoted(pattern))}
QUALIFY rank <= {n}"""


def find_address_sql(pattern: str = DEFAULT_PATTERN, n: int = DEFAULT_LIMIT) -> str:
    return REGISTRY_CTES + f""",
a AS (SELECT row_number() OVER (ORDER BY {_ADDRESS_ORDER_SQL}) AS r, search_name, addr_strucs
      FROM address_search WHERE {like_sql('search_name', _quoted(pattern))} QUALIFY r <= {n}),
h AS (SELECT row_number() OVER (ORDER BY {_HOUSE_ORDER_SQL}) AS r, search_name, addr_strucs, house_struc
      FROM house_search WHERE {like_sql('search_name', _quoted(pattern))}
      QUALIFY r <= {n} - (SELECT count(*) FROM a))
SELECT CAST(r AS INTEGER) AS rank, 0 AS tier, search_name, addr_strucs, {_HOUSE_STRUCT_NULL} AS house_struc FROM a
UNION ALL
SELECT CAST(r + (SELECT count(*) FROM a) AS INTEGER), 1, search_name, addr_strucs, house_struc FROM h"""


PATTERN_FILTER_SQL = pattern_filter_sql()
SEARCH_ADDRESSES_SQL = search_addresses_sql()
SEARCH_HOUSES_SQL = search_houses_sql()
FIND_ADDRESS_SQL = find_address_sql()
