"""SQL entry points: the search views and the registry's SQL functions.

After :func:`register_sql`, SQL users can run::

    SELECT * FROM address_search;
    SELECT concat_name('Мира', 'ул');
    SELECT aoguid_address('...');
    SELECT * FROM find_address('%мира%', 10);

Each task of ``find_address`` keeps only its first n matches. With a NULL n one
task numbers all matching addresses; the DataFrame job numbers them in many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetteer.functions.patterns import _ESCAPED_SPECIAL
from gazetteer.plans.registry import Registry
from gazetteer.plans.searching import DEFAULT_LIMIT, DEFAULT_PATTERN, find_address_sql
from gazetteer.plans.storage import store_search_tables

_ADDRESS_PART = "ARRAY<STRUCT<aolevel: INT, aoguid: STRING, shortname: STRING, offname: STRING, regioncode: STRING>>"
_HOUSE_PART = "STRUCT<aoguid: STRING, housenum: STRING, buildnum: STRING, strucnum: STRING>"


def _literal(text: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pattern_sql(param: str) -> str:
    """The normalized pattern, failing on a trailing lone backslash."""
    lone = _literal(r"(?s)(^|[^\\])(\\\\)*\\\z")
    return (f"CASE WHEN {param} RLIKE {lone} THEN CAST(raise_error('pattern ends in a lone backslash') AS STRING) "
            f"ELSE regexp_replace({param}, {_literal('(?s)' + _ESCAPED_SPECIAL)}, '$1$2') END")


def register_sql(spark: SparkSession, reg: Registry, address_search: DataFrame, house_search: DataFrame) -> None:
    """Register the two search views and the three SQL functions."""
    address_search.createOrReplaceTempView("gazetteer_address_rows")
    house_search.createOrReplaceTempView("gazetteer_house_rows")
    address_search.select("search_name", "addr_strucs", "house_struc").createOrReplaceTempView("address_search")
    house_search.select("search_name", "addr_strucs", "house_struc").createOrReplaceTempView("house_search")
    reg.entries.createOrReplaceTempView("gazetteer_dictionary")
    reg.paths.select("seed_aoguid", "search_name", "addr_struc").createOrReplaceTempView("gazetteer_paths")

    spark.sql("""
CREATE OR REPLACE TEMPORARY FUNCTION concat_name(name STRING, abbreviation STRING) RETURNS STRING
RETURN CASE
  WHEN abbreviation IN ('г', 'г.') THEN concat('г ', name)
  WHEN abbreviation IN ('ул', 'ул.') THEN concat('ул ', name)
  WHEN (SELECT first(dict_level) FROM gazetteer_dictionary d WHERE d.scname = abbreviation) IN (1, 2) THEN name
  ELSE concat(lower((SELECT first(dict_socrname) FROM gazetteer_dictionary d WHERE d.scname = abbreviation)),
              ' ', name)
END""")

    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION aoguid_address(guid STRING)
RETURNS STRUCT<search_name: STRING, addr_struc: {_ADDRESS_PART}>
RETURN (SELECT first(named_struct('search_name', search_name, 'addr_struc', addr_struc))
        FROM gazetteer_paths p WHERE p.seed_aoguid = guid)""")

    norm = _pattern_sql("pattern")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION find_address(pattern STRING, n INT)
RETURNS TABLE (position INT, search_name STRING, addr_strucs {_ADDRESS_PART}, house_struc {_HOUSE_PART})
RETURN
SELECT position, search_name, addr_strucs, house_struc FROM (
  SELECT *, row_number() OVER (ORDER BY tier, regioncode ASC NULLS LAST, place ASC NULLS LAST,
                               search_name ASC NULLS LAST, aoguid ASC NULLS LAST,
                               house_struc.housenum ASC NULLS LAST, house_struc.buildnum ASC NULLS LAST,
                               house_struc.strucnum ASC NULLS LAST) AS position FROM (
    SELECT 0 AS tier, aolevel AS place, regioncode, aoguid, search_name, addr_strucs, house_struc
    FROM gazetteer_address_rows WHERE search_name ILIKE ({norm}) ESCAPE '\\\\'
    UNION ALL
    SELECT 1 AS tier, house_sort AS place, regioncode, aoguid, search_name, addr_strucs, house_struc
    FROM gazetteer_house_rows WHERE n IS NOT NULL AND search_name ILIKE ({norm}) ESCAPE '\\\\'
  )
)
WHERE position <= CASE WHEN n < 0 THEN CAST(raise_error('row limit must not be negative') AS INT)
                       ELSE coalesce(n, {2**31 - 1}) END""")


def sql_entry_points(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN,
                     n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Store the search tables, register the SQL surface and run find_address in SQL."""
    reg = Registry(spark, root)
    address_search, house_search = store_search_tables(reg)
    register_sql(spark, reg, address_search, house_search)
    limit = "NULL" if n is None else str(int(n))
    return spark.sql(f"SELECT position, search_name, addr_strucs, house_struc "
                     f"FROM find_address({_literal(pattern)}, {limit})")


# Reference SQL (DuckDB): the combined search's rows in rank order.
SQL_ENTRY_POINTS_SQL = f"""
SELECT rank AS position, search_name, addr_strucs, house_struc FROM ({find_address_sql()})"""
