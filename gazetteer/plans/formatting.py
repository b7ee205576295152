"""Formatting and profiling jobs: name parts, house labels and number formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.functions.houses import house_label as label_of
from gazetteer.functions.houses import house_sort_key as sort_key_of
from gazetteer.functions.houses import number_class
from gazetteer.functions.naming import BARE_NAME_LEVELS, CITY_FORMS, STREET_FORMS, with_dictionary, with_formatted
from gazetteer.plans.registry import Registry
from gazetteer.plans.registry_sql import HOUSE_LABEL_SQL_EXPR, HOUSE_SORT_SQL_EXPR, REGISTRY_CTES


def concat_name(spark: SparkSession, root: str) -> DataFrame:
    """Formatted part of every distinct (offname, shortname) of loaded addresses."""
    reg = Registry(spark, root)
    pairs = reg.addresses.select("offname", "shortname").distinct()
    return with_formatted(pairs, reg.entries).select("offname", "shortname", "formatted")


def abbreviation_lookup(spark: SparkSession, root: str) -> DataFrame:
    """First dictionary entry of every abbreviation used by loaded addresses."""
    reg = Registry(spark, root)
    used = reg.addresses.select("shortname").filter(F.col("shortname").isNotNull()).distinct()
    return with_dictionary(used, reg.entries).select("shortname", "dict_level", "dict_socrname")


def house_label(spark: SparkSession, root: str) -> DataFrame:
    """Label of every distinct (housenum, buildnum, strucnum) of loaded houses."""
    parts = Registry(spark, root).houses.select("housenum", "buildnum", "strucnum").distinct()
    return parts.withColumn("label", label_of(F.col("housenum"), F.col("buildnum"), F.col("strucnum")))


def house_sort_key(spark: SparkSession, root: str) -> DataFrame:
    """Sort key of every distinct house number of loaded houses."""
    nums = Registry(spark, root).houses.select("housenum").distinct()
    return nums.withColumn("sort_key", sort_key_of(F.col("housenum")))


def house_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct houses with the number of records behind each."""
    return Registry(spark, root).distinct_houses


def abbreviation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Abbreviations of active addresses and whether their parts drop out of lines."""
    reg = Registry(spark, root)
    counts = reg.active.groupBy("shortname").agg(F.count(F.lit(1)).alias("active_rows"))
    joined = with_dictionary(counts, reg.entries.withColumn("_entry", F.lit(True)))
    literal = F.coalesce(F.col("shortname").isin(*CITY_FORMS, *STREET_FORMS), F.lit(False))
    in_dict = F.coalesce(F.col("_entry"), F.lit(False))
    unusable = (~F.coalesce(F.col("dict_level").isin(*BARE_NAME_LEVELS), F.lit(False))
                & F.col("dict_socrname").isNull())
    return joined.select("shortname", "active_rows", in_dict.alias("in_dictionary"),
                         (~literal & (~in_dict | unusable)).alias("drops_out"))


def house_number_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many loaded houses fall in each house-number format."""
    houses = Registry(spark, root).houses
    return (houses.withColumn("number_class", number_class(F.col("housenum")))
            .groupBy("number_class")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("houseguid").alias("distinct_houses")))


# Reference SQL (DuckDB) for the jobs above; see gazetteer.plans.registry_sql.
_FORMAT_SQL = """CASE WHEN p.shortname IN ('г', 'г.') THEN 'г ' || p.offname
         WHEN p.shortname IN ('ул', 'ул.') THEN 'ул ' || p.offname
         WHEN d.dict_level IN (1, 2) THEN p.offname
         ELSE lower(d.dict_socrname) || ' ' || p.offname END"""

CONCAT_NAME_SQL = REGISTRY_CTES + f"""
SELECT p.offname, p.shortname, {_FORMAT_SQL} AS formatted
FROM (SELECT DISTINCT offname, shortname FROM address_load) p LEFT JOIN dict d ON d.scname = p.shortname"""

ABBREVIATION_LOOKUP_SQL = REGISTRY_CTES + """
SELECT p.shortname, d.dict_level, d.dict_socrname
FROM (SELECT DISTINCT shortname FROM address_load WHERE shortname IS NOT NULL) p
LEFT JOIN dict d ON d.scname = p.shortname"""

HOUSE_LABEL_SQL = REGISTRY_CTES + f"""
SELECT housenum, buildnum, strucnum, {HOUSE_LABEL_SQL_EXPR} AS label
FROM (SELECT DISTINCT housenum, buildnum, strucnum FROM house_load)"""

HOUSE_SORT_KEY_SQL = REGISTRY_CTES + f"""
SELECT housenum, {HOUSE_SORT_SQL_EXPR} AS sort_key FROM (SELECT DISTINCT housenum FROM house_load)"""

HOUSE_DEDUP_SQL = REGISTRY_CTES + "SELECT * FROM house_dedup"

ABBREVIATION_COVERAGE_SQL = REGISTRY_CTES + """
SELECT a.shortname, count(*) AS active_rows, bool_or(d.scname IS NOT NULL) AS in_dictionary,
  bool_or(coalesce(a.shortname NOT IN ('г', 'г.', 'ул', 'ул.'), true)
          AND (d.scname IS NULL OR (coalesce(d.dict_level NOT IN (1, 2), true) AND d.dict_socrname IS NULL)))
    AS drops_out
FROM active a LEFT JOIN dict d ON d.scname = a.shortname GROUP BY a.shortname"""

HOUSE_NUMBER_PROFILE_SQL = REGISTRY_CTES + """
SELECT number_class, count(*) AS rows, count(DISTINCT houseguid) AS distinct_houses
FROM (SELECT houseguid,
        CASE WHEN housenum IS NULL THEN 'null' WHEN housenum = '' THEN 'empty'
             WHEN regexp_full_match(housenum, '[0-9]+') THEN 'digits'
             WHEN regexp_full_match(housenum, '[0-9]+\\p{L}') THEN 'digits_letter'
             WHEN regexp_full_match(housenum, '[0-9]+/[0-9]+') THEN 'digits_slash'
             ELSE 'other' END AS number_class
      FROM house_load) GROUP BY number_class"""
