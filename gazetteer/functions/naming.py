"""Formatting of one address part from its name and abbreviation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Abbreviations printed as given (city and street forms), before the dictionary.
CITY_FORMS = ["г", "г."]
STREET_FORMS = ["ул", "ул."]
# Dictionary levels whose parts print as the bare name (regions and autonomous areas).
BARE_NAME_LEVELS = [1, 2]


def first_entries(socrbase: DataFrame) -> DataFrame:
    """One dictionary entry per abbreviation: the first in file order.

    Returns (scname, dict_level, dict_socrname), both fields from that one row.
    The dictionary is a fixed list of abbreviations, so the result is small.
    """
    first = F.min_by(F.struct(F.col("level").alias("dict_level"),
                              F.col("socrname").alias("dict_socrname")), F.col("recno"))
    return (socrbase.filter(F.col("scname").isNotNull())
            .groupBy("scname").agg(first.alias("e"))
            .select("scname", "e.dict_level", "e.dict_socrname"))


def concat_name(offname: Column, shortname: Column, dict_level: Column,
                dict_socrname: Column) -> Column:
    """The four ordered rules; a NULL anywhere in the chosen rule gives NULL."""
    return (F.when(shortname.isin(*CITY_FORMS), F.concat(F.lit("г "), offname))
            .when(shortname.isin(*STREET_FORMS), F.concat(F.lit("ул "), offname))
            .when(dict_level.isin(*BARE_NAME_LEVELS), offname)
            .otherwise(F.concat(F.lower(dict_socrname), F.lit(" "), offname)))


def with_dictionary(df: DataFrame, entries: DataFrame, abbreviation: str = "shortname") -> DataFrame:
    """Left-join each row's abbreviation to its first dictionary entry.

    The entries hold one row per distinct abbreviation of a fixed dictionary,
    so they are broadcast and the row side is never shuffled.
    """
    return (df.join(F.broadcast(entries), df[abbreviation] == entries["scname"], "left")
            .drop("scname"))


def with_formatted(df: DataFrame, entries: DataFrame, out: str = "formatted") -> DataFrame:
    """Add the formatted part of each row's (offname, shortname)."""
    joined = with_dictionary(df, entries)
    return (joined.withColumn(out, concat_name(F.col("offname"), F.col("shortname"),
                                               F.col("dict_level"), F.col("dict_socrname")))
            .drop("dict_level", "dict_socrname"))
