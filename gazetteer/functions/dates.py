"""Typing of the raw date text of address and house records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text the registry uses for an unknown date, and what the load makes of it.
PLACEHOLDER_DATE = "1000-00-00"
REPAIRED_DATE = "1970-01-01"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parsed_date(text: Column) -> Column:
    """The date of a valid ISO ``YYYY-MM-DD`` text, else NULL."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def date_class(text: Column) -> Column:
    """'null', 'placeholder', 'valid' or 'other' for one raw date value."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(text == PLACEHOLDER_DATE, F.lit("placeholder"))
            .when(parsed_date(text).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("other")))


def repaired_date(text: Column, name: str = "date") -> Column:
    """Placeholder to 1970-01-01, ISO text to its date, NULL stays NULL.

    Any other text fails the job instead of being guessed at.
    """
    parsed = parsed_date(text)
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(text == PLACEHOLDER_DATE, F.lit(REPAIRED_DATE).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {name} text: "), text)).cast("date")))
