"""House number rules: the printed label, the sort key and the number format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gazetteer.schemas import CATCH_ALL_HOUSE_KEY

_DIGITS = r"\A[0-9]+\z"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def house_label(housenum: Column, buildnum: Column, strucnum: Column) -> Column:
    """'д N', then ' к B' and ' стр S' when present; '' without a house number."""
    return (F.when(_blank(housenum), F.lit(""))
            .otherwise(F.concat(
                F.lit("д "), housenum,
                F.when(_blank(buildnum), F.lit("")).otherwise(F.concat(F.lit(" к "), buildnum)),
                F.when(_blank(strucnum), F.lit("")).otherwise(F.concat(F.lit(" стр "), strucnum)))))


def house_sort_key(housenum: Column) -> Column:
    """The number itself for plain ASCII digits within int range, else 99999."""
    value = F.when(housenum.rlike(_DIGITS), housenum.try_cast("int"))
    return F.coalesce(value, F.lit(CATCH_ALL_HOUSE_KEY))


def number_class(housenum: Column) -> Column:
    """Format class of a house number, as given (nothing trimmed)."""
    return (F.when(housenum.isNull(), F.lit("null"))
            .when(housenum == "", F.lit("empty"))
            .when(housenum.rlike(_DIGITS), F.lit("digits"))
            .when(housenum.rlike(r"\A[0-9]+\p{L}\z"), F.lit("digits_letter"))
            .when(housenum.rlike(r"\A[0-9]+/[0-9]+\z"), F.lit("digits_slash"))
            .otherwise(F.lit("other")))


def with_house_name(search_name: Column, housenum: Column, label: Column) -> Column:
    """An address line followed by ', ' and the house label when there is a number."""
    return F.when(_blank(housenum), search_name).otherwise(F.concat(search_name, F.lit(", "), label))
