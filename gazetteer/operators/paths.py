"""Folding each object's ancestor chain into its search line and structured path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_FIELDS = ["aolevel", "aoguid", "shortname", "offname", "regioncode"]


def _nulls_last(c: Column, fill) -> list[Column]:
    return [c.isNull(), F.coalesce(c, F.lit(fill))]


def part_order_key(formatted: Column | None = None) -> Column:
    """Sort key of one closure row inside its path.

    Level ascending with NULL last; ties put the farther ancestor first, then
    aoguid, shortname, offname and regioncode ascending with NULLs last.
    ``array_sort`` orders NULL struct fields first, so each nullable key is
    preceded by its NULL flag.
    """
    fields = (_nulls_last(F.col("aolevel"), 0) + [-F.col("depth")]
              + _nulls_last(F.col("aoguid"), "") + _nulls_last(F.col("shortname"), "")
              + _nulls_last(F.col("offname"), "") + _nulls_last(F.col("regioncode"), ""))
    named = [f.alias(f"k{i}") for i, f in enumerate(fields)]
    named.append(F.struct(*PART_FIELDS).alias("part"))
    if formatted is not None:
        named.append(formatted.alias("formatted"))
    return F.struct(*named)


def resolve_paths(closure: DataFrame) -> DataFrame:
    """One row per seed: ``search_name``, ``addr_struc`` and the seed's own rows.

    ``own_rows`` lists (regioncode, aolevel) of each active row of the seed
    (its depth-0 rows), so the search table needs no second join.  Groups
    hold one seed's chain, a few rows each.
    """
    has_formatted = "formatted" in closure.columns
    key = part_order_key(F.col("formatted") if has_formatted else None)
    grouped = closure.groupBy("seed_aoguid").agg(
        F.array_sort(F.collect_list(key)).alias("_parts"),
        F.collect_list(F.when(F.col("depth") == 0, F.struct("regioncode", "aolevel"))).alias("own_rows"))
    out = grouped.select("seed_aoguid",
                         F.transform("_parts", lambda x: x["part"]).alias("addr_struc"),
                         "own_rows",
                         *(["_parts"] if has_formatted else []))
    if has_formatted:
        names = F.filter(F.transform("_parts", lambda x: x["formatted"]), lambda x: x.isNotNull())
        out = (out.withColumn("_names", names)
               .withColumn("search_name", F.when(F.size("_names") > 0, F.array_join("_names", ", ")))
               .drop("_names", "_parts"))
    return out
