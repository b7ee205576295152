"""Completions for address entry: for every beginning of a name, the objects with the most houses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators.ordering import ordered_positions, top_k_per_group
from gazetteer.plans.registry import Registry
from gazetteer.plans.resolution import SUBTREE_COUNTS_SQL, counted_subtrees
from gazetteer.session import new_store


def address_completions(spark: SparkSession, root: str, k: int = 10, folder: str | None = None) -> DataFrame:
    """Store and return the ``k`` best objects for each beginning of a name, in lower case.

    More houses in an object's subtree come first, then its search text, then its aoguid. All objects
    are put in this order once, so only a number travels with each of their many beginnings.
    """
    folder = folder or new_store(spark, "completions")
    registry = Registry(spark, root)
    names = (registry.active.filter("offname != ''").groupBy("aoguid")
             .agg(F.collect_set(F.lower("offname")).alias("names")))
    texts = registry.paths.select(F.col("seed_aoguid").alias("aoguid"), "search_name")
    objects = names.join(texts, "aoguid").join(counted_subtrees(registry).select("aoguid", F.col("subtree_houses").alias("houses")), "aoguid")
    order = [F.desc("houses"), F.asc_nulls_last("search_name"), F.asc("aoguid")]
    ordered_positions(objects, order, ["houses", "search_name", "aoguid"], out="place", ties_share=False).write.parquet(f"{folder}/objects")
    objects = spark.read.parquet(f"{folder}/objects")

    beginnings = F.flatten(F.transform("names", lambda n: F.transform(F.sequence(F.lit(1), F.length(n)), lambda i: F.substring(n, F.lit(1), i))))
    typed = objects.select(F.explode(F.array_distinct(beginnings)).alias("typed"), "place")
    best = top_k_per_group(typed, ["typed"], [F.col("place")], k)
    (best.join(objects.drop("names"), "place").select("typed", "position", "aoguid", "search_name", "houses")
     .repartitionByRange("typed").sortWithinPartitions("typed", "position").write.parquet(f"{folder}/completions"))
    return spark.read.parquet(f"{folder}/completions")


# Reference SQL (DuckDB).
ADDRESS_COMPLETIONS_SQL = SUBTREE_COUNTS_SQL.replace("\nSELECT o.aoguid, o.regioncode", """,
counted AS (SELECT o.aoguid, o.regioncode""") + """),
typed AS (
  SELECT DISTINCT substr(lower(offname), 1, CAST(i AS INTEGER)) AS typed, aoguid
  FROM active, range(1, 121) r(i) WHERE offname <> '' AND i <= length(lower(offname)))
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY subtree_houses DESC, search_name NULLS LAST, aoguid) AS position,
  aoguid, search_name, subtree_houses AS houses
FROM typed JOIN counted USING (aoguid) JOIN paths ON seed_aoguid = aoguid
QUALIFY position <= 10"""
