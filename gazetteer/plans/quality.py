"""Data-quality jobs over the loaded registry: links, duplicates and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetteer.operators.hierarchy import shortest_cycles
from gazetteer.plans.registry import Registry
from gazetteer.plans.registry_sql import REGISTRY_CTES


def _parent_links(reg: Registry) -> DataFrame:
    """Each active row next to each of its active parents."""
    child = reg.active.select("aoguid", "parentguid", F.col("aolevel").alias("child_level"), "regioncode")
    parent = reg.active.select(F.col("aoguid").alias("parent_aoguid"), F.col("aolevel").alias("parent_level"),
                               F.col("regioncode").alias("parent_regioncode")).distinct()
    return child.join(parent, child["parentguid"] == parent["parent_aoguid"])


def orphan_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Active rows whose parent link leads to no active object."""
    reg = Registry(spark, root)
    linked = reg.active.filter(F.col("parentguid").isNotNull() & (F.col("parentguid") != ""))
    active_ids = reg.active.select(F.col("aoguid").alias("parentguid")).distinct()
    known_ids = reg.addresses.select(F.col("aoguid").alias("parentguid")).distinct().withColumn("_known", F.lit(True))
    return (linked.join(active_ids, "parentguid", "left_anti")
            .groupBy("aoguid", "parentguid")
            .agg(F.min("aolevel").alias("aolevel"), F.min("regioncode").alias("regioncode"))
            .join(known_ids, "parentguid", "left")
            .select("aoguid", "parentguid", "aolevel", "regioncode",
                    F.when(F.col("_known").isNull(), "missing").otherwise("inactive").alias("reason")))


def hierarchy_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Active objects that lie on a cycle of parent links."""
    return shortest_cycles(Registry(spark, root).nodes)


def duplicate_active_guids(spark: SparkSession, root: str) -> DataFrame:
    """Objects with more than one active row."""
    return (Registry(spark, root).active.groupBy("aoguid")
            .agg(F.count(F.lit(1)).alias("active_rows"),
                 F.countDistinct("aoid").alias("distinct_aoids"),
                 F.countDistinct("offname").alias("distinct_names"),
                 F.sort_array(F.collect_set("release_id")).alias("release_ids"))
            .filter(F.col("active_rows") >= 2))


def orphan_houses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct houses whose address is missing or inactive."""
    reg = Registry(spark, root)
    active_ids = reg.active.select("aoguid").distinct()
    known_ids = reg.addresses.select("aoguid").distinct().withColumn("_known", F.lit(True))
    return (reg.distinct_houses.join(active_ids, "aoguid", "left_anti")
            .join(known_ids, "aoguid", "left")
            .select("aoguid", "regioncode", "housenum", "buildnum", "strucnum", "record_count",
                    F.when(F.col("_known").isNull(), "missing").otherwise("inactive").alias("reason")))


def level_inversions(spark: SparkSession, root: str) -> DataFrame:
    """Parent links where the parent has the larger level."""
    links = _parent_links(Registry(spark, root))
    return (links.filter(F.col("child_level").isNotNull() & F.col("parent_level").isNotNull()
                         & (F.col("parent_level") > F.col("child_level")))
            .select("aoguid", "child_level", "parent_aoguid", "parent_level").distinct())


def region_crossing_links(spark: SparkSession, root: str) -> DataFrame:
    """Parent links that cross from one region to another."""
    links = _parent_links(Registry(spark, root))
    same = F.coalesce(F.col("regioncode") == F.col("parent_regioncode"), F.lit(False))
    return (links.filter(~same)
            .select("aoguid", "regioncode", "parent_aoguid", "parent_regioncode").distinct())


def version_chain_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether previous/next version links point to a record of the same object."""
    addresses = Registry(spark, root).addresses
    links = (addresses.select("aoid", "aoguid",
                              F.explode(F.array(F.struct(F.lit("previd").alias("link"), F.col("previd").alias("target")),
                                                F.struct(F.lit("nextid").alias("link"), F.col("nextid").alias("target"))))
                              .alias("l"))
             .select("aoid", "aoguid", "l.link", "l.target")
             .filter(F.col("target").isNotNull() & (F.col("target") != ""))
             .distinct())
    targets = addresses.select(F.col("aoid").alias("target"), F.col("aoguid").alias("target_aoguid")).distinct()
    return (links.join(targets, "target", "left")
            .groupBy("aoid", "aoguid", "link", "target")
            .agg(F.max(F.coalesce(F.col("target_aoguid") == F.col("aoguid"), F.lit(False))).alias("_same"),
                 F.count("target_aoguid").alias("_found"))
            .select("aoid", "aoguid", "link", "target",
                    F.when(F.col("_same"), "ok").when(F.col("_found") > 0, "other_object")
                    .otherwise("missing").alias("status")))


def delta_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each release adds: rows, new and updated objects, new houses."""
    reg = Registry(spark, root)
    by_object = Window.partitionBy("aoguid")
    obj = (reg.addresses.select("aoguid", "release_id").distinct()
           .withColumn("_first", F.min("release_id").over(by_object))
           .groupBy("release_id")
           .agg(F.count(F.when(F.col("_first") == F.col("release_id"), 1)).alias("new_objects"),
                F.count(F.when(F.col("_first") < F.col("release_id"), 1)).alias("updated_objects")))
    new_houses = (reg.houses.groupBy("houseguid").agg(F.min("release_id").alias("release_id"))
                  .groupBy("release_id").agg(F.count(F.lit(1)).alias("new_houses")))
    a_rows = reg.addresses.groupBy("release_id").agg(F.count(F.lit(1)).alias("address_rows"))
    h_rows = reg.houses.groupBy("release_id").agg(F.count(F.lit(1)).alias("house_rows"))
    releases = reg.raw("release_log").select("release_id")
    out = releases
    for part in (a_rows, h_rows, obj, new_houses):
        out = out.join(part, "release_id", "left")
    cols = ["address_rows", "house_rows", "new_objects", "updated_objects", "new_houses"]
    return out.select("release_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per region of the loaded and searchable registry."""
    reg = Registry(spark, root)
    parts = [
        reg.addresses.groupBy("regioncode").agg(F.count(F.lit(1)).alias("address_rows")),
        reg.active.groupBy("regioncode").agg(F.count(F.lit(1)).alias("active_rows"),
                                             F.countDistinct("aoguid").alias("active_objects")),
        reg.houses.groupBy("regioncode").agg(F.count(F.lit(1)).alias("house_rows")),
        reg.distinct_houses.groupBy("regioncode").agg(F.count(F.lit(1)).alias("distinct_houses")),
        reg.address_search.groupBy("regioncode").agg(F.count(F.lit(1)).alias("address_search_rows")),
        reg.house_search.groupBy("regioncode").agg(F.count(F.lit(1)).alias("house_search_rows")),
    ]
    regions = (reg.addresses.select("regioncode").unionByName(reg.houses.select("regioncode")).distinct())
    out = regions
    for p in parts:
        out = out.join(p, "regioncode", "left")
    cols = ["address_rows", "active_rows", "active_objects", "house_rows", "distinct_houses",
            "address_search_rows", "house_search_rows"]
    return out.select("regioncode", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def search_name_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Address texts carried by more than one object."""
    rows = Registry(spark, root).address_search.filter(F.col("search_name").isNotNull())
    return (rows.groupBy("search_name")
            .agg(F.countDistinct("aoguid").alias("objects"),
                 F.sort_array(F.collect_set("regioncode")).alias("regions"))
            .filter(F.col("objects") >= 2))


def address_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many parts the resolved paths have, per region."""
    rows = Registry(spark, root).address_search
    return (rows.groupBy("regioncode", F.size("addr_strucs").alias("parts"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("search_name").isNull(), 1)).alias("null_names")))


# Reference SQL (DuckDB) for the jobs above; see gazetteer.plans.registry_sql.
ORPHAN_ADDRESSES_SQL = REGISTRY_CTES + """
SELECT a.aoguid, a.parentguid, min(a.aolevel) AS aolevel, min(a.regioncode) AS regioncode,
  CASE WHEN EXISTS (SELECT 1 FROM address_load x WHERE x.aoguid = a.parentguid) THEN 'inactive'
       ELSE 'missing' END AS reason
FROM active a
WHERE a.parentguid IS NOT NULL AND a.parentguid <> ''
  AND NOT EXISTS (SELECT 1 FROM active p WHERE p.aoguid = a.parentguid)
GROUP BY a.aoguid, a.parentguid"""

HIERARCHY_CYCLES_SQL = REGISTRY_CTES + """,
up(start, aoguid, steps) AS (
  SELECT a.aoguid, p.aoguid, 1 FROM nodes a JOIN nodes p ON p.aoguid = a.parentguid
  UNION
  SELECT u.start, p.aoguid, u.steps + 1 FROM up u JOIN nodes c ON c.aoguid = u.aoguid
  JOIN nodes p ON p.aoguid = c.parentguid WHERE u.steps < 64 AND u.aoguid <> u.start
)
SELECT start AS aoguid, CAST(min(steps) AS INTEGER) AS cycle_length FROM up WHERE aoguid = start GROUP BY start"""

DUPLICATE_ACTIVE_GUIDS_SQL = REGISTRY_CTES + """
SELECT aoguid, count(*) AS active_rows, count(DISTINCT aoid) AS distinct_aoids,
  count(DISTINCT offname) AS distinct_names, list_sort(list(DISTINCT release_id)) AS release_ids
FROM active GROUP BY aoguid HAVING count(*) >= 2"""

ORPHAN_HOUSES_SQL = REGISTRY_CTES + """
SELECT h.aoguid, h.regioncode, h.housenum, h.buildnum, h.strucnum, h.record_count,
  CASE WHEN EXISTS (SELECT 1 FROM address_load x WHERE x.aoguid = h.aoguid) THEN 'inactive' ELSE 'missing' END
    AS reason
FROM house_dedup h WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.aoguid = h.aoguid)"""

LEVEL_INVERSIONS_SQL = REGISTRY_CTES + """
SELECT DISTINCT c.aoguid, c.aolevel AS child_level, p.aoguid AS parent_aoguid, p.aolevel AS parent_level
FROM active c JOIN active p ON p.aoguid = c.parentguid
WHERE c.aolevel IS NOT NULL AND p.aolevel IS NOT NULL AND p.aolevel > c.aolevel"""

REGION_CROSSING_LINKS_SQL = REGISTRY_CTES + """
SELECT DISTINCT c.aoguid, c.regioncode, p.aoguid AS parent_aoguid, p.regioncode AS parent_regioncode
FROM active c JOIN active p ON p.aoguid = c.parentguid
WHERE NOT coalesce(c.regioncode = p.regioncode, false)"""

VERSION_CHAIN_CHECK_SQL = REGISTRY_CTES + """
SELECT aoid, aoguid, link, target,
  CASE WHEN EXISTS (SELECT 1 FROM address_load t WHERE t.aoid = l.target AND t.aoguid = l.aoguid) THEN 'ok'
       WHEN EXISTS (SELECT 1 FROM address_load t WHERE t.aoid = l.target) THEN 'other_object'
       ELSE 'missing' END AS status
FROM (SELECT DISTINCT aoid, aoguid, 'previd' AS link, previd AS target FROM address_load
      WHERE previd IS NOT NULL AND previd <> ''
      UNION
      SELECT DISTINCT aoid, aoguid, 'nextid', nextid FROM address_load
      WHERE nextid IS NOT NULL AND nextid <> '') l"""

DELTA_CHANGE_SUMMARY_SQL = REGISTRY_CTES + """,
firsts AS (SELECT aoguid, min(release_id) AS first_release FROM address_load GROUP BY aoguid),
pairs AS (SELECT DISTINCT aoguid, release_id FROM address_load),
hfirst AS (SELECT houseguid, min(release_id) AS first_release FROM house_load GROUP BY houseguid)
SELECT r.release_id,
  (SELECT count(*) FROM address_load a WHERE a.release_id = r.release_id) AS address_rows,
  (SELECT count(*) FROM house_load h WHERE h.release_id = r.release_id) AS house_rows,
  (SELECT count(*) FROM firsts f WHERE f.first_release = r.release_id) AS new_objects,
  (SELECT count(*) FROM pairs p JOIN firsts f USING (aoguid)
   WHERE p.release_id = r.release_id AND f.first_release < r.release_id) AS updated_objects,
  (SELECT count(*) FROM hfirst f WHERE f.first_release = r.release_id) AS new_houses
FROM release_log r"""

REGION_SUMMARY_SQL = REGISTRY_CTES + """
SELECT g.regioncode,
  (SELECT count(*) FROM address_load a WHERE a.regioncode = g.regioncode) AS address_rows,
  (SELECT count(*) FROM active a WHERE a.regioncode = g.regioncode) AS active_rows,
  (SELECT count(DISTINCT aoguid) FROM active a WHERE a.regioncode = g.regioncode) AS active_objects,
  (SELECT count(*) FROM house_load h WHERE h.regioncode = g.regioncode) AS house_rows,
  (SELECT count(*) FROM house_dedup h WHERE h.regioncode = g.regioncode) AS distinct_houses,
  (SELECT count(*) FROM address_search s WHERE s.regioncode = g.regioncode) AS address_search_rows,
  (SELECT count(*) FROM house_search s WHERE s.regioncode = g.regioncode) AS house_search_rows
FROM (SELECT regioncode FROM address_load UNION SELECT regioncode FROM house_load) g"""

SEARCH_NAME_AMBIGUITY_SQL = REGISTRY_CTES + """
SELECT search_name, count(DISTINCT aoguid) AS objects, list_sort(list(DISTINCT regioncode)) AS regions
FROM address_search WHERE search_name IS NOT NULL GROUP BY search_name HAVING count(DISTINCT aoguid) >= 2"""

ADDRESS_DEPTH_HISTOGRAM_SQL = REGISTRY_CTES + """
SELECT regioncode, CAST(len(addr_strucs) AS INTEGER) AS parts, count(*) AS rows,
  count(*) FILTER (WHERE search_name IS NULL) AS null_names
FROM address_search GROUP BY regioncode, len(addr_strucs)"""
