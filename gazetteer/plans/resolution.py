"""Address resolution jobs: hierarchy walks, paths and the search tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.functions.houses import house_label, house_sort_key
from gazetteer.operators.hierarchy import descendant_walk
from gazetteer.operators.ordering import ordered_positions, positions_within
from gazetteer.operators import search_tables
from gazetteer.plans.registry import Registry
from gazetteer.plans.registry_sql import HOUSE_LABEL_SQL_EXPR, HOUSE_SORT_SQL_EXPR, REGISTRY_CTES
from gazetteer.plans.storage import store_search_tables

CLOSURE_COLUMNS = ["seed_aoguid", "depth", "aoguid", "aolevel", "shortname", "offname", "regioncode"]
SPREAD = 16  # tasks that share the rows of one object


def ancestor_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every step of the upward walk from each active object."""
    return Registry(spark, root).closure.select(*CLOSURE_COLUMNS)


def path_string_agg(spark: SparkSession, root: str) -> DataFrame:
    """Each object's one-line search text."""
    return Registry(spark, root).paths.select("seed_aoguid", "search_name")


def path_struct_agg(spark: SparkSession, root: str) -> DataFrame:
    """Each object's ordered array of structured parts."""
    return Registry(spark, root).paths.select("seed_aoguid", "addr_struc")


def aoguid_address(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every requested GUID; unknown or inactive ones give NULLs."""
    reg = Registry(spark, root)
    lookups = reg.raw("guid_lookups")
    paths = reg.paths.select("seed_aoguid", "search_name", "addr_struc")
    return (lookups.join(paths, lookups["aoguid"] == paths["seed_aoguid"], "left")
            .select("lookup_id", lookups["aoguid"], "search_name", "addr_struc"))


def guid_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The active rows where each requested GUID's walk starts."""
    reg = Registry(spark, root)
    lookups = reg.raw("guid_lookups").select("lookup_id", "aoguid")
    return (lookups.join(reg.active, "aoguid")
            .select("lookup_id", "aoid", "release_id", "aolevel", "regioncode"))


def address_search_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the address search table; returns the stored rows."""
    address_search, _ = store_search_tables(Registry(spark, root), houses=False)
    return address_search


def house_search_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store both search tables; returns the stored house rows."""
    _, house_search = store_search_tables(Registry(spark, root))
    return house_search


def address_order(spark: SparkSession, root: str) -> DataFrame:
    """Address search rows with their position in stored order."""
    rows = Registry(spark, root).address_search
    keys = ["regioncode", "aolevel", "search_name", "aoguid"]
    return ordered_positions(rows.select(*keys), search_tables.address_order(), keys).select(
        "aoguid", "regioncode", "aolevel", "search_name", "position")


def house_order(spark: SparkSession, root: str) -> DataFrame:
    """House search rows with their position in stored order."""
    rows = Registry(spark, root).house_search
    keys = ["regioncode", "house_sort", "search_name", "aoguid", "_hn", "_bn", "_sn"]
    flat = rows.select("regioncode", "house_sort", "search_name", "aoguid",
                       F.col("house_struc.housenum").alias("_hn"),
                       F.col("house_struc.buildnum").alias("_bn"),
                       F.col("house_struc.strucnum").alias("_sn"))
    order = [F.asc_nulls_last(c) for c in keys]
    return ordered_positions(flat, order, keys).select(
        "aoguid", "regioncode", "house_sort", "search_name", "position")


def _active_lookups(reg: Registry) -> DataFrame:
    lookups = reg.raw("guid_lookups").select("lookup_id", "aoguid")
    return lookups.join(reg.active.select("aoguid"), "aoguid", "left_semi")


def _for_each_lookup(lookups: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (with the ``start`` that they belong to) once for every lookup of that object.

    Only here do rows multiply, and nothing moves them afterwards. The rows of an object that is
    looked up often are dealt to several tasks.
    """
    asked = lookups.select("lookup_id", F.col("aoguid").alias("start"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    return rows.withColumn("share", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")).join(asked, ["start", "share"]).drop("share")


def children_of_guid(spark: SparkSession, root: str) -> DataFrame:
    """Active objects directly below each requested object, by formatted name."""
    reg = Registry(spark, root)
    lookups = _active_lookups(reg)
    starts = lookups.select(F.col("aoguid").alias("start")).distinct()
    kids = reg.nodes.select(F.col("parentguid").alias("start"), "aoguid", "aolevel", "formatted")
    rows = starts.join(kids, "start").distinct()
    keys = ["formatted", "aolevel", "aoguid"]
    placed = positions_within(rows, ["start"], [F.asc_nulls_last(c) for c in keys], keys)
    return _for_each_lookup(lookups, placed).select("lookup_id", "position", "aoguid", "aolevel", "formatted")


def houses_of_guid(spark: SparkSession, root: str) -> DataFrame:
    """Distinct houses of each requested object in house-number order."""
    reg = Registry(spark, root)
    lookups = _active_lookups(reg)
    rows = (lookups.select("aoguid").distinct().join(reg.distinct_houses, "aoguid")
            .select(F.col("aoguid").alias("start"), "regioncode", "housenum", "buildnum", "strucnum",
                    house_label(F.col("housenum"), F.col("buildnum"), F.col("strucnum")).alias("label"),
                    house_sort_key(F.col("housenum")).alias("sort_key")))
    keys = ["sort_key", "label", "housenum", "buildnum", "strucnum", "regioncode"]
    placed = positions_within(rows, ["start"], [F.asc_nulls_last(c) for c in keys], keys)
    return _for_each_lookup(lookups, placed).select(
        "lookup_id", "position", "regioncode", "housenum", "buildnum", "strucnum", "label", "sort_key")


def _node_attributes(reg: Registry) -> DataFrame:
    return reg.active.groupBy("aoguid").agg(F.min("regioncode").alias("regioncode"),
                                            F.min("aolevel").alias("aolevel"))


def descendants_of_guid(spark: SparkSession, root: str) -> DataFrame:
    """Every active object below each requested object, with its distance."""
    reg = Registry(spark, root)
    lookups = _active_lookups(reg)
    found = descendant_walk(reg.nodes, lookups.select(F.col("aoguid").alias("start_key"), "aoguid").distinct())
    below = found.join(_node_attributes(reg), "aoguid").select(
        F.col("start_key").alias("start"), "aoguid", F.col("depth").cast("int").alias("depth"), "aolevel", "regioncode")
    return _for_each_lookup(lookups, below).select("lookup_id", "aoguid", "depth", "aolevel", "regioncode")


def subtree_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active objects and distinct houses in each active object's subtree."""
    return counted_subtrees(Registry(spark, root))


def counted_subtrees(reg: Registry) -> DataFrame:
    """See :func:`subtree_counts`.

    The upward closure read backwards gives every (ancestor, descendant)
    pair; counting per ancestor uses partial aggregation, so a region root
    with a third of all objects below it is summed across many tasks.
    """
    pairs = (reg.closure.filter(F.col("depth") > 0)
             .select(F.col("aoguid").alias("ancestor"), F.col("seed_aoguid").alias("descendant"))
             .distinct())
    own = reg.distinct_houses.groupBy("aoguid").agg(F.count(F.lit(1)).alias("own_houses"))
    below = (pairs.join(own.withColumnRenamed("aoguid", "descendant"), "descendant", "left")
             .groupBy("ancestor")
             .agg(F.count(F.lit(1)).alias("descendant_objects"),
                  F.coalesce(F.sum("own_houses"), F.lit(0)).alias("below_houses"))
             .withColumnRenamed("ancestor", "aoguid"))
    return (_node_attributes(reg).join(own, "aoguid", "left").join(below, "aoguid", "left")
            .select("aoguid", "regioncode", "aolevel",
                    F.coalesce("descendant_objects", F.lit(0)).cast("bigint").alias("descendant_objects"),
                    F.coalesce("own_houses", F.lit(0)).cast("bigint").alias("own_houses"),
                    (F.coalesce("own_houses", F.lit(0)) + F.coalesce("below_houses", F.lit(0)))
                    .cast("bigint").alias("subtree_houses")))


# Reference SQL (DuckDB) for the jobs above; see gazetteer.plans.registry_sql.
ANCESTOR_CLOSURE_SQL = REGISTRY_CTES + """
SELECT seed_aoguid, depth, aoguid, aolevel, shortname, offname, regioncode FROM closure"""

PATH_STRING_AGG_SQL = REGISTRY_CTES + "SELECT seed_aoguid, search_name FROM paths"

PATH_STRUCT_AGG_SQL = REGISTRY_CTES + "SELECT seed_aoguid, addr_struc FROM paths"

AOGUID_ADDRESS_SQL = REGISTRY_CTES + """
SELECT l.lookup_id, l.aoguid, p.search_name, p.addr_struc
FROM guid_lookups l LEFT JOIN paths p ON p.seed_aoguid = l.aoguid"""

GUID_LOOKUP_SQL = REGISTRY_CTES + """
SELECT l.lookup_id, a.aoid, a.release_id, a.aolevel, a.regioncode
FROM guid_lookups l JOIN active a ON a.aoguid = l.aoguid"""

ADDRESS_SEARCH_BUILD_SQL = REGISTRY_CTES + """
SELECT search_name, addr_strucs, NULL::STRUCT(aoguid VARCHAR, housenum VARCHAR, buildnum VARCHAR,
       strucnum VARCHAR) AS house_struc, aoguid, regioncode, aolevel
FROM address_search"""

HOUSE_SEARCH_BUILD_SQL = REGISTRY_CTES + """
SELECT search_name, addr_strucs, house_struc, aoguid, regioncode, aolevel, house_sort FROM house_search"""

ADDRESS_ORDER_SQL = REGISTRY_CTES + """
SELECT aoguid, regioncode, aolevel, search_name,
  rank() OVER (ORDER BY regioncode ASC NULLS LAST, aolevel ASC NULLS LAST, search_name ASC NULLS LAST,
               aoguid ASC NULLS LAST) AS position
FROM address_search"""

HOUSE_ORDER_SQL = REGISTRY_CTES + """
SELECT aoguid, regioncode, house_sort, search_name,
  rank() OVER (ORDER BY regioncode ASC NULLS LAST, house_sort ASC NULLS LAST, search_name ASC NULLS LAST,
               aoguid ASC NULLS LAST, house_struc.housenum ASC NULLS LAST,
               house_struc.buildnum ASC NULLS LAST, house_struc.strucnum ASC NULLS LAST) AS position
FROM house_search"""

_ACTIVE_LOOKUPS = "(SELECT * FROM guid_lookups l WHERE EXISTS (SELECT 1 FROM active a WHERE a.aoguid = l.aoguid))"

CHILDREN_OF_GUID_SQL = REGISTRY_CTES + f"""
SELECT lookup_id, CAST(row_number() OVER (PARTITION BY lookup_id ORDER BY formatted ASC NULLS LAST,
         aolevel ASC NULLS LAST, aoguid ASC NULLS LAST) AS INTEGER) AS position, aoguid, aolevel, formatted
FROM (SELECT DISTINCT l.lookup_id, n.aoguid, n.aolevel, n.formatted
      FROM {_ACTIVE_LOOKUPS} l JOIN nodes n ON n.parentguid = l.aoguid)"""

HOUSES_OF_GUID_SQL = REGISTRY_CTES + f"""
SELECT lookup_id, CAST(row_number() OVER (PARTITION BY lookup_id ORDER BY sort_key ASC NULLS LAST,
         label ASC NULLS LAST, housenum ASC NULLS LAST, buildnum ASC NULLS LAST, strucnum ASC NULLS LAST,
         regioncode ASC NULLS LAST) AS INTEGER) AS position,
       regioncode, housenum, buildnum, strucnum, label, sort_key
FROM (SELECT l.lookup_id, h.regioncode, h.housenum, h.buildnum, h.strucnum,
             {HOUSE_LABEL_SQL_EXPR.replace('housenum', 'h.housenum').replace('buildnum', 'h.buildnum').replace('strucnum', 'h.strucnum')} AS label,
             {HOUSE_SORT_SQL_EXPR.replace('housenum', 'h.housenum')} AS sort_key
      FROM {_ACTIVE_LOOKUPS} l JOIN house_dedup h ON h.aoguid = l.aoguid)"""

DESCENDANTS_OF_GUID_SQL = REGISTRY_CTES + f""",
down(lookup_id, start, aoguid, depth) AS (
  SELECT l.lookup_id, l.aoguid, n.aoguid, 1 FROM {_ACTIVE_LOOKUPS} l JOIN nodes n ON n.parentguid = l.aoguid
  UNION
  SELECT d.lookup_id, d.start, n.aoguid, d.depth + 1 FROM down d JOIN nodes n ON n.parentguid = d.aoguid
  WHERE d.depth < 40
)
SELECT d.lookup_id, d.aoguid, CAST(min(d.depth) AS INTEGER) AS depth,
       (SELECT min(aolevel) FROM active a WHERE a.aoguid = d.aoguid) AS aolevel,
       (SELECT min(regioncode) FROM active a WHERE a.aoguid = d.aoguid) AS regioncode
FROM down d WHERE d.aoguid <> d.start GROUP BY d.lookup_id, d.aoguid"""

SUBTREE_COUNTS_SQL = REGISTRY_CTES + """,
pairs AS (SELECT DISTINCT aoguid AS ancestor, seed_aoguid AS descendant FROM closure WHERE depth > 0),
own AS (SELECT aoguid, count(*) AS n FROM house_dedup GROUP BY aoguid),
objs AS (SELECT aoguid, min(regioncode) AS regioncode, min(aolevel) AS aolevel FROM active GROUP BY aoguid)
SELECT o.aoguid, o.regioncode, o.aolevel,
  (SELECT count(*) FROM pairs p WHERE p.ancestor = o.aoguid) AS descendant_objects,
  coalesce((SELECT n FROM own WHERE own.aoguid = o.aoguid), 0) AS own_houses,
  coalesce((SELECT n FROM own WHERE own.aoguid = o.aoguid), 0)
    + coalesce((SELECT sum(own.n) FROM pairs p JOIN own ON own.aoguid = p.descendant
                WHERE p.ancestor = o.aoguid), 0) AS subtree_houses
FROM objs o"""
