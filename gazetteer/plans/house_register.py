"""One flat row per house with a column for each address level, for joining with other data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.functions.houses import house_label
from gazetteer.functions.naming import with_formatted
from gazetteer.operators.hierarchy import active_rows, ancestor_closure
from gazetteer.plans.loads import merged_records
from gazetteer.plans.registry import Registry
from gazetteer.plans.registry_sql import HOUSE_LABEL_SQL_EXPR, LOAD_STAGE_CTES
from gazetteer.session import new_store
from gazetteer.sources.tables import read_partitioned, write_partitioned

# Address levels of the registry and their columns.
LEVELS = {1: "region", 2: "area", 3: "district", 4: "city", 6: "settlement", 65: "planning_area", 7: "street",
          90: "territory", 91: "territory_street"}


def flat_addresses(nodes: DataFrame) -> DataFrame:
    """Each object with the formatted name of the nearest object of every level, and the nearest postal code, on its way up.

    ``nodes`` has one row per aoguid. A cycle fails the job.
    """
    nearest = lambda value, where: F.min_by(value, F.when(where, F.col("depth")))
    own = lambda column: nearest(column, F.col("depth") == 0).alias(column)
    return ancestor_closure(nodes).groupBy(F.col("seed_aoguid").alias("aoguid")).agg(
        own("regioncode"), nearest("postalcode", F.col("postalcode") != "").alias("area_code"),
        *[nearest("formatted", F.col("aolevel") == level).alias(name) for level, name in LEVELS.items()])


def flat_house_register(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store and return one row per houseguid whose address object is active.

    Of each record the latest release counts. Of an object's active rows, and of a house's rows with
    the latest end date, so does the one of the latest release. A house without a postal code of its own
    gets the nearest one up its address.
    """
    folder = folder or new_store(spark, "house-register")
    registry = Registry(spark, root)
    addresses, houses = merged_records(registry)
    columns = ["parentguid", "aolevel", "shortname", "offname", "regioncode", "postalcode"]
    objects = (active_rows(addresses).groupBy("aoguid")
               .agg(F.max_by(F.struct(*columns), F.struct("release_id", "aoid")).alias("o")).select("aoguid", "o.*"))
    nodes = with_formatted(objects, registry.entries).drop("shortname", "offname")

    # NULL is the least end date in a struct's order.
    latest = F.max_by(F.struct("aoguid", "housenum", "buildnum", "strucnum", "postalcode"), F.struct("enddate", "release_id", "houseid"))
    houses = houses.filter("houseguid IS NOT NULL").groupBy("houseguid").agg(latest.alias("h")).select("houseguid", "h.*")
    own_code = F.when(F.col("postalcode") != "", F.col("postalcode"))
    register = houses.join(flat_addresses(nodes), "aoguid").select(
        "houseguid", "aoguid", "regioncode", *LEVELS.values(), house_label(F.col("housenum"), F.col("buildnum"), F.col("strucnum")).alias("label"),
        F.coalesce(own_code, "area_code").alias("postalcode"))
    write_partitioned(register, f"{folder}/register")
    return read_partitioned(spark, f"{folder}/register", register.schema, register.columns)


# Reference SQL (DuckDB): walks up from each house's object, one level of parents at a time.
FLAT_HOUSE_REGISTER_SQL = LOAD_STAGE_CTES.replace("WITH", "WITH RECURSIVE", 1) + f""",
merged AS (
  SELECT * FROM addr_stages WHERE stage = 'loaded' OR (stage = 'purged' AND wide_column IS NULL)
  QUALIFY row_number() OVER (PARTITION BY aoid ORDER BY release_id DESC) = 1),
objects AS (
  SELECT * FROM merged WHERE livestatus = 1 AND actstatus = 1
  QUALIFY row_number() OVER (PARTITION BY aoguid ORDER BY release_id DESC, aoid DESC) = 1),
dict AS (SELECT * FROM socrbase QUALIFY row_number() OVER (PARTITION BY scname ORDER BY recno) = 1),
named AS (
  SELECT o.aoguid, o.parentguid, o.aolevel, o.regioncode, o.postalcode,
    CASE WHEN o.shortname IN ('г', 'г.') THEN 'г ' || o.offname
         WHEN o.shortname IN ('ул', 'ул.') THEN 'ул ' || o.offname
         WHEN d.level IN (1, 2) THEN o.offname
         ELSE lower(d.socrname) || ' ' || o.offname END AS name
  FROM objects o LEFT JOIN dict d ON d.scname = o.shortname),
current_houses AS (
  SELECT * FROM (SELECT * FROM house_stages WHERE stage = 'loaded'
                 QUALIFY row_number() OVER (PARTITION BY houseid ORDER BY release_id DESC) = 1)
  WHERE houseguid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY houseguid ORDER BY
    CASE WHEN enddate = '1000-00-00' THEN DATE '1970-01-01' ELSE CAST(enddate AS DATE) END DESC NULLS LAST,
    release_id DESC, houseid DESC) = 1),
chain AS (
  SELECT h.houseguid, 0 AS depth, n.* FROM current_houses h JOIN named n ON n.aoguid = h.aoguid
  UNION ALL
  SELECT c.houseguid, c.depth + 1, n.* FROM chain c JOIN named n ON n.aoguid = c.parentguid WHERE c.depth < 40)
SELECT h.houseguid, h.aoguid, c.regioncode, c.* EXCLUDE (houseguid, regioncode, code), {HOUSE_LABEL_SQL_EXPR} AS label,
  coalesce(nullif(h.postalcode, ''), c.code) AS postalcode
FROM current_houses h JOIN (
  SELECT houseguid, max(regioncode) FILTER (depth = 0) AS regioncode,
    {", ".join(f"(list(name ORDER BY depth) FILTER (aolevel = {level}))[1] AS {name}" for level, name in LEVELS.items())},
    (list(postalcode ORDER BY depth) FILTER (postalcode <> ''))[1] AS code
  FROM chain GROUP BY houseguid) c ON c.houseguid = h.houseguid"""
