"""Load jobs: storing the registry tables and reporting on what the loads do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.functions.dates import date_class, repaired_date
from gazetteer.functions.files import ADDRESS_PREFIX, HOUSE_PREFIX, file_kind, file_region, region_after
from gazetteer.operators import loading
from gazetteer.plans.registry import Registry
from gazetteer.plans.registry_sql import LOAD_STAGE_CTES, REGISTRY_CTES, STAGE_COUNTS_SQL
from gazetteer.plans.stored_loads import store_load
from gazetteer.schemas import (ADDRESS_COLUMNS, ADDRESS_QUARANTINE_WIDTHS, DATE_COLUMNS, HOUSE_COLUMNS,
                               TEXT_WIDTHS)
from gazetteer.session import new_store
from gazetteer.sources.tables import read_partitioned, read_raw, write_partitioned

REPORT_COUNTS = ["rows_read", "rows_deleted", "rows_rejected", "rows_purged", "rows_quarantined",
                 "rows_loaded"]


def _store_addresses(reg: Registry, folder: str) -> DataFrame:
    loaded = reg.addresses
    write_partitioned(loaded, f"{folder}/addrobj")
    (loading.quarantine_rows(reg.classified_addresses, "addrobj", "aoid")
     .write.mode("overwrite").parquet(f"{folder}/quarantine/addrobj"))
    (loading.rejected_address_files(reg.raw("addrobj"))
     .write.mode("overwrite").parquet(f"{folder}/rejected_files"))
    return read_partitioned(reg.spark, f"{folder}/addrobj", loaded.schema, loading.ADDRESS_LOAD_COLUMNS)


def _store_houses(reg: Registry, folder: str) -> DataFrame:
    loaded = reg.houses
    write_partitioned(loaded, f"{folder}/house")
    (loading.quarantine_rows(reg.classified_houses, "house", "houseid")
     .write.mode("overwrite").parquet(f"{folder}/quarantine/house"))
    return read_partitioned(reg.spark, f"{folder}/house", loaded.schema, loading.HOUSE_LOAD_COLUMNS)


def address_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every address record of all releases; returns the stored table.

    Also stores the quarantined rows with their offending column and the
    list of refused files next to the table.
    """
    return _store_addresses(Registry(spark, root), new_store(spark, "registry"))


def house_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every house record of all releases; returns the stored table."""
    return _store_houses(Registry(spark, root), new_store(spark, "registry"))


def abbreviation_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the dictionary with its file order; returns the stored table."""
    folder = new_store(spark, "registry")
    Registry(spark, root).dictionary.write.mode("overwrite").parquet(f"{folder}/socrbase")
    return spark.read.parquet(f"{folder}/socrbase")


def load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every refused non-deleted record other than purged ones, with the reason."""
    reg = Registry(spark, root)
    rows = loading.union_all([
        loading.quarantine_rows(reg.classified_addresses, "addrobj", "aoid"),
        loading.quarantine_rows(reg.classified_houses, "house", "houseid")])
    path = f"{new_store(spark, 'registry')}/quarantine"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def invalid_date_repair(spark: SparkSession, root: str) -> DataFrame:
    """Typed dates of every non-deleted record, placeholder repaired."""
    frames = []
    for table, id_col in (("addrobj", "aoid"), ("house", "houseid")):
        raw = read_raw(spark, root, table).filter(~F.col("is_deleted"))
        frames.append(raw.select(F.lit(table).alias("table_name"), "release_id",
                                 F.col(id_col).alias("record_id"),
                                 *[repaired_date(F.col(c), c).alias(c) for c in DATE_COLUMNS])
                      .dropDuplicates(["table_name", "release_id", "record_id"]))
    return loading.union_all(frames)


def stale_row_purge(spark: SparkSession, root: str) -> DataFrame:
    """Whether the load keeps each address record."""
    raw = read_raw(spark, root, "addrobj").filter(~F.col("is_deleted"))
    return (raw.select("release_id", "aoid", "livestatus", "actstatus",
                       (~loading.purged(F.col("livestatus"), F.col("actstatus"))).alias("kept"))
            .dropDuplicates(["release_id", "aoid"]))


def active_filter(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and active row counts per object."""
    addresses = Registry(spark, root).addresses
    return addresses.groupBy("aoguid").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(loading.active(F.col("livestatus"), F.col("actstatus")), 1)).alias("active_rows"))


def house_region_tag(spark: SparkSession, root: str) -> DataFrame:
    """The region of each house record, read from its file name."""
    raw = read_raw(spark, root, "house").filter(~F.col("is_deleted"))
    return (raw.select("release_id", "houseid", "source_file",
                       region_after("source_file", HOUSE_PREFIX).alias("regioncode"))
            .dropDuplicates(["release_id", "houseid"]))


def region_union(spark: SparkSession, root: str) -> DataFrame:
    """The per-file check before regional files join the combined tables."""
    frames = []
    for table, prefix in (("addrobj", ADDRESS_PREFIX), ("house", HOUSE_PREFIX)):
        raw = read_raw(spark, root, table)
        region = region_after("source_file", prefix)
        live = ~F.col("is_deleted")
        foreign = (live & loading.foreign_row(F.col("regioncode"), region)) if table == "addrobj" else F.lit(False)
        frames.append(raw.groupBy("release_id", "source_file").agg(
            F.first(region).alias("file_region"),
            F.count(F.when(live, 1)).alias("rows"),
            F.count(F.when(foreign, 1)).alias("foreign_rows")))
    return loading.union_all(frames).withColumn("accepted", F.col("foreign_rows") == 0)


def date_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many raw date values are valid, NULL, placeholder or other."""
    classes = ["null", "placeholder", "valid", "other"]
    frames = []
    for table in ("addrobj", "house"):
        raw = read_raw(spark, root, table).filter(~F.col("is_deleted"))
        aggs = []
        for c in DATE_COLUMNS:
            cls = date_class(F.col(c))
            aggs.append(F.struct(F.lit(c).alias("column_name"),
                                 F.count(F.lit(1)).alias("rows_total"),
                                 *[F.count(F.when(cls == k, 1)).alias(f"rows_{k}") for k in classes]))
        # One pass over the table, then three rows out of the single result row.
        frames.append(raw.agg(F.array(*aggs).alias("a"))
                      .select(F.lit(table).alias("table_name"), F.explode("a").alias("s"))
                      .select("table_name", "s.*"))
    return loading.union_all(frames)


def field_width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their column's declared width."""
    frames = []
    for table, columns in (("addrobj", ADDRESS_COLUMNS), ("house", HOUSE_COLUMNS)):
        raw = read_raw(spark, root, table).filter(~F.col("is_deleted"))
        cols = [c for c in columns if c in TEXT_WIDTHS]
        if table == "addrobj":
            cols = cols + [c for c in ("regioncode",) if c not in cols]
        aggs = []
        for c in cols:
            too_long = F.length(F.col(c)) > TEXT_WIDTHS[c]
            aggs.append(F.struct(F.lit(c).alias("column_name"),
                                 F.count(F.when(too_long, 1)).alias("violating_rows"),
                                 F.max(F.when(too_long, F.length(F.col(c)))).alias("max_length")))
        frames.append(raw.agg(F.array(*aggs).alias("a"))
                      .select(F.lit(table).alias("table_name"), F.explode("a").alias("s"))
                      .select("table_name", "s.*").filter(F.col("violating_rows") > 0))
    return loading.union_all(frames)


def _files(spark: SparkSession, root: str) -> DataFrame:
    return loading.union_all([
        read_raw(spark, root, t).groupBy("release_id", "source_file").agg(F.count(F.lit(1)).alias("records"))
        for t in ("addrobj", "house")])


def region_file_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every release file with its kind, region and release kind."""
    named = F.upper(F.col("source_file")).rlike(r"^(ADDROB|HOUSE).*\.DBF$")
    files = _files(spark, root).groupBy("release_id", "source_file").agg(F.sum("records").alias("records"))
    releases = read_raw(spark, root, "release_log").select("release_id", F.col("kind").alias("release_kind"))
    return (files.join(releases, "release_id", "left")
            .select("release_id", "source_file",
                    F.when(named, file_kind(F.col("source_file"))).alias("kind"),
                    F.when(named, file_region(F.col("source_file"))).alias("regioncode"),
                    "release_kind"))


def archive_region_extract(spark: SparkSession, root: str, regions: list[str] | None = None) -> DataFrame:
    """Address and house files of the chosen regions, with their record counts."""
    files = _files(spark, root)
    kind = file_kind(F.col("source_file"))
    out = files.select("release_id", "source_file", kind.alias("kind"),
                       file_region(F.col("source_file")).alias("regioncode"), "records"
                       ).filter(F.col("kind").isNotNull())
    if regions is not None:
        out = out.filter(F.col("regioncode").isin(*regions)) if regions else out.limit(0)
    return out


def _report(classified: DataFrame, table: str, keys: list[str]) -> DataFrame:
    return (loading.stage_report(classified, keys)
            .withColumn("table_name", F.lit(table))
            .withColumnRenamed("file_region", "regioncode"))


def _of_regions(raw: DataFrame, prefix: str, regions: list[str] | None) -> DataFrame:
    return raw if regions is None else raw.filter(region_after("source_file", prefix).isin(regions))


def _store_releases(spark: SparkSession, root: str, folder: str, regions: list[str] | None, full: bool):
    """Load the full release, or all deltas at once, as one stored load; returns the classified records."""
    chosen = F.col("release_id") == 1 if full else F.col("release_id") >= 2
    addresses, houses = (
        classify(_of_regions(read_raw(spark, root, table).filter(chosen), prefix, regions)).checkpoint(eager=True)
        for classify, table, prefix in ((loading.classify_addresses, "addrobj", ADDRESS_PREFIX),
                                        (loading.classify_houses, "house", HOUSE_PREFIX)))
    releases = [1] if full else [r[0] for r in read_raw(spark, root, "release_log").filter(chosen).select("release_id").collect()]
    store_load(folder, addresses, houses, loading.abbreviation_load(read_raw(spark, root, "socrbase")), releases, full, regions)
    return addresses, houses


def full_release_load(spark: SparkSession, root: str, regions: list[str] | None = None,
                      folder: str | None = None) -> DataFrame:
    """Load the full release of the chosen regions; returns the load report.

    Stores the dictionary and the address and house tables under ``folder``
    (a new one by default). The loaded regions are replaced, also by nothing;
    others stay. ``stored_loads.stored_rows`` reads the tables.
    """
    addresses, houses = _store_releases(spark, root, folder or new_store(spark, "registry"), regions, full=True)
    report = loading.union_all([_report(addresses, "addrobj", ["file_region"]),
                                _report(houses, "house", ["file_region"])])
    return report.select("table_name", "regioncode", *REPORT_COUNTS)


def delta_release_append(spark: SparkSession, root: str, folder: str | None = None,
                         regions: list[str] | None = None) -> DataFrame:
    """Append every delta release of the chosen regions to the stored full release.

    ``folder`` holds the tables of :func:`full_release_load`; without one the
    full release is loaded first. Returns the per-release load report. Nothing
    is merged: a retired record and the record that retires it both stay stored.
    """
    if folder is None:
        folder = new_store(spark, "registry")
        _store_releases(spark, root, folder, regions, full=True)
    addresses, houses = _store_releases(spark, root, folder, regions, full=False)
    report = loading.union_all([_report(addresses, "addrobj", ["release_id", "file_region"]),
                                _report(houses, "house", ["release_id", "file_region"])])
    return report.select("release_id", "table_name", "regioncode", *REPORT_COUNTS)


def merged_records(reg: Registry) -> tuple[DataFrame, DataFrame]:
    """The latest record of each aoid and of each houseid.

    The winner per key is a ``max_by`` aggregate, so keys merge with partial
    aggregation and no window over a whole table.
    """
    addr = reg.classified_addresses
    # The purge is deferred until after the merge; every other rule still applies.
    deferred = (F.col("stage") == "purged") & loading.first_too_wide(ADDRESS_QUARANTINE_WIDTHS).isNull()
    candidates = loading.typed(addr.filter((F.col("stage") == "loaded") | deferred),
                               loading.ADDRESS_LOAD_COLUMNS)
    cols = [c for c in candidates.columns if c != "aoid"]
    winners = (candidates.groupBy("aoid")
               .agg(F.max_by(F.struct(*cols), F.col("release_id")).alias("w"))
               .select("aoid", "w.*")
               .filter(~loading.purged(F.col("livestatus"), F.col("actstatus"))))
    houses = reg.houses
    hcols = [c for c in houses.columns if c != "houseid"]
    house_winners = (houses.groupBy("houseid")
                     .agg(F.max_by(F.struct(*hcols), F.col("release_id")).alias("w"))
                     .select("houseid", "w.*"))
    return winners, house_winners


def release_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Keep one current record per aoid (and per houseid), latest release winning.

    Both merged tables are stored; the address table is returned.
    """
    folder = new_store(spark, "merged")
    winners, house_winners = merged_records(Registry(spark, root))
    write_partitioned(winners.select(*loading.ADDRESS_LOAD_COLUMNS), f"{folder}/addrobj")
    write_partitioned(house_winners.select(*loading.HOUSE_LOAD_COLUMNS), f"{folder}/house")
    stored = read_partitioned(spark, f"{folder}/addrobj", winners.select(*loading.ADDRESS_LOAD_COLUMNS).schema,
                              loading.ADDRESS_LOAD_COLUMNS)
    return stored.select("aoid", "aoguid", "release_id", "livestatus", "actstatus", "aolevel",
                         "shortname", "offname", "parentguid", "regioncode")


# Reference SQL (DuckDB) for the jobs above; see gazetteer.plans.registry_sql.
ADDRESS_LOAD_SQL = REGISTRY_CTES + "SELECT * FROM address_load"
HOUSE_LOAD_SQL = REGISTRY_CTES + "SELECT * FROM house_load"
ABBREVIATION_LOAD_SQL = "SELECT CAST(recno AS BIGINT) AS seq, level, scname, socrname FROM socrbase"

STALE_ROW_PURGE_SQL = """
SELECT DISTINCT release_id, aoid, livestatus, actstatus,
  NOT (livestatus IS NOT NULL AND actstatus IS NOT NULL AND livestatus <> 1 AND actstatus <> 1) AS kept
FROM addrobj WHERE NOT is_deleted"""

ACTIVE_FILTER_SQL = REGISTRY_CTES + """
SELECT aoguid, count(*) AS total_rows,
  count(*) FILTER (WHERE livestatus = 1 AND actstatus = 1) AS active_rows
FROM address_load GROUP BY aoguid"""

HOUSE_REGION_TAG_SQL = """
SELECT DISTINCT release_id, houseid, source_file, substr(source_file, 6, 2) AS regioncode
FROM house WHERE NOT is_deleted"""

REGION_UNION_SQL = """
SELECT release_id, source_file, substr(source_file, 7, 2) AS file_region,
  count(*) FILTER (WHERE NOT is_deleted) AS rows,
  count(*) FILTER (WHERE NOT is_deleted AND (regioncode IS NULL OR regioncode <> substr(source_file, 7, 2)))
    AS foreign_rows,
  count(*) FILTER (WHERE NOT is_deleted AND (regioncode IS NULL OR regioncode <> substr(source_file, 7, 2))) = 0
    AS accepted
FROM addrobj GROUP BY release_id, source_file
UNION ALL
SELECT release_id, source_file, substr(source_file, 6, 2), count(*) FILTER (WHERE NOT is_deleted), 0, true
FROM house GROUP BY release_id, source_file"""


def _date_audit_sql() -> str:
    parts = []
    for table in ("addrobj", "house"):
        for c in DATE_COLUMNS:
            parts.append(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows_total,
  count(*) FILTER (WHERE {c} IS NULL) AS rows_null,
  count(*) FILTER (WHERE {c} = '1000-00-00') AS rows_placeholder,
  count(*) FILTER (WHERE {c} <> '1000-00-00' AND regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND TRY_CAST({c} AS DATE) IS NOT NULL) AS rows_valid,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '1000-00-00'
                   AND NOT (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND TRY_CAST({c} AS DATE) IS NOT NULL)) AS rows_other
FROM {table} WHERE NOT is_deleted""")
    return "\nUNION ALL".join(parts)


DATE_REPAIR_AUDIT_SQL = _date_audit_sql()


def _width_sql() -> str:
    parts = []
    for table, columns in (("addrobj", ADDRESS_COLUMNS), ("house", HOUSE_COLUMNS)):
        for c in columns:
            if c in TEXT_WIDTHS:
                w = TEXT_WIDTHS[c]
                parts.append(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS violating_rows,
  CAST(max(length({c})) AS INTEGER) AS max_length
FROM {table} WHERE NOT is_deleted AND length({c}) > {w} HAVING count(*) > 0""")
    return "\nUNION ALL".join(parts)


FIELD_WIDTH_VIOLATIONS_SQL = _width_sql()

INVALID_DATE_REPAIR_SQL = """
SELECT DISTINCT table_name, release_id, record_id,
  CASE WHEN startdate = '1000-00-00' THEN DATE '1970-01-01' ELSE CAST(startdate AS DATE) END AS startdate,
  CASE WHEN enddate = '1000-00-00' THEN DATE '1970-01-01' ELSE CAST(enddate AS DATE) END AS enddate,
  CASE WHEN updatedate = '1000-00-00' THEN DATE '1970-01-01' ELSE CAST(updatedate AS DATE) END AS updatedate
FROM (SELECT 'addrobj' AS table_name, release_id, aoid AS record_id, startdate, enddate, updatedate
      FROM addrobj WHERE NOT is_deleted
      UNION ALL
      SELECT 'house', release_id, houseid, startdate, enddate, updatedate FROM house WHERE NOT is_deleted)"""

LOAD_QUARANTINE_SQL = LOAD_STAGE_CTES + """
SELECT 'addrobj' AS table_name, release_id, source_file, aoid AS record_id,
  CASE WHEN stage = 'rejected' AND (regioncode IS NULL OR regioncode <> file_region) THEN 'foreign_region'
       WHEN stage = 'rejected' THEN 'rejected_file' ELSE 'too_wide' END AS reason,
  CASE WHEN stage = 'quarantined' THEN wide_column END AS column_name
FROM addr_stages WHERE stage IN ('rejected', 'quarantined')
UNION ALL
SELECT 'house', release_id, source_file, houseid, 'too_wide', wide_column
FROM house_stages WHERE stage = 'quarantined'"""

REGION_FILE_DISCOVERY_SQL = """
SELECT f.release_id, f.source_file,
  CASE WHEN regexp_full_match(upper(f.source_file), 'ADDROB.*\\.DBF') THEN 'address'
       WHEN regexp_full_match(upper(f.source_file), 'HOUSE.*\\.DBF') THEN 'house' END AS kind,
  CASE WHEN regexp_full_match(upper(f.source_file), 'ADDROB.*\\.DBF') THEN substr(f.source_file, 7, 2)
       WHEN regexp_full_match(upper(f.source_file), 'HOUSE.*\\.DBF') THEN substr(f.source_file, 6, 2) END
    AS regioncode,
  r.kind AS release_kind
FROM (SELECT DISTINCT release_id, source_file FROM addrobj
      UNION SELECT DISTINCT release_id, source_file FROM house) f
LEFT JOIN release_log r ON r.release_id = f.release_id"""

ARCHIVE_REGION_EXTRACT_SQL = """
SELECT release_id, source_file, 'address' AS kind, substr(source_file, 7, 2) AS regioncode, count(*) AS records
FROM addrobj WHERE upper(source_file) LIKE 'ADDROB%' GROUP BY release_id, source_file
UNION ALL
SELECT release_id, source_file, 'house', substr(source_file, 6, 2), count(*)
FROM house WHERE upper(source_file) LIKE 'HOUSE%' GROUP BY release_id, source_file"""

FULL_RELEASE_LOAD_SQL = LOAD_STAGE_CTES.replace("FROM addrobj", "FROM (SELECT * FROM addrobj WHERE release_id = 1)").replace(
    "FROM house h", "FROM (SELECT * FROM house WHERE release_id = 1) h") + f"""
SELECT 'addrobj' AS table_name, file_region AS regioncode, {STAGE_COUNTS_SQL}
FROM addr_stages GROUP BY file_region
UNION ALL
SELECT 'house', file_region, {STAGE_COUNTS_SQL} FROM house_stages GROUP BY file_region"""

DELTA_RELEASE_APPEND_SQL = LOAD_STAGE_CTES + f"""
SELECT release_id, 'addrobj' AS table_name, file_region AS regioncode, {STAGE_COUNTS_SQL}
FROM addr_stages WHERE release_id >= 2 GROUP BY release_id, file_region
UNION ALL
SELECT release_id, 'house', file_region, {STAGE_COUNTS_SQL}
FROM house_stages WHERE release_id >= 2 GROUP BY release_id, file_region"""

RELEASE_UPSERT_MERGE_SQL = LOAD_STAGE_CTES + """
SELECT aoid, aoguid, release_id, livestatus, actstatus, aolevel, shortname, offname, parentguid, regioncode
FROM (SELECT *, row_number() OVER (PARTITION BY aoid ORDER BY release_id DESC) AS rn
      FROM addr_stages
      WHERE stage = 'loaded' OR (stage = 'purged' AND wide_column IS NULL))
WHERE rn = 1
  AND NOT (livestatus IS NOT NULL AND actstatus IS NOT NULL AND livestatus <> 1 AND actstatus <> 1)"""
