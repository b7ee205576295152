"""Stored, restartable jobs: the release sequence, search snapshots, refresh, export.

Plain Parquet tables have no transactions, so commits follow one pattern: data
is written to a fresh attempt folder, and a small ledger (or manifest) row
naming that folder is appended only after the data is complete.  Readers read
only folders that a ledger row names, so a stopped run leaves at most an
unreferenced folder behind, and a restart writes a new attempt instead of
touching anything another run wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import loading
from gazetteer.operators.common import stored
from gazetteer.operators.search_tables import ADDRESS_SEARCH_COLUMNS, HOUSE_SEARCH_COLUMNS, house_search_build
from gazetteer.plans.registry import Registry
from gazetteer.plans.registry_sql import REGISTRY_CTES
from gazetteer.plans.storage import read_stored, write_search_tables
from gazetteer.plans.versioned_index import VersionedIndex
from gazetteer.session import new_store
from gazetteer.sources.tables import read_raw, write_partitioned

LEDGER_COLUMNS = ["release_id", "kind", "version_date", "address_rows", "house_rows"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """Committed releases: one row per release, the first commit if repeated."""
    ledger = _read_or_none(spark, f"{folder}/ledger")
    if ledger is None:
        return None
    return ledger.groupBy("release_id").agg(
        F.min_by(F.struct(*[c for c in ledger.columns if c != "release_id"]), F.col("committed_at")).alias("e")
    ).select("release_id", "e.*")


def committed_table(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """The stored rows of ``table`` from committed releases only."""
    ledger = read_ledger(spark, folder)
    paths = [r[0] for r in ledger.select(f"{table}_path").collect()] if ledger is not None else []
    if not paths:
        return spark.createDataFrame([], schema)
    # Each committed folder is its own root (a release may have no rows at all).
    return loading.union_all([spark.read.schema(schema).parquet(p).select(*schema.fieldNames()) for p in paths])


def release_sequence_restart(spark: SparkSession, root: str, folder: str | None = None,
                             after_store: Callable[[int], None] | None = None) -> DataFrame:
    """Apply every release in order, exactly once, with a commit ledger.

    Release 1 loads as the full release of all regions, later ones append as
    deltas.  Rerunning with the same ``folder`` skips committed releases and
    ignores the uncommitted attempt of an interrupted one.  ``after_store`` is
    called after a release's rows are written and before its commit (used to
    simulate a stop).  Returns the ledger.
    """
    folder = folder or new_store(spark, "sequence")
    ledger = read_ledger(spark, folder)
    done = {r[0] for r in ledger.select("release_id").collect()} if ledger is not None else set()
    releases = read_raw(spark, root, "release_log").select("release_id", "kind", "version_date")
    pending = [r for r in releases.orderBy("release_id").collect() if r["release_id"] not in done]
    if pending:
        todo = [r["release_id"] for r in pending]
        classified = []
        for table, classify in (("addrobj", loading.classify_addresses), ("house", loading.classify_houses)):
            frame, path = classify(read_raw(spark, root, table).filter(F.col("release_id").isin(todo))), new_store(spark, "classified")
            write_partitioned(frame, path, by="release_id")  # so that each release reads its own rows alone
            classified.append(spark.read.schema(frame.schema).parquet(path))
        addresses, houses = classified
        loaded = {}
        for table, frame in (("addrobj", addresses), ("house", houses)):
            for row in (frame.filter(F.col("stage") == "loaded").groupBy("release_id").count().collect()):
                loaded[(table, row["release_id"])] = row["count"]
        for rel in pending:
            r = rel["release_id"]
            attempt = uuid.uuid4().hex[:12]
            a_path = f"{folder}/addrobj/release-{r}/attempt-{attempt}"
            h_path = f"{folder}/house/release-{r}/attempt-{attempt}"
            a_rows = loading.loaded_addresses(addresses.filter(F.col("release_id") == r))
            h_rows = loading.loaded_houses(houses.filter(F.col("release_id") == r))
            write_partitioned(a_rows, a_path)
            write_partitioned(h_rows, h_path)
            if after_store is not None:
                after_store(r)
            counts = [loaded.get(("addrobj", r), 0), loaded.get(("house", r), 0)]
            entry = spark.createDataFrame(
                [(r, rel["kind"], rel["version_date"], counts[0], counts[1], a_path, h_path)],
                "release_id bigint, kind string, version_date date, address_rows bigint, house_rows bigint, "
                "addrobj_path string, house_path string")
            entry.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/ledger")
    return read_ledger(spark, folder).select(*LEDGER_COLUMNS)


def _current_snapshot(spark: SparkSession, folder: str) -> str | None:
    manifest = _read_or_none(spark, f"{folder}/manifest")
    if manifest is None:
        return None
    return manifest.orderBy(F.desc("committed_at"), F.desc("snapshot")).first()["snapshot"]


def read_search_snapshot(spark: SparkSession, folder: str, address_schema,
                         house_schema) -> tuple[DataFrame, DataFrame] | None:
    """The current pair of stored search tables, or None before the first swap."""
    snap = _current_snapshot(spark, folder)
    if snap is None:
        return None
    return (read_stored(spark, f"{snap}/address_search", address_schema, ADDRESS_SEARCH_COLUMNS),
            read_stored(spark, f"{snap}/house_search", house_schema, HOUSE_SEARCH_COLUMNS))


def search_tables_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rebuild both search tables and swap them in together.

    Both tables go to a new snapshot folder; the manifest row that makes it
    current is written last, so readers see the old pair or the new pair.
    Returns row and NULL-text counts per table and region of the new pair.
    """
    folder = folder or new_store(spark, "search")
    reg = Registry(spark, root)
    snap = f"{folder}/snapshot-{uuid.uuid4().hex[:12]}"
    write_search_tables(reg.address_search, reg.house_search, snap)
    (spark.createDataFrame([(snap,)], "snapshot string").withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{folder}/manifest"))
    address_search, house_search = read_search_snapshot(
        spark, folder, reg.address_search.select(*ADDRESS_SEARCH_COLUMNS).schema,
        reg.house_search.select(*HOUSE_SEARCH_COLUMNS).schema)
    frames = [t.groupBy("regioncode").agg(F.count(F.lit(1)).alias("row_count"),
                                          F.count(F.when(F.col("search_name").isNull(), 1)).alias("null_name_count"))
              .withColumn("table_name", F.lit(name))
              for name, t in (("address_search", address_search), ("house_search", house_search))]
    return loading.union_all(frames).select("table_name", "regioncode", "row_count", "null_name_count")


def incremental_path_refresh(spark: SparkSession, root: str, release_id: int | None = None, folder: str | None = None) -> DataFrame:
    """The address search table after one more release, refreshed from the stored one of the release before.

    The stored chains of parents tell which objects the release affects; all others keep their rows.
    ``folder`` holds the table from run to run. Releases before ``release_id`` that it lacks are added first.
    """
    raw = Registry(spark, root)
    ids = [r[0] for r in raw.raw("release_log").select("release_id").orderBy("release_id").collect()]
    release_id = ids[-1] if release_id is None else release_id
    if release_id <= ids[0]:
        raise ValueError("the refresh applies a delta release, not the first one")
    registry = Registry(spark, root, addresses=stored(raw.addresses, "addresses"))
    index = VersionedIndex(spark, folder or new_store(spark, "refresh"))
    index.extend(registry.addresses, None, registry.entries, max(r for r in ids if r < release_id))
    index.extend(registry.addresses, None, registry.entries, release_id)
    return index.table("address_search", release_id)


def search_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write both search tables as gzipped JSON lines and return (table_name, aoguid, json).

    Keys keep the registry's order and NULL fields are written as null. House lines repeat their address, which fills
    most of an uncompressed file.
    """
    folder = new_store(spark, "export")
    reg = Registry(spark, root)
    doc = F.to_json(F.struct("search_name", "addr_strucs", "house_struc"), {"ignoreNullFields": "false"})
    # The lines are made twice, for the files and for the result, from tables that are built once.
    addresses, houses = stored(reg.address_search, "addresses"), stored(reg.distinct_houses, "houses")
    frames = []
    for name, table in (("address_search", addresses), ("house_search", house_search_build(addresses, houses))):
        rows = table.select(F.lit(name).alias("table_name"), "aoguid", doc.alias("json"))
        rows.select("json").write.mode("overwrite").text(f"{folder}/{name}", compression="gzip")
        frames.append(rows)
    return loading.union_all(frames)


# Reference SQL (DuckDB) for the jobs above; see gazetteer.plans.registry_sql.
RELEASE_SEQUENCE_RESTART_SQL = REGISTRY_CTES + """
SELECT r.release_id, r.kind, r.version_date,
  (SELECT count(*) FROM address_load a WHERE a.release_id = r.release_id) AS address_rows,
  (SELECT count(*) FROM house_load h WHERE h.release_id = r.release_id) AS house_rows
FROM release_log r"""

SEARCH_TABLES_REFRESH_SQL = REGISTRY_CTES + """
SELECT 'address_search' AS table_name, regioncode, count(*) AS row_count,
  count(*) FILTER (WHERE search_name IS NULL) AS null_name_count
FROM address_search GROUP BY regioncode
UNION ALL
SELECT 'house_search', regioncode, count(*), count(*) FILTER (WHERE search_name IS NULL)
FROM house_search GROUP BY regioncode"""

# With the default (last) release, the refreshed table is the full address search table.
INCREMENTAL_PATH_REFRESH_SQL = REGISTRY_CTES + """
SELECT search_name, addr_strucs, NULL::STRUCT(aoguid VARCHAR, housenum VARCHAR, buildnum VARCHAR,
       strucnum VARCHAR) AS house_struc, aoguid, regioncode, aolevel
FROM address_search"""
