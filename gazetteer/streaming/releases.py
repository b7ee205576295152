"""Streaming ingest of address and house records, release by release.

Records of one file may arrive over several micro-batches, yet an address
file is refused whole when any of its rows belongs to another region.  So
records are first staged (exactly once per micro-batch), and a release is
applied only when it is complete: when records of a later release have
arrived, or when the input ends.  Applying a release writes its loaded rows to
a fresh folder and then a ledger row that names the batches it was built
from. When more records of applied releases arrive, these are built again from
all their batches, together and once, when the input ends; the newest ledger
row counts. So a stop at any point, even in the middle of a release, neither
repeats nor loses a record.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators import loading
from gazetteer.plans.registry_sql import REGISTRY_CTES
from gazetteer.session import new_store
from gazetteer.sources.tables import write_partitioned
from gazetteer.streaming.requests import BATCH_BYTES, table_files
from gazetteer.streaming.sink import BatchLog

_TABLES = {
    "addrobj": (loading.classify_addresses, loading.loaded_addresses),
    "house": (loading.classify_houses, loading.loaded_houses),
}


class ReleaseIngest:
    """Staged records and applied releases of one table under a folder."""

    def __init__(self, spark: SparkSession, folder: str, table: str, raw_schema):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.raw_schema = raw_schema
        self.stage = BatchLog(spark, f"{folder}/stage/{table}")

    def ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/ledger/{self.table}")
        except AnalysisException:
            return None

    def newest(self) -> dict[int, tuple[str, list[int]]]:
        """Folder and batches of the newest commit of each applied release."""
        led = self.ledger()
        if led is None:
            return {}
        newest = led.groupBy("release_id").agg(F.max_by(F.struct("path", "batches"), F.struct(F.size("batches"), "committed_at")).alias("last"))
        return {r["release_id"]: (r["last"]["path"], r["last"]["batches"]) for r in newest.collect()}

    def stage_batch(self, batch: DataFrame, batch_id: int) -> None:
        releases = batch.select("release_id").distinct().withColumn("batch", F.lit(batch_id).cast("bigint"))
        self.stage.write(batch_id, {"rows": batch, "releases": releases})
        self.apply(final=False)

    def apply(self, final: bool) -> None:
        """Apply, in one job, every complete release that has batches not applied yet.

        While records arrive, only releases without any applied records count; ``final`` also takes
        the last release and applied ones that got more. Only the list of releases per batch is
        read to find them; their own records are then read through the filter on release_id.
        """
        marks = self.stage.read("releases", "release_id bigint, batch bigint")
        seen = {r[0]: sorted(r[1]) for r in marks.groupBy("release_id").agg(F.collect_set("batch")).collect()}
        done = self.newest()
        waiting = ([r for r in sorted(seen) if r not in done or done[r][1] != seen[r]] if final
                   else [r for r in sorted(seen)[:-1] if r not in done])
        if not waiting:
            return
        classify, loaded = _TABLES[self.table]
        rows = loaded(classify(self.stage.read("rows", self.raw_schema).filter(F.col("release_id").isin(waiting))))
        path = f"{self.folder}/{self.table}/attempt-{uuid.uuid4().hex[:12]}"
        write_partitioned(rows, path)
        (self.spark.createDataFrame([(r, path, seen[r]) for r in waiting], "release_id bigint, path string, batches array<bigint>")
         .coalesce(1).withColumn("committed_at", F.current_timestamp())
         .write.mode("append").parquet(f"{self.folder}/ledger/{self.table}"))

    def stored(self, schema) -> DataFrame:
        """Loaded rows of every applied release (its newest commit)."""
        releases = {}
        for release, (path, _) in self.newest().items():
            releases.setdefault(path, []).append(release)
        frames = [self.spark.read.schema(schema).parquet(path).filter(F.col("release_id").isin(of)).select(*schema.fieldNames())
                  for path, of in releases.items()]
        return loading.union_all(frames) if frames else self.spark.createDataFrame([], schema)


def release_stream_ingest(spark: SparkSession, root: str, folder: str | None = None,
                          sources: dict[str, str] | None = None) -> DataFrame:
    """Ingest both record streams and report loaded rows per table and region.

    ``sources`` maps 'addrobj' and 'house' to folders (or path patterns) that
    record files land in; by default the tables under ``root``.
    """
    folder = folder or new_store(spark, "release-stream")
    sources = sources or {t: table_files(root, t) for t in _TABLES}
    frames = []
    for table, source in sources.items():
        raw_schema = spark.read.parquet(source).schema
        ingest = ReleaseIngest(spark, folder, table, raw_schema)
        query = (spark.readStream.schema(raw_schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
                 .writeStream.option("checkpointLocation", f"{folder}/_checkpoint/{table}")
                 .foreachBatch(ingest.stage_batch).trigger(availableNow=True).start())
        query.awaitTermination()
        ingest.apply(final=True)
        classify, loaded = _TABLES[table]
        schema = loaded(classify(spark.createDataFrame([], raw_schema))).schema
        frames.append(ingest.stored(schema).groupBy("regioncode").agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .withColumn("table_name", F.lit(table)))
    return loading.union_all(frames).select("table_name", "regioncode", "rows_loaded")


# Reference SQL (DuckDB): loaded rows per table and region.
RELEASE_STREAM_INGEST_SQL = REGISTRY_CTES + """
SELECT 'addrobj' AS table_name, regioncode, count(*) AS rows_loaded FROM address_load GROUP BY regioncode
UNION ALL
SELECT 'house', regioncode, count(*) FROM house_load GROUP BY regioncode"""
