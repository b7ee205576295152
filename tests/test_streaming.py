"""Streaming jobs: several micro-batches, a stop and a restart from the checkpoint."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from gazetteer.operators import loading
from gazetteer.session import new_store
from gazetteer.streaming import releases as release_stream
from tests.compare import canonical


def _land(spark, rows, folder, chunks):
    """Write the log in arrival order as ``chunks`` files, like a landing folder."""
    # One window over a test-sized log, to cut it into arrival-ordered files.
    ordered = rows.withColumn("_n", F.row_number().over(Window.orderBy("received_at", "request_id")))
    total = ordered.count()
    size = total // chunks + 1
    paths = []
    for i in range(chunks):
        part = ordered.filter((F.col("_n") > i * size) & (F.col("_n") <= (i + 1) * size)).drop("_n")
        path = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _link(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(folder, os.path.basename(p) + "-" + name)
                if not os.path.exists(target):
                    os.symlink(os.path.join(p, name), target)


def _windows(df):
    return Counter(tuple(canonical(r[c]) for c in ("window_start", "requests", "late_requests"))
                   for r in df.collect())


def test_releases_that_get_more_records_are_built_again_once(spark, data_dir):
    work = new_store(spark, "ingest-test")
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "house.parquet"))
    ingest = release_stream.ReleaseIngest(spark, work, "house", raw.schema)
    for i in range(3):
        ingest.stage_batch(raw.filter(F.pmod(F.xxhash64("houseid"), F.lit(3)) == i), i)
    ingest.apply(final=True)
    loaded = loading.house_load(raw)
    assert ingest.stored(loaded.schema).exceptAll(loaded).isEmpty() and loaded.exceptAll(ingest.stored(loaded.schema)).isEmpty()
    assert spark.read.parquet(f"{work}/ledger/house").select("path").distinct().count() <= 3
