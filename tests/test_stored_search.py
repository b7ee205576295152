"""Searches of a registry that was set up from published files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gazetteer.operators.search import find_address
from gazetteer.plans.storage import open_search_tables
from gazetteer.plans.stored_search import StoredSearch
from gazetteer.session import new_store
from tests.compare import diff, spark_rows

SEARCHES = [("%ул мира%", 10), ("%УЛ МИРА%", 10), ("%", 3), ("%а_о%", 500), ("%д 1_", None), ("%ская%", 0), ("%я", None), ("_%о_а%", 40)]
EMPTY = [(None, 5), ("%а%", -1), ("%мира\\", 5), ("нет такого", None)]


@pytest.fixture(scope="module")
def files(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "release_files.parquet"))


@pytest.fixture(scope="module")
def single(spark, files):
    """A registry that got its releases one by one."""
    search = StoredSearch(spark, new_store(spark, "single"))
    for release in [r[0] for r in files.select("release_no").distinct().orderBy("release_no").collect()]:
        search.load(files.filter(F.col("release_no") == release))
    return search


def test_answers_equal_a_scan_of_the_stored_tables(spark, single):
    found = StoredSearch(spark, single.folder).find(spark.createDataFrame(SEARCHES * 2 + EMPTY, "pattern string, n int"))
    _, got = spark_rows(found)
    tables, want = open_search_tables(spark, single.edition()), None
    for pattern, n in SEARCHES:
        rows = find_address(*tables, pattern, n).select(F.lit(pattern).alias("pattern"), F.lit(n).cast("int").alias("n"), "*")
        want = rows if want is None else want.unionByName(rows)
    _, want = spark_rows(want)
    assert len(want) > 100 and got == want, diff(got, want)


def test_releases_loaded_together_give_the_same_answers(spark, files, single):
    together = StoredSearch(spark, new_store(spark, "together"))
    together.load(files)
    log = spark.createDataFrame(SEARCHES, "pattern string, n int")
    assert spark_rows(together.find(log)) == spark_rows(single.find(log))
