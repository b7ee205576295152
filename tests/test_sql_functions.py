"""The SQL functions against the DataFrame jobs, and their limits."""

from __future__ import annotations

import os

import pytest

from gazetteer.plans import searching, sql_api
from gazetteer.plans.registry import Registry


@pytest.fixture(scope="module")
def root(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sql_api.sql_entry_points(spark, folder)
    return folder


@pytest.mark.parametrize("n", [0, 3, 1000, None])
def test_find_address_equals_the_dataframe_job(spark, root, n):
    got = spark.sql(f"SELECT position, search_name FROM find_address('%а%', {'NULL' if n is None else n})").collect()
    want = searching.find_address(spark, root, "%а%", n).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(((r["rank"], r["search_name"]) for r in want), key=lambda r: r[0])


def test_each_task_keeps_only_the_first_rows(spark, root):
    plan = spark.sql("SELECT * FROM find_address('%а%', 5)")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=5" in plan


def test_negative_limit_is_an_error(spark, root):
    with pytest.raises(Exception, match="row limit must not be negative"):
        spark.sql("SELECT * FROM find_address('%а%', -1)").collect()


def test_names_and_lines_of_objects(spark, root):
    row = spark.sql("SELECT concat_name('Мира', 'ул') AS street, concat_name('Мира', NULL) AS bare").first()
    assert (row["street"], row["bare"]) == ("ул Мира", None)
    known = Registry(spark, root).paths.select("seed_aoguid", "search_name").orderBy("seed_aoguid").limit(3).collect()
    for guid, line in known:
        assert spark.sql(f"SELECT aoguid_address('{guid}').search_name").first()[0] == line
    assert spark.sql("SELECT aoguid_address('no such object')").first()[0] is None
