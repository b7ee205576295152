"""Commit, restart, snapshot and refresh behaviour of the stored jobs."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gazetteer.operators.search import pattern_filter
from gazetteer.operators.search_tables import ADDRESS_SEARCH_COLUMNS
from gazetteer.plans import releases
from gazetteer.plans.registry import Registry
from gazetteer.session import new_store
from tests.compare import canonical


class Stop(RuntimeError):
    """Stands for a crash between storing a release and committing it."""


def _rows(df, columns):
    return Counter(tuple(canonical(r[c]) for c in columns) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_restart_applies_each_release_once(spark, small):
    folder = new_store(spark, "sequence-test")

    def stop_at_three(release_id):
        if release_id == 3:
            raise Stop()

    with pytest.raises(Stop):
        releases.release_sequence_restart(spark, small, folder=folder, after_store=stop_at_three)
    first = releases.read_ledger(spark, folder)
    assert sorted(r[0] for r in first.select("release_id").collect()) == [1, 2]

    ledger = releases.release_sequence_restart(spark, small, folder=folder)
    ids = [r[0] for r in ledger.select("release_id").collect()]
    assert sorted(ids) == list(range(1, 26))

    reg = Registry(spark, small)
    stored = releases.committed_table(spark, folder, "addrobj", reg.addresses.schema)
    cols = ["aoid", "release_id", "aoguid", "livestatus", "actstatus", "startdate"]
    assert _rows(stored, cols) == _rows(reg.addresses, cols)


def test_refresh_swaps_in_a_new_snapshot(spark, small):
    folder = new_store(spark, "refresh-test")
    first = releases.search_tables_refresh(spark, small, folder=folder)
    snap1 = releases._current_snapshot(spark, folder)
    second = releases.search_tables_refresh(spark, small, folder=folder)
    snap2 = releases._current_snapshot(spark, folder)
    assert snap1 != snap2
    cols = ["table_name", "regioncode", "row_count", "null_name_count"]
    assert _rows(first, cols) == _rows(second, cols)
    assert all(len(r["regioncode"]) == 2 for r in first.collect())


@pytest.mark.parametrize("release_id", [2, 25])
def test_incremental_refresh_equals_full_rebuild(spark, small, release_id):
    reg = Registry(spark, small)
    refreshed = releases.incremental_path_refresh(spark, small, release_id=release_id)
    full = Registry(spark, small, addresses=reg.addresses.filter(F.col("release_id") <= release_id)).address_search
    assert _rows(refreshed, ADDRESS_SEARCH_COLUMNS) == _rows(full, ADDRESS_SEARCH_COLUMNS)


def test_json_export_keeps_key_order_and_nulls(spark, small):
    out = releases.search_json_export(spark, small).collect()
    assert out
    for row in out[:200]:
        doc = json.loads(row["json"])
        assert list(doc) == ["search_name", "addr_strucs", "house_struc"]
        assert " " not in row["json"].replace(doc["search_name"] or "", "")[:2]
        for part in doc["addr_strucs"]:
            assert list(part) == ["aolevel", "aoguid", "shortname", "offname", "regioncode"]
            assert isinstance(part["aolevel"], (int, type(None)))
        if row["table_name"] == "address_search":
            assert doc["house_struc"] is None
        else:
            assert list(doc["house_struc"]) == ["aoguid", "housenum", "buildnum", "strucnum"]


def test_json_files_are_compressed_lines_of_the_result(spark, small, monkeypatch):
    folder = new_store(spark, "export-test")
    monkeypatch.setattr(releases, "new_store", lambda spark, name: folder)
    out = releases.search_json_export(spark, small).collect()
    for table in ("address_search", "house_search"):
        lines = Counter(r["json"] for r in out if r["table_name"] == table)
        assert Counter(r["value"] for r in spark.read.text(f"{folder}/{table}").collect()) == lines
        size = sum(os.path.getsize(f"{folder}/{table}/{name}") for name in os.listdir(f"{folder}/{table}"))
        assert size < sum(len(line.encode()) * n for line, n in lines.items()) / 3
