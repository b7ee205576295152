"""Round trips through the DBF reader: encoding, blanks, deletion marks, splits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gazetteer.session import new_store
from gazetteer.sources.dbf import read_dbf
from tests.dbf_files import write_dbf

FIELDS = [("aoguid", "C", 36, 0), ("offname", "C", 120, 0), ("aolevel", "N", 2, 0),
          ("startdate", "D", 8, 0), ("counter", "N", 12, 0)]

# Made-up address records for the test, with the odd values a release can hold.
ROWS = [
    {"aoguid": "g-1", "offname": "Озёрный", "aolevel": 3, "startdate": "2021-05-14", "counter": 1},
    {"aoguid": "g-2", "offname": "ЁЛКИНО", "aolevel": 7, "startdate": "1000-00-00", "counter": 12345678901},
    {"aoguid": "g-3", "offname": None, "aolevel": None, "startdate": None, "counter": None},
    {"aoguid": "g-4", "offname": "  Двойной  пробел", "aolevel": 6, "startdate": "2024-01-08", "counter": 0},
]


def _folder(spark):
    path = new_store(spark, "dbf-test")
    os.makedirs(path, exist_ok=True)
    return path


def test_round_trip_skips_deleted_and_keeps_text(spark):
    folder = _folder(spark)
    write_dbf(f"{folder}/ADDROB01.DBF", FIELDS, ROWS, deleted=[False, False, False, True])
    rows = sorted(read_dbf(spark, f"{folder}/ADDROB01.DBF").collect(), key=lambda r: r["aoguid"])
    assert [r["aoguid"] for r in rows] == ["g-1", "g-2", "g-3"]
    assert rows[0]["offname"] == "Озёрный" and rows[1]["offname"] == "ЁЛКИНО"
    assert rows[1]["startdate"] == "1000-00-00"
    assert rows[1]["counter"] == 12345678901
    assert rows[2]["offname"] == "" and rows[2]["aolevel"] is None and rows[2]["startdate"] is None
    assert all(r["source_file"] == "ADDROB01.DBF" and r["is_deleted"] is False for r in rows)


def test_deleted_records_on_request(spark):
    folder = _folder(spark)
    write_dbf(f"{folder}/ADDROB01.DBF", FIELDS, ROWS, deleted=[False, False, False, True])
    rows = read_dbf(spark, f"{folder}/ADDROB01.DBF", include_deleted=True).collect()
    assert sorted(r["is_deleted"] for r in rows) == [False, False, False, True]
    assert [r["offname"] for r in rows if r["is_deleted"]] == ["  Двойной  пробел"]


def test_large_file_spans_partitions_and_empty_file_reads(spark):
    folder = _folder(spark)
    many = [{"aoguid": f"g-{i}", "offname": f"Улица {i}", "aolevel": 7, "startdate": "2020-01-01",
             "counter": i} for i in range(2_500)]
    write_dbf(f"{folder}/HOUSE50.DBF", FIELDS, many)
    write_dbf(f"{folder}/HOUSE86.DBF", FIELDS, [])
    df = read_dbf(spark, f"{folder}/HOUSE*.DBF", records_per_split=300)
    assert df.rdd.getNumPartitions() >= 9
    rows = df.collect()
    assert len(rows) == 2_500
    assert sorted(r["counter"] for r in rows) == list(range(2_500))
    assert {r["source_file"] for r in rows} == {"HOUSE50.DBF"}


def test_files_with_other_fields_are_read_by_their_own_headers(spark):
    folder = _folder(spark)
    write_dbf(f"{folder}/ADDROB01.DBF", FIELDS[:3], ROWS[:1])
    wider = [("note", "C", 5, 0), ("aolevel", "N", 12, 0), ("offname", "C", 60, 0), ("aoguid", "N", 4, 0)]
    write_dbf(f"{folder}/ADDROB02.DBF", wider, [{"note": "new", "aolevel": 12345678901, "offname": "Мира", "aoguid": 7}])
    df = read_dbf(spark, folder)
    assert dict(df.dtypes)["aolevel"] == "bigint" and dict(df.dtypes)["aoguid"] == "string"
    rows = {r["source_file"]: (r["aoguid"], r["offname"], r["aolevel"], r["note"]) for r in df.collect()}
    assert rows == {"ADDROB01.DBF": ("g-1", "Озёрный", 3, None), "ADDROB02.DBF": ("7", "Мира", 12345678901, "new")}


def test_filters_on_file_names_skip_files(spark):
    folder = _folder(spark)
    for region in ("01", "02", "77"):
        write_dbf(f"{folder}/ADDROB{region}.DBF", FIELDS, ROWS[:2])
    df = read_dbf(spark, folder)
    files = F.col("source_file")
    for condition, n in ((files == "ADDROB77.DBF", 1), (files.isin("ADDROB01.DBF", "ADDROB77.DBF"), 2), (files.startswith("ADDROB0"), 2),
                         (files.contains("B7"), 1), (files.endswith("2.DBF"), 1), (files == "HOUSE77.DBF", 0), (files != "ADDROB77.DBF", 3)):
        chosen = df.filter(condition & (F.col("aolevel") == 7))
        assert chosen.rdd.getNumPartitions() == max(n, 1)
        assert chosen.count() == (2 if n == 3 else n)
