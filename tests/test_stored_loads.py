"""Loads that are stored one by one: release files to search tables, replaced regions, repeated deltas."""

from __future__ import annotations

import os
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gazetteer.operators.loading import ADDRESS_LOAD_COLUMNS, HOUSE_LOAD_COLUMNS
from gazetteer.plans import loads, resolution
from gazetteer.plans.registry import Registry
from gazetteer.plans.release_files import dbf_release_roundtrip, load_release_files, release_files_to_search
from gazetteer.plans.stored_loads import stored_rows
from gazetteer.session import new_store
from gazetteer.sources.release_files import file_records
from tests.compare import canonical, diff, duckdb_rows, spark_rows


def plain_records(content: bytes):
    """Every record of a DBF file, read field by field."""
    n, start, width = struct.unpack("<IHH", content[4:12])
    fields, at = [], 32
    while content[at] != 0x0D:
        fields.append((content[at:at + 11].split(b"\0")[0].decode().lower(), chr(content[at + 11]), content[at + 16]))
        at += 32
    for i in range(n):
        at = start + i * width
        record = {"is_deleted": content[at:at + 1] == b"*"}
        at += 1
        for name, kind, size in fields:
            text = content[at:at + size].decode("cp866")
            at += size
            if kind == "C":
                record[name] = text.rstrip(" ")
            elif not text.strip():
                record[name] = None
            else:
                record[name] = int(text) if kind == "N" else f"{text[:4]}-{text[4:6]}-{text[6:]}"
        yield record


def write_raw_tables(data_dir: str, scale: str, folder: str) -> None:
    """The release files' records as raw tables; the file_id behind each name tells namesakes apart."""
    tables = {"ADDROB": ("addrobj", []), "HOUSE": ("house", []), "SOCRBASE": ("socrbase", [])}
    files = pq.read_table(os.path.join(data_dir, scale, "release_files.parquet")).to_pylist()
    for file in sorted(files, key=lambda f: (f["release_no"], f["file_id"])):
        rows = next(t for prefix, t in tables.items() if file["file_name"].startswith(prefix))[1]
        for record in plain_records(file["content"]):
            rows.append(record | {"release_id": file["release_no"], "source_file": f"{file['file_name']}#{file['file_id']}"})
    live = [r for r in tables["SOCRBASE"][1] if not r["is_deleted"]]
    tables["SOCRBASE"] = ("socrbase", [r | {"recno": i} for i, r in enumerate(live, 1)])
    for name, rows in tables.values():
        pq.write_table(pa.Table.from_pylist(rows), f"{folder}/{name}.parquet")
    for name in ("release_log", "search_requests", "guid_lookups"):
        pq.write_table(pq.read_table(os.path.join(data_dir, scale, f"{name}.parquet")), f"{folder}/{name}.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_files_give_the_search_tables_of_their_records(spark, data_dir, scale, tmp_path):
    write_raw_tables(data_dir, scale, str(tmp_path))
    got = release_files_to_search(spark, os.path.join(data_dir, scale))
    for table, sql in (("address_search", resolution.ADDRESS_SEARCH_BUILD_SQL), ("house_search", resolution.HOUSE_SEARCH_BUILD_SQL)):
        columns, rows = spark_rows(got.filter(F.col("table_name") == table).drop("table_name"))
        want = duckdb_rows(str(tmp_path), sql, columns)
        assert rows == want, diff(rows, want)


def rows_of(df, columns) -> Counter:
    return Counter(tuple(canonical(r[c]) for c in columns) for r in df.select(*columns).collect())


def test_releases_loaded_one_by_one_or_again_equal_one_load(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "odd", "release_files.parquet"))
    together = load_release_files(files, new_store(spark, "together"))
    folder = new_store(spark, "single")
    for release in (1, 2, 3, 3, 4):
        single = load_release_files(files.filter(F.col("release_no") == release), folder)
    assert rows_of(single.addresses, ADDRESS_LOAD_COLUMNS) == rows_of(together.addresses, ADDRESS_LOAD_COLUMNS)
    assert rows_of(single.houses, HOUSE_LOAD_COLUMNS) == rows_of(together.houses, HOUSE_LOAD_COLUMNS)
    assert rows_of(single.dictionary, ["seq", "scname"]) == rows_of(together.dictionary, ["seq", "scname"])

    # Loading one region's full release again replaces that region alone.
    again = load_release_files(files.filter("release_no = 1"), folder, regions=["77"])
    kept = together.houses.filter("regioncode != '77' OR release_id = 1")
    assert rows_of(again.houses, HOUSE_LOAD_COLUMNS) == rows_of(kept, HOUSE_LOAD_COLUMNS)


def test_cut_file_fails_and_missing_files_give_no_rows(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "odd", "release_files.parquet")).filter("file_id = 1")
    cut = files.withColumn("content", F.expr("substring(content, 1, 400)"))
    with pytest.raises(Exception, match="not a whole DBF file"):
        file_records(cut, ["scname"]).collect()
    with pytest.raises(Exception, match="not a whole DBF file"):
        file_records(files.withColumn("content", F.lit(None).cast("binary")), ["scname"]).collect()
    assert file_records(files.limit(0), ["scname"]).count() == 0


def test_deltas_complete_the_full_release_and_an_empty_region_is_emptied(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    registry, folder = Registry(spark, root), new_store(spark, "loads")
    loads.full_release_load(spark, root, folder=folder)
    loads.delta_release_append(spark, root, folder=folder)
    schema = registry.addresses.schema
    assert rows_of(stored_rows(spark, folder, "addrobj", schema), ADDRESS_LOAD_COLUMNS) == rows_of(registry.addresses, ADDRESS_LOAD_COLUMNS)
    assert rows_of(stored_rows(spark, folder, "house", registry.houses.schema), HOUSE_LOAD_COLUMNS) == rows_of(registry.houses, HOUSE_LOAD_COLUMNS)

    assert rows_of(stored_rows(spark, folder, "socrbase", registry.dictionary.schema), ["seq", "scname"]) == rows_of(registry.dictionary, ["seq", "scname"])

    region = registry.addresses.first()["regioncode"]
    without = new_store(spark, "without-region")
    for table in ("addrobj", "house"):
        raw = spark.read.parquet(f"{root}/{table}.parquet")
        raw.filter(~F.col("source_file").rlike(f"^(ADDROB|HOUSE){region}")).write.parquet(f"{without}/{table}.parquet")
    spark.read.parquet(f"{root}/socrbase.parquet").write.parquet(f"{without}/socrbase.parquet")
    loads.full_release_load(spark, without, regions=[region], folder=folder)
    left = registry.addresses.filter(F.col("regioncode") != region)
    assert rows_of(stored_rows(spark, folder, "addrobj", schema), ADDRESS_LOAD_COLUMNS) == rows_of(left, ADDRESS_LOAD_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_written_release_files_hold_every_record(spark, data_dir, scale):
    got = Counter((r["file_id"], r["record_no"], r["deleted"], tuple((f["name"].lower(), f["value"]) for f in r["fields"]))
                  for r in dbf_release_roundtrip(spark, os.path.join(data_dir, scale)).collect())
    want = Counter()
    for file in pq.read_table(os.path.join(data_dir, scale, "release_files.parquet")).to_pylist():
        for number, record in enumerate(plain_records(file["content"]), 1):
            deleted = record.pop("is_deleted")
            want[file["file_id"], number, deleted, tuple((k, v if v is None else str(v)) for k, v in record.items())] += 1
    assert got == want
