"""The registry's rules on a small hand-written registry.

All rows are made up for the test: one region with a district, a city, streets,
an inactive settlement, an unknown abbreviation, a part whose parent has the
larger level, a purged street and a row with a NULL flag, plus a second region
and an orphan.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gazetteer.functions.houses import house_label, house_sort_key
from gazetteer.functions.naming import first_entries
from gazetteer.functions.patterns import PatternError, normalize
from gazetteer.operators import search
from gazetteer.operators.hierarchy import HierarchyTooDeep, ancestor_closure, hierarchy_nodes
from gazetteer.operators.loading import purged
from gazetteer.operators.paths import resolve_paths
from gazetteer.operators.search_tables import address_search_build, house_dedup, house_search_build

DICTIONARY = [(1, 1, "обл", "Область"), (2, 2, "АО", "Автономный округ"), (3, 3, "р-н", "Район"),
              (4, 4, "г", "Город"), (5, 6, "п", "Поселок"), (6, 7, "п", "Площадка"),
              (7, 7, "ул", "Улица"), (8, 7, "пер", "Переулок")]

ADDRESSES = [
    ("r1", "", 1, "обл", "Северная", "01", 1, 1),
    ("d1", "r1", 3, "р-н", "Озёрный", "01", 1, 1),
    ("c1", "r1", 4, "г.", "Светлый", "01", 1, 1),
    ("s1", "c1", 7, "ул", "Мира", "01", 1, 1),
    ("s2", "c1", 7, "пер", "Тихий", "01", 1, 1),
    ("v1", "d1", 6, "п", "Старый", "01", 1, 0),
    ("s3", "v1", 7, "ул.", "Лесная", "01", 1, 1),
    ("u1", "d1", 6, "zz", "Безымянный", "01", 1, 1),
    ("p1", "c1", 65, "п", "Сад", "01", 1, 1),
    ("s4", "p1", 7, "ул", "Южная", "01", 1, 1),
    ("x1", "c1", 7, "ул", "Снесённая", "01", 0, 0),
    ("n1", "c1", 7, "ул", "Спорная", "01", None, 0),
    ("r2", None, 2, "АО", "Дальний", "86", 1, 1),
    ("o1", "gone", 7, "zz", "Ничья", "86", 1, 1),
]
ADDRESS_SCHEMA = ("aoguid string, parentguid string, aolevel int, shortname string, offname string, "
                  "regioncode string, livestatus int, actstatus int")

HOUSES = [
    ("h1", "s1", "01", "2", "", ""), ("h2", "s1", "01", "2", "", ""), ("h3", "s1", "01", "2", None, ""),
    ("h4", "s1", "01", "10", "1", "3"), ("h5", "s1", "01", "7А", "", ""), ("h6", "s1", "01", "", "5", ""),
    ("h7", "s1", "01", "007", "", "2"), ("h8", "s1", "01", "100000", "", ""), ("h9", "x1", "01", "1", "", ""),
    ("h10", "o1", "86", "1", "", ""),
]
HOUSE_SCHEMA = "houseid string, aoguid string, regioncode string, housenum string, buildnum string, strucnum string"

EXPECTED_NAMES = {
    "r1": "Северная", "d1": "Северная, район Озёрный", "c1": "Северная, г Светлый",
    "u1": "Северная, район Озёрный", "s2": "Северная, г Светлый, переулок Тихий",
    "s1": "Северная, г Светлый, ул Мира", "s4": "Северная, г Светлый, ул Южная, поселок Сад",
    "s3": "ул Лесная", "p1": "Северная, г Светлый, поселок Сад", "r2": "Дальний", "o1": None,
}


@pytest.fixture(scope="module")
def tables(spark):
    raw = spark.createDataFrame(ADDRESSES, ADDRESS_SCHEMA)
    addresses = raw.filter(~purged(F.col("livestatus"), F.col("actstatus")))
    entries = first_entries(spark.createDataFrame(DICTIONARY, "recno bigint, level int, scname string, socrname string"))
    paths = resolve_paths(ancestor_closure(hierarchy_nodes(addresses, entries)))
    address_search = address_search_build(paths)
    houses = spark.createDataFrame(HOUSES, HOUSE_SCHEMA)
    house_search = house_search_build(address_search, house_dedup(houses))
    return addresses, entries, address_search, house_search


def test_purge_keeps_null_flags(tables):
    addresses = tables[0]
    assert addresses.count() == 13
    assert {r["aoguid"] for r in addresses.collect()} >= {"n1", "v1"}


def test_address_lines(tables):
    rows = tables[2].collect()
    assert len(rows) == 11
    assert {r["aoguid"]: r["search_name"] for r in rows} == EXPECTED_NAMES
    path = {r["aoguid"]: [p["aoguid"] for p in r["addr_strucs"]] for r in rows}
    assert path["s4"] == ["r1", "c1", "s4", "p1"]
    assert path["s3"] == ["s3"] and path["o1"] == ["o1"]


def test_house_rows(tables):
    rows = tables[3].collect()
    assert len(rows) == 17
    by = {}
    for r in rows:
        by.setdefault(r["aoguid"], []).append(r)
    assert len(by["s1"]) == 7 and len(by["o1"]) == 1
    placeholders = [r for r in rows if r["house_struc"]["housenum"] is None and r["house_struc"]["aoguid"] is None]
    assert len(placeholders) == 9 and all(r["house_sort"] is None for r in placeholders)
    labels = sorted(r["search_name"] for r in by["s1"])
    assert "Северная, г Светлый, ул Мира, д 10 к 1 стр 3" in labels
    assert "Северная, г Светлый, ул Мира, д 007 стр 2" in labels
    assert labels.count("Северная, г Светлый, ул Мира, д 2") == 2
    assert labels.count("Северная, г Светлый, ул Мира") == 1
    assert by["o1"][0]["search_name"] is None


@pytest.mark.parametrize("number, key", [("2", 2), ("007", 7), ("7А", 99999), ("", 99999), (None, 99999),
                                         ("100000", 100000), ("99999999999", 99999), ("12\n", 99999),
                                         ("+5", 99999), (" 5", 99999)])
def test_house_sort_key(spark, number, key):
    df = spark.createDataFrame([(number,)], "n string")
    assert df.select(house_sort_key(F.col("n"))).first()[0] == key


def test_house_label(spark):
    df = spark.createDataFrame([("10", "1", "3"), ("", "5", ""), (None, "1", "1"), (" 5", None, "")],
                               "h string, b string, s string")
    got = [r[0] for r in df.select(house_label(F.col("h"), F.col("b"), F.col("s"))).collect()]
    assert got == ["д 10 к 1 стр 3", "", "", "д  5"]


@pytest.mark.parametrize("pattern, n, addresses, houses", [
    ("%мира%", 10, 1, 7), ("%мира%", 3, 1, 2), ("%мира%", 1, 1, 0), ("%мира%", None, 1, 0),
    ("%тихий%", 10, 1, 1), ("%д 2%", 10, 0, 2), ("мира", 10, 0, 0), ("%озерный%", 10, 0, 0),
    ("%оз_рный%", 10, 2, 2), ("%", 100, 10, 16), ("%", 0, 0, 0), (None, 10, 0, 0),
    ("%\\мира%", 10, 1, 7), ("%МИРА%", 10, 1, 7),
])
def test_combined_search(tables, pattern, n, addresses, houses):
    rows = search.find_address(tables[2], tables[3], pattern, n).collect()
    assert sum(r["tier"] == 0 for r in rows) == addresses
    assert sum(r["tier"] == 1 for r in rows) == houses
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_prefix_law(tables):
    full = [r["search_name"] for r in search.find_address(tables[2], tables[3], "%", 30).orderBy("rank").collect()]
    for n in (1, 5, 12):
        part = [r["search_name"] for r in search.find_address(tables[2], tables[3], "%", n).orderBy("rank").collect()]
        assert part == full[:n]


def test_bad_patterns_and_limits(tables):
    with pytest.raises(PatternError):
        normalize("%мира\\")
    with pytest.raises(ValueError):
        search.find_address(tables[2], tables[3], "%мира%", -1)


def test_duplicate_rows_repeat_the_path(spark, tables):
    addresses, entries = tables[0], tables[1]
    extra = addresses.filter(F.col("aoguid") == "c1")
    paths = resolve_paths(ancestor_closure(hierarchy_nodes(addresses.unionByName(extra), entries)))
    rows = address_search_build(paths).collect()
    assert len(rows) == 12
    s1 = [r for r in rows if r["aoguid"] == "s1"][0]
    assert [p["aoguid"] for p in s1["addr_strucs"]] == ["r1", "r1", "c1", "c1", "s1"]


def test_cycle_fails(spark, tables):
    addresses, entries = tables[0], tables[1]
    looped = addresses.withColumn("parentguid", F.when(F.col("aoguid") == "r1", "s1").otherwise(F.col("parentguid")))
    with pytest.raises(HierarchyTooDeep):
        ancestor_closure(hierarchy_nodes(looped, entries)).count()
