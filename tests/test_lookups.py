"""Objects that are looked up many times are resolved once. All rows are made up for the test."""

from __future__ import annotations

import pytest

from gazetteer.plans import resolution
from gazetteer.plans.registry import Registry
from tests.test_registry_rules import ADDRESS_SCHEMA, ADDRESSES, DICTIONARY, HOUSE_SCHEMA, HOUSES

TIMES = 40


@pytest.fixture
def seen(spark, monkeypatch):
    """A registry with 40 lookups of one city and one street; gathers how many rows each costly step is given."""
    lookups = [(i, ("c1", "s1", "gone", None)[i % 4]) for i in range(4 * TIMES)]

    class Made(Registry):
        def raw(self, name):
            assert name == "guid_lookups"
            return spark.createDataFrame(lookups, "lookup_id bigint, aoguid string")

    made = Made(spark, "", spark.createDataFrame(ADDRESSES, ADDRESS_SCHEMA), spark.createDataFrame(HOUSES, HOUSE_SCHEMA),
                spark.createDataFrame(DICTIONARY, "recno int, level int, scname string, socrname string"))
    monkeypatch.setattr(resolution, "Registry", lambda spark, root: made)
    sizes = []

    def counted(step, argument):
        def run(*args, **kwargs):
            sizes.append(args[argument].count())
            return step(*args, **kwargs)
        return run

    monkeypatch.setattr(resolution, "descendant_walk", counted(resolution.descendant_walk, 1))
    monkeypatch.setattr(resolution, "positions_within", counted(resolution.positions_within, 0))
    return sizes


def check(rows, expected):
    """``expected`` has the rows of each of the first two lookups."""
    found = {}
    for lookup_id, *rest in rows.collect():
        found.setdefault(lookup_id, []).append(tuple(rest))
    assert {k: sorted(v) for k, v in found.items()} == {4 * i + j: rows for i in range(TIMES) for j, rows in expected.items()}


def test_descendants_are_walked_once_per_object(spark, seen):
    check(resolution.descendants_of_guid(spark, "").select("lookup_id", "aoguid", "depth"),
          {0: [("p1", 1), ("s1", 1), ("s2", 1), ("s4", 2)]})
    assert seen == [2]


def test_children_are_ordered_once_per_object(spark, seen):
    check(resolution.children_of_guid(spark, "").select("lookup_id", "position", "aoguid"),
          {0: [(1, "s2"), (2, "p1"), (3, "s1")]})
    assert seen == [3]


def test_houses_are_ordered_once_per_object(spark, seen):
    rows = resolution.houses_of_guid(spark, "").select("lookup_id", "position", "housenum")
    check(rows, {1: [(1, "2"), (2, "2"), (3, "007"), (4, "10"), (5, ""), (6, "7А"), (7, "100000")]})
    assert seen == [7]
