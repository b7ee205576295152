"""One registry built from a folder of raw release tables.

Each derived table is built at most once per ``Registry``; the hierarchy walk
is materialized in the shared folder while it runs, so later steps read its
checkpointed rounds instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gazetteer.functions.naming import first_entries
from gazetteer.operators import loading
from gazetteer.operators.hierarchy import active_rows, ancestor_closure, hierarchy_nodes
from gazetteer.operators.paths import resolve_paths
from gazetteer.operators.search_tables import address_search_build, house_dedup, house_search_build
from gazetteer.session import shared_dir
from gazetteer.sources.tables import read_raw


class Registry:
    """Lazily built tables of one registry folder."""

    def __init__(self, spark: SparkSession, root: str, addresses: DataFrame | None = None,
                 houses: DataFrame | None = None, socrbase: DataFrame | None = None):
        self.spark = spark
        self.root = root
        shared_dir(spark)
        if addresses is not None:
            self.__dict__["addresses"] = addresses
        if houses is not None:
            self.__dict__["houses"] = houses
        if socrbase is not None:
            self.__dict__["socrbase"] = socrbase

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def classified_addresses(self) -> DataFrame:
        return loading.classify_addresses(self.raw("addrobj"))

    @cached_property
    def classified_houses(self) -> DataFrame:
        return loading.classify_houses(self.raw("house"))

    @cached_property
    def addresses(self) -> DataFrame:
        """address_load: every release appended, load rules applied."""
        return loading.loaded_addresses(self.classified_addresses)

    @cached_property
    def houses(self) -> DataFrame:
        """house_load: every release appended, load rules applied."""
        return loading.loaded_houses(self.classified_houses)

    @cached_property
    def socrbase(self) -> DataFrame:
        return self.raw("socrbase")

    @cached_property
    def dictionary(self) -> DataFrame:
        return loading.abbreviation_load(self.socrbase)

    @cached_property
    def entries(self) -> DataFrame:
        """First dictionary entry per abbreviation."""
        return first_entries(self.socrbase)

    @cached_property
    def active(self) -> DataFrame:
        return active_rows(self.addresses)

    @cached_property
    def nodes(self) -> DataFrame:
        return hierarchy_nodes(self.addresses, self.entries)

    @cached_property
    def closure(self) -> DataFrame:
        return ancestor_closure(self.nodes)

    @cached_property
    def paths(self) -> DataFrame:
        return resolve_paths(self.closure)

    @cached_property
    def address_search(self) -> DataFrame:
        return address_search_build(self.paths)

    @cached_property
    def distinct_houses(self) -> DataFrame:
        return house_dedup(self.houses)

    @cached_property
    def house_search(self) -> DataFrame:
        return house_search_build(self.address_search, self.distinct_houses)
