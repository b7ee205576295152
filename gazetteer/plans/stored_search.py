"""A registry that is set up once from published files and then searched from what is stored."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.operators.common import stored
from gazetteer.plans.batch import answer_requests
from gazetteer.plans.release_files import load_release_files
from gazetteer.plans.storage import index_search_tables, numbered_search_tables, open_indexes, open_search_tables
from gazetteer.schemas import RESULT_COLUMNS
from gazetteer.session import new_store, shared_dir
from gazetteer.sources.tables import read_raw


class StoredSearch:
    """The search tables under a folder and the trigram indexes of their texts.

    Every release that is loaded gives them anew in a folder of their own; one
    row in the list of editions then makes them visible. So searches go on
    undisturbed while a release is loaded, and a stopped load changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        shared_dir(spark)

    def load(self, files: DataFrame, regions: list[str] | None = None) -> None:
        """Add DBF release files (see :func:`load_release_files`) and bring tables and indexes up to date."""
        name = f"edition-{uuid.uuid4().hex[:12]}"
        tables = numbered_search_tables(load_release_files(files, self.folder, regions), f"{self.folder}/{name}")
        index_search_tables(tables, f"{self.folder}/{name}")
        (self.spark.createDataFrame([(name,)], "edition string").withColumn("committed_at", F.current_timestamp())
         .write.mode("append").parquet(f"{self.folder}/editions"))

    def edition(self) -> str:
        """The folder of the tables and indexes in force."""
        last = self.spark.read.parquet(f"{self.folder}/editions").agg(F.max_by("edition", "committed_at")).first()[0]
        return f"{self.folder}/{last}"

    def find(self, searches: DataFrame) -> DataFrame:
        """Answer each distinct (pattern, n) of ``searches`` by the combined search: addresses first, then houses.

        A NULL n asks for all addresses. A NULL pattern, a negative n, or a
        pattern that ends in a lone backslash gives no rows.
        """
        edition = self.edition()
        # Stored, so that the numbers stay as they are.
        searches = stored(searches.select("pattern", F.col("n").alias("max_rows")).distinct()
                          .withColumn("request_id", F.monotonically_increasing_id()), "searches")
        _, answers = answer_requests(*open_search_tables(self.spark, edition), searches, open_indexes(self.spark, edition))
        return answers.join(searches, "request_id").select("pattern", F.col("max_rows").alias("n"), "rank", "tier", *RESULT_COLUMNS)


def stored_registry_search(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Set the registry up from all its release files, then answer every search of the request log."""
    search = StoredSearch(spark, folder or new_store(spark, "registry"))
    search.load(read_raw(spark, root, "release_files"))
    return search.find(read_raw(spark, root, "search_requests").select("pattern", F.col("max_rows").alias("n")))
