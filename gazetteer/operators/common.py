"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gazetteer.session import new_store


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage, and tells Spark the true size, so that it broadcasts the
    result of a later join only where that is small.
    """
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
