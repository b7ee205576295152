"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.session import new_store


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage, so later steps neither recompute ``df`` nor depend on
    the executors that made it.
    """
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped_file(spark: SparkSession, path: str, max_bytes: int = 64 << 20):
    """Broadcast the bytes of a small file, such as a vocabulary, to the executors."""
    size = os.path.getsize(path)
    if size > max_bytes:
        raise ValueError(f"{path} has {size} bytes; at most {max_bytes} are broadcast")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def text_or_empty(df: DataFrame, column: str = "text"):
    """The text column with NULL read as the empty text."""
    return F.coalesce(df[column], F.lit(""))


def with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``.

    Always a sorted join: ``kept`` grows with ``docs``, so it is never broadcast.
    """
    ids = kept.select(F.col("doc_id").alias("kept_id")).hint("merge")
    return docs.join(ids, docs["doc_id"] == ids["kept_id"], "left_semi")
