"""Prepare the documents for training: drop toxic texts, copies and near copies, mix the sources, encode.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before kept, and returns them with their own columns; the last one returns
the token digests. Between stages the documents are stored in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetteer.llm import exact_dedup, near_duplicates, source_mixing, subword_codec, toxicity
from gazetteer.llm.common import stored, tokenizer_file
from gazetteer.sources.tables import read_raw


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_raw(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mixing.with_copies(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return subword_codec.encoded_digests(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_raw(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
