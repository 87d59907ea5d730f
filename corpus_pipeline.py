"""From raw documents to token ids: quality, near duplicates, repeated passages, mix, encoding.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written to shared storage
and read again for the next one, so a failed stage starts from finished input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import mixing, ngrams, passages, quality, tokens
from panelspark.llm.shared import stored

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return ngrams.keep_first(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that occurred before out of the texts."""
    return passages.without_repeats(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some of them twice, so that sources have their target shares."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document taken, in place of its text."""
    return tokens.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", distinct_passages),
    ("mixing sources to target weights", mixed_documents),
    ("byte-level BPE encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder of Parquet tables.

    Columns beyond those of the stages are carried along. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
