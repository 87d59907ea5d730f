"""The package's jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import lm, mixing, ngrams, passages, quality, tokens, toxicity, urls, vectors, warc
from panelspark.llm.shared import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and which documents the quality rules keep."""
    return quality.document_quality(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return ngrams.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    return passages.remove_repeats(table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix_report(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of the vocabulary file, TOKENIZER_DIR unless given.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    digests = tokens.token_digests(F.col("text"), tokens.Vocabulary(spark, path))
    return table(spark, folder, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def token_counts(spark: SparkSession, folder: str, limit: int = 512, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        tokens.token_count(text, tokens.Vocabulary(spark, path)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by its url.

    A page's url names the document it shows, whose labels teach the filter: toxic or poor ones count
    as blocked.
    """
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    named = pages.select("url", F.regexp_extract("url", r"://[^?#]*/(\d{1,18})", 1).try_cast("long").alias("doc_id"))
    labelled = named.join(labels, "doc_id").select("url", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    return urls.filter_urls(pages, labelled, URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between almost parallel vectors of one label, and the vector to keep of each group."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a WARC archive, written to shared storage and read back."""
    path = shared_folder(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.page_records(warc.read_archive(spark, path))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, word by word."""
    return lm.backoff_scores(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, as learned from most of the labels."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))
