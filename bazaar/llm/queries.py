"""The operators applied to whole tables of a folder, with production settings.

Each function takes a session and the folder that holds ``documents.parquet``,
``benchmark.parquet`` and ``pages.parquet``, and returns the full result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    balanced_shards,
    decontaminate,
    language,
    line_runs,
    packed_ids,
    page_text,
    ranked_search,
    repetition,
    sentence_pieces,
    shared_strings,
    simhash,
    surrogates,
)

#: Session setting with the secret key of surrogates.  Without it every run draws a new key.
SURROGATE_KEY = "spark.bazaar.surrogate.key"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    docs = _documents(spark, folder).select("doc_id", "text")
    return decontaminate.leak_report(decontaminate.mark_leaks(spark, docs, items))


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every text, and whether decoding them gives the text again."""
    encoded = sentence_pieces.encode_texts(_documents(spark, folder).select("doc_id", "text"))
    decoded = sentence_pieces.decode_ids(encoded)
    return decoded.select("doc_id", "ids", "n_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text")


def texts_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without later copies of repeated runs of lines."""
    return line_runs.remove_repeated_runs(spark, _documents(spark, folder).select("doc_id", "text"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether it passes the quality rules."""
    return repetition.judge(_documents(spark, folder).select("doc_id", "text")).drop("text")


def texts_without_shared_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without the long strings of earlier documents."""
    return shared_strings.remove_shared_strings(spark, _documents(spark, folder), with_text=False)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All texts as token ids in packed files, read back: where each document starts, its ids' number and checksum."""
    found = packed_ids.stored_ids(spark, _documents(spark, folder))
    return found.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def texts_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with surrogates for personal data."""
    key = spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(spark, _documents(spark, folder).select("doc_id", "text"), key)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-copies it belongs to."""
    return simhash.near_copies(spark, _documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for every document, with nearly equal bytes per shard."""
    return balanced_shards.shard_table(spark, _documents(spark, folder))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from two thirds of the documents; the others are held out to measure it."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit(spark, docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "far_off")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(spark, _documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
