"""A training corpus from raw documents, in five stages.

``STAGES`` lists a name and a function for each.  A function takes the session,
the documents that the stage before it kept, and the folder of the other tables.
``run`` applies them in order and stores what each returns, so that a stage
starts from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import decontaminate, line_runs, repetition, sentence_pieces, simhash
from bazaar.session import new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines; those with nothing left go."""
    cleaned = line_runs.remove_repeated_runs(spark, docs)
    left = cleaned.where(r"n_removed_lines = 0 or text rlike '\\S'").select(*[F.col(f"`{c}`") for c in docs.columns])
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.first_of_each(spark, docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.without_leaks(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each text, and whether decoding them gives the text again."""
    decoded = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs.select("doc_id", "text")))
    return decoded.select("doc_id", "ids", "n_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of the documents in ``folder``."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
