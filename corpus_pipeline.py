"""From raw documents to training sequences: drop toxic and repeated text, mix the sources, and pack.

Each stage takes (spark, docs, folder), where ``folder`` holds the source tables, and returns a DataFrame.
``run`` writes every stage's result as Parquet to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.mixing import mix_documents
from retailflow.llm.near_duplicates import drop_near_duplicates
from retailflow.llm.packing import pack_documents
from retailflow.llm.queries import toxicity_model, word_tokenizer
from retailflow.llm.repeated_text import cut_repeats
from retailflow.llm.toxicity import drop_toxic
from retailflow.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, toxicity_model(spark, folder))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that also occur elsewhere; ``n_chars`` follows the text."""
    return cut_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder`` and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
