"""The corpus operators applied to whole tables, each as a function of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.session import scratch_path

from .leaks import benchmark_leaks
from .licenses import scan_licenses
from .mixing import mix_report
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .quality import judge_quality
from .repeated_text import repeat_report
from .reputation import UrlRule, judge_urls
from .search import best_documents
from .toxicity import FactorizationMachine, score_toxicity, train_toxicity
from .warc import read_warc, write_warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by curated url rules, and by the reputation of its host where none fits."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether its quality is good enough to train on."""
    return judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, by the weights of the sources."""
    return mix_report(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of a fifth of them (``held_out``)."""
    return score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder)).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_model(spark: SparkSession, folder: str) -> FactorizationMachine:
    """A model fitted on the labelled documents that are not held out."""
    return train_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~_held_out()))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages that also occur elsewhere, and a digest of the rest."""
    return repeat_report(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is, and the licences that its lines state."""
    return scan_licenses(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read these back, and report each page's record."""
    archive = scratch_path(spark, "warc")
    write_warc(_table(spark, folder, "pages"), archive)
    return read_warc(spark, archive, with_payload=False).select(
        _page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page("refers_to").alias("refers_to")
    )


def _page(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"urn:page:(-?\d+)", 1).cast("long")


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, to see what the corpus knows about it."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark items, and how much of their text these make up."""
    found = benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
