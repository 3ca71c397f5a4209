"""The operators applied to whole tables, with production parameters.

Each job takes a session and the folder that holds the tables as
``<name>.parquet``, and returns a DataFrame with one row per document, page or
query result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import bpe, byte_tokens, exact_search, mixing, near_dedup, quality_classifier, quality_rules, secret_scan, sharding, substring_dedup, warc
from tablecraft.session import checkpoint_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents to 8 shards of equal mixture, their counts at most one apart."""
    places = sharding.assign_shards(_table(spark, base_dir, "documents"), shards=8)
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find credentials in every document, with counts, places and a checksum of the certain ones."""
    return secret_scan.report(_table(spark, base_dir, "documents"))


def tokenize_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and checksums of ids and decoded text."""
    return bpe.token_digests(_table(spark, base_dir, "documents"), vocabulary_path())


def tokenize_by_ranks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document with the rank file in TOKENIZER_DIR; token counts and checksums."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_tokens.token_digests(_table(spark, base_dir, "documents"), ranks)


def mix_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    plan = mixing.plan_mix(_table(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def judge_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document and keep those that pass the word rules and compress like texts labelled good."""
    docs = _table(spark, base_dir, "documents")
    return quality_rules.judge(docs, quality_rules.fit_bands(docs, _table(spark, base_dir, "labels")))


def group_near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose sets of three-word runs overlap by 85 percent or more."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"), shingle=3, percent=85)


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector id."""
    return exact_search.top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archive_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, base_dir, "pages"), path)
    return warc.read_archives(spark, path)


def remove_repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove every passage of 35 words or more that occurs twice among the documents."""
    return substring_dedup.removal_report(_table(spark, base_dir, "documents"), window=35)


def classify_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by its text, source and language, and keep the likely good ones."""
    return quality_classifier.classify(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
