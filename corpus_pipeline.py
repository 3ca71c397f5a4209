"""Prepare a document table for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes (spark, docs, base_dir) and returns the documents that go on,
with the columns of ``documents``; the last adds their token ids.  Stages are
written as Parquet in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm import bpe, mixing, near_dedup, quality_rules, secret_scan
from tablecraft.llm.jobs import vocabulary_path
from tablecraft.session import checkpoint_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that are too short or repetitive, or that compress unlike the texts that ``labels`` calls good."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return quality_rules.keep_good(docs, quality_rules.fit_bands(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word runs overlap by 80 percent or more."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of words."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
