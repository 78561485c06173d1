"""Preparation of a text corpus for training, as stages over ``documents``.

Each stage takes ``(spark, docs, base_dir)`` and works on all rows its predecessor
kept. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.bpe import encode_and_verify
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.secrets import redact_secrets
from tickloom.llm.tables import saved
from tickloom.llm.toxicity import drop_toxic
from tickloom.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic."""
    return drop_toxic(docs, read_table(spark, base_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return redact_secrets(docs)


def encoding(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts as token ids and check that they decode to the same text."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("encoding", encoding),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
