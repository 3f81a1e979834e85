"""Prepare a corpus for training a language model, from raw documents to token ids.

Each stage takes (spark, docs, location) and returns the documents it keeps; the last returns them encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlake.llm.dedup import keep_one_of_each
from basketlake.llm.mixing import mix_documents
from basketlake.llm.privacy import replace_private
from basketlake.llm.quality import keep_good_documents
from basketlake.llm.tokens import encoded_documents
from basketlake.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return keep_good_documents(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of equal or nearly equal ones."""
    return keep_one_of_each(docs)


def private_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data and secrets by made-up values."""
    return replace_private(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take sources in their target ratio, repeating documents of small ones, in the order of training."""
    return mix_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Encode the texts as token ids."""
    return encoded_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-deduplication", near_deduplication),
    ("private data", private_data),
    ("source mixture", source_mixture),
    ("encoding", encoding),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents table at a location; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, location), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, location)
