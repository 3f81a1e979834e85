"""Encode documents as token ids and back, and count tokens."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.bpe import strings, token_counter, word_encoder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary's path in ``folder``, by default the one that TOKENIZER_DIR names on each machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_text(text: Column, folder: str | None = None) -> Column:
    """Token ids of a text (null: none)."""
    def encode(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_file(WORD_VOCABULARY, folder))
        ids = [encoder.encode(text) for text in strings(texts)]
        offsets = np.append(0, np.cumsum([len(one) for one in ids])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids or [[]]).astype(np.int32)))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, folder: str | None = None) -> Column:
    """The text that token ids stand for (null: none): token names with a space between them."""
    def decode(lists: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_file(WORD_VOCABULARY, folder))
        return pa.array([encoder.decode(np.array(one.as_py() or [], np.int64)).decode() for one in lists], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encoding_digest(text: Column, folder: str | None = None) -> Column:
    """Number of tokens, digest of the ids as 32-bit numbers, and digest of the text decoded from them."""
    def digest(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_file(WORD_VOCABULARY, folder))
        rows = []
        for text in strings(texts):
            ids = encoder.encode(text)
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                         hashlib.sha256(encoder.decode(ids)).hexdigest()))
        counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def count_tokens(text: Column, folder: str | None = None) -> Column:
    """Number of tokens of a text (null: 0) in the byte-level vocabulary."""
    def count(texts: pa.Array) -> pa.Array:
        counter = token_counter(tokenizer_file(BYTE_VOCABULARY, folder))
        return pa.array([counter.count(text) for text in strings(texts)], pa.int64())

    return F.arrow_udf(count, "long")(text)


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Training input: each document's id, source and token ids. Repeated rows stay repeated."""
    return docs.select("doc_id", "source", encode_text(F.col("text")).alias("token_ids")).withColumn(
        "n_tokens", F.size("token_ids").cast("long"))


def document_encodings(spark: SparkSession, location: str) -> DataFrame:
    """Token count and digests of every document's encoding and of the text decoded from it."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return docs.select("doc_id", encoding_digest(F.col("text")).alias("_found")).select("doc_id", "_found.*")


def document_token_counts(spark: SparkSession, location: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                        count_tokens(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
