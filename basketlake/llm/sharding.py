"""Deal a corpus into shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.columns import set_names_aside
from basketlake.llm.mixing import source_key
from basketlake.llm.ranking import running_total, unit_hash
from basketlake.session import materialize


def interleave_shards(docs: DataFrame, shards: int = 16, seed: int = 11) -> DataFrame:
    """Add ``shard`` and ``slot``: proportional stratified interleaving.

    Rows are shuffled within each source by a seeded hash and ranked; a row's fractional rank, its rank
    over its source's row count, says how far through the source it lies. All rows are ordered by that
    fraction and cut into ``shards`` runs whose lengths differ by one at most, so each run takes the same
    share of every source, up to a row or so per source. ``slot`` counts from 0 within a shard.

    ``docs`` needs ``doc_id``, ``source`` and ``size``, and should be narrow: it is stored once and shuffled a few
    times. Rows without a source are one more source; repeated rows keep their number; an empty table
    gives an empty result.
    """
    plain = set_names_aside(docs, "doc_id", "source", "size")
    rows = materialize(plain.withColumn("_source", source_key(F.col("source")))
                       .withColumn("_draw", unit_hash(seed, "doc_id", "size")).withColumn("_one", F.lit(1)), "shard-rows")
    counts = rows.groupBy("_source").agg(F.count("*").alias("_rows"))
    ranked = materialize(
        running_total(rows, "_source", "_draw", ["doc_id"], "_one", "_rank").join(counts, "_source")
        .withColumn("_share", (F.col("_rank") - 0.5) / F.col("_rows")).withColumn("_all", F.lit(0)), "shard-ranks")
    total = ranked.count()
    placed = running_total(ranked, "_all", "_share", ["_draw", "_source", "doc_id"], "_one", "_place")
    return (placed.withColumn("_place", F.col("_place") - 1)
            .withColumn("shard", F.expr(f"_place * {shards} div {max(total, 1)}").cast("int"))
            .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}").cast("long"))
            .select(*plain.columns, "shard", "slot").toDF(*docs.columns, "shard", "slot"))


def shard_assignment(spark: SparkSession, location: str) -> DataFrame:
    """The shard and slot of every document in a training set of 16 shards, with size and checksum of its text."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return interleave_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))
