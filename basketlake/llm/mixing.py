"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.llm.columns import set_names_aside
from basketlake.llm.ranking import running_total, unit_hash
from basketlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source as a key that is never null, so that rows without a source form a source of their own."""
    return F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))


def cycling_weights(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh sources in code point order (null last) by the given weights, repeated as often as needed."""
    order = Window.orderBy(F.col("_source") == "", "_source")
    place = (F.row_number().over(order) - 1) % len(weights)
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))


def source_targets(sizes: DataFrame, max_repeats: int, budget: float | None = None) -> DataFrame:
    """Share the budget among sources by weight, none above ``max_repeats`` times its own size.

    ``sizes`` has ``_source``, ``source_size`` and ``weight``, one row per source. What a full source can't
    take goes to the others by weight. A source is full if its limit per weight lies below the common
    level; walking sources by that ratio finds the level at the first one that isn't full. The budget is
    the size of the whole corpus unless given; if all sources together can't fill it, each gives its limit.
    """
    limit = F.col("source_size").cast("double") * max_repeats
    ratio = sizes.withColumn("_limit", limit).withColumn("_ratio", limit / F.col("weight"))
    order = Window.orderBy("_ratio", "_source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(everywhere).cast("double")
    levels = ratio.withColumn("_level", (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                              / F.sum("weight").over(onward))
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_source", "_level"))).over(everywhere)
    return (levels.withColumn("target", F.least("_limit", F.coalesce(level["_level"] * F.col("weight"), "_limit")))
            .withColumn("budget", F.sum("target").over(everywhere))
            .select("_source", "source_size", "target", "budget"))


def plan_mix(docs: DataFrame, size: str = "size", weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
             seed: int = 7, budget: float | None = None) -> DataFrame:
    """Decide which documents a mix takes, how often, and when.

    Each source's documents are shuffled by a seeded hash and read up to ``max_repeats`` times over. Every
    reading of a document gets a virtual finish time: the source's words read by then, divided by the
    source's target. All readings are ordered by that time and taken until the budget is used up, so at
    any point of the mix the sources stand in their target ratio, and each ends near its target.

    ``docs`` needs ``doc_id``, ``source`` and the size column. Returns one row per ``_source`` and
    ``_draw`` (the place the hash gives a document): ``source_size``, ``target`` and ``finish_times``, an
    ascending array with one entry for each time the document is taken (empty: not taken). Rows equal in
    source, doc_id and size share one place and are taken together. An empty table gives no rows.
    """
    draws = materialize(draw(docs, size, seed).groupBy("_source", "_draw").agg(F.sum(size).alias("_size")), "mix-draws")
    sizes = cycling_weights(draws.groupBy("_source").agg(F.sum("_size").alias("source_size")), weights)
    targets = materialize(source_targets(sizes, max_repeats, budget), "mix-targets")
    read = running_total(draws, "_source", "_draw", [], "_size", "_read").join(targets, "_source")
    times = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                        lambda turn: (F.col("_read") + turn * F.col("source_size")) / F.col("target"))
    readings = materialize(
        read.filter((F.col("target") > 0) & (F.col("_size") > 0))
        .select("_source", "_draw", "_size", "budget", F.explode(times).alias("finish_time"))
        .withColumn("_all", F.lit(0)).withColumn("_when", F.col("finish_time") / (1 + F.col("finish_time"))),
        "mix-readings")
    taken = (running_total(readings, "_all", "_when", ["_source", "_draw"], "_size", "_used")
             .filter(F.col("_used") <= F.col("budget"))
             .groupBy("_source", "_draw").agg(F.array_sort(F.collect_list("finish_time")).alias("finish_times")))
    return (draws.join(targets, "_source").join(taken, ["_source", "_draw"], "left")
            .select("_source", "_draw", "source_size", "target",
                    F.coalesce("finish_times", F.array().cast("array<double>")).alias("finish_times")))


def draw(docs: DataFrame, size: str, seed: int) -> DataFrame:
    return (docs.withColumn("_source", source_key(F.col("source")))
            .withColumn("_draw", unit_hash(seed, "doc_id", size)))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents taken, repeated as often as taken, in the order of the mix.

    Size is the number of words. Documents without a word add nothing to any target and are left out.
    Other columns of ``docs`` are kept as they are.
    """
    plain = set_names_aside(docs, "doc_id", "source", "text")
    sized = plain.withColumn("_words", word_count(F.col("text")))
    plan = materialize(plan_mix(sized, "_words", **options).filter(F.size("finish_times") > 0), "mix-plan")
    seed = options.get("seed", 7)
    return (draw(sized, "_words", seed).join(plan.select("_source", "_draw", "finish_times"), ["_source", "_draw"])
            .withColumn("_time", F.explode("finish_times")).orderBy("_time", "_source", "_draw").select(*plain.columns).toDF(*docs.columns))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How often each document is taken when sources are mixed 1 : 2 : 3, in words, and its source's target."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = plan_mix(sized)
    return (draw(sized, "size", 7).join(plan, ["_source", "_draw"])
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.size("finish_times")).cast("long").alias("taken")))
