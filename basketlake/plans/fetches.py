"""Fetch log analytics: which feed each request served, how fetches went, what to resume.

The fetch log has one row per HTTP attempt. The feed behind an attempt is the
last segment of its URL's path, whatever the host, scheme, query parameter
order or trailing '/'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.functions.urls import dataset_name, feed_from_url, raw_key
from basketlake.sources.feeds import fetch_log

OK_STATUS = 200


def with_feed(log: DataFrame) -> DataFrame:
    return log.withColumn("feed", feed_from_url("url"))


def feed_name_from_path(log: DataFrame) -> DataFrame:
    """Per attempt: the feed its URL names, the dataset, and the raw key its page lands under."""
    feed = feed_from_url("url")
    return log.select("fetch_id", "url", feed.alias("feed"), dataset_name(feed).alias("dataset"),
                      raw_key(dataset_name(feed), F.col("page")).alias("raw_key"))


def fetch_status_summary(log: DataFrame) -> DataFrame:
    """Attempts, pages touched and bytes per (feed, status), with share of the feed's attempts."""
    per_status = (with_feed(log).groupBy("feed", "status")
                  .agg(F.count("*").alias("attempts"), F.count_distinct("page").alias("pages"),
                       F.sum("bytes").alias("bytes")))
    feed_total = F.sum("attempts").over(Window.partitionBy("feed"))
    return per_status.select("feed", "status", "attempts", "pages", F.col("bytes").cast("bigint"),
                             (F.col("attempts") / feed_total).cast("double").alias("share"))


def fetch_retry_outcomes(log: DataFrame) -> DataFrame:
    """Per feed: pages by the number of attempts up to their first success, NULL for pages without one.

    A page's attempts count in order of fetch time, then fetch id.
    """
    order = Window.partitionBy("feed", "page").orderBy("fetched_at", "fetch_id")
    numbered = with_feed(log).select("feed", "page", "status", F.row_number().over(order).alias("_n"))
    per_page = numbered.groupBy("feed", "page").agg(
        F.min(F.when(F.col("status") == OK_STATUS, F.col("_n"))).cast("bigint").alias("attempts_needed"))
    counted = per_page.groupBy("feed", "attempts_needed").agg(F.count("*").alias("pages"))
    of_feed = F.sum("pages").over(Window.partitionBy("feed"))
    return counted.select("feed", "attempts_needed", "pages", (F.col("pages") / of_feed).cast("double").alias("share"))


def nearest_rank_percentiles(df: DataFrame, keys: list[str], value: str,
                             quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the least v with at least ceil(q*n) values <= v.

    Values are first counted per (group, value), so a group holding a third of
    all rows contributes only its distinct values to the ordered window.
    """
    counted = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
               .agg(F.count("*").alias("_c")))
    w = Window.partitionBy(*keys).orderBy(value)
    running = counted.withColumn("_upto", F.sum("_c").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    running = running.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    aggs = [F.min(F.when(F.col("_upto") >= F.ceil(F.col("_n") * F.lit(q)), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    return running.groupBy(*keys).agg(*aggs)


def fetch_latency_stats(log: DataFrame) -> DataFrame:
    """Per feed and outcome: fetches with a duration, exact p50/p95 (nearest rank) and max."""
    tagged = with_feed(log).withColumn(
        "outcome", F.when(F.col("status") == OK_STATUS, F.lit("ok")).otherwise(F.lit("error")))
    base = tagged.groupBy("feed", "outcome").agg(
        F.count("duration_ms").alias("n"), F.max("duration_ms").alias("max_ms"))
    pct = nearest_rank_percentiles(tagged, ["feed", "outcome"], "duration_ms",
                                   {"p50_ms": 0.5, "p95_ms": 0.95})
    out = base.join(pct, ["feed", "outcome"], "left")
    return out.select("feed", "outcome", "n", F.col("p50_ms").cast("int"), F.col("p95_ms").cast("int"),
                      F.col("max_ms").cast("int"))


def resume_feed_landing(log: DataFrame) -> DataFrame:
    """Pages with attempts but no status 200: what a resumed run must fetch, with the last try."""
    latest = F.max_by(F.struct("status", "fetched_at", "url", "error"),
                      F.struct("fetched_at", "fetch_id"))
    per_page = with_feed(log).groupBy("feed", "page").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == OK_STATUS).alias("_ok"),
        latest.alias("_last"))
    return (per_page.filter(F.col("_ok") == 0)
            .select("feed", "page", "attempts", F.col("_last.status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_fetched_at"),
                    F.col("_last.url").alias("last_url"), F.col("_last.error").alias("last_error")))


def feed_name_from_path_job(spark: SparkSession, location: str) -> DataFrame:
    return feed_name_from_path(fetch_log(spark, location))


def fetch_status_summary_job(spark: SparkSession, location: str) -> DataFrame:
    return fetch_status_summary(fetch_log(spark, location))


def fetch_latency_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return fetch_latency_stats(fetch_log(spark, location))


def resume_feed_landing_job(spark: SparkSession, location: str) -> DataFrame:
    return resume_feed_landing(fetch_log(spark, location))


def fetch_retry_outcomes_job(spark: SparkSession, location: str) -> DataFrame:
    return fetch_retry_outcomes(fetch_log(spark, location))
