"""Streaming versions of the shop tables and reports, and live fetch-failure counts.

Feeds stream in as landed rows in any order and batching. The landing
stores keep each feed's counted rows current. After every batch the reports
are built anew from the stores and published in one step, so readers always
find a result that equals the batch result over what has arrived so far. Fetch failures are counted in
ten-minute event-time windows by a Structured Streaming aggregation that
keeps every window open, so late rows are always counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.urls import feed_from_url
from basketlake.plans import reports
from basketlake.plans import tables as T
from basketlake.schemas import FEED_DDL, FEED_TABLES
from basketlake.session import scratch_location
from basketlake.sources.tables import TableStore
from basketlake.streaming.landing import LandingStore, stream_into_store, stream_source_path

OK_STATUS = 200


def run_feeds(spark: SparkSession, location: str, feeds, work_root: str, max_files_per_trigger: int | None = None,
              result: str | None = None, build: Callable[..., DataFrame] | None = None) -> dict[str, LandingStore]:
    """Stream the named feeds of ``location`` into landing stores under ``work_root``.

    Each feed has its own store and checkpoint; rerunning with the same
    ``work_root`` resumes from the checkpoints. After each batch, ``build`` makes the table ``result`` from the
    stored rows of the feeds; ``live_result`` reads it at any time.
    """
    stores = {feed: LandingStore(spark, f"{work_root}/store/{feed}", feed) for feed in feeds}

    def publish() -> None:
        results = TableStore(spark, f"{work_root}/results")
        results.stage(build(*[store.stored_rows() for store in stores.values()]), result)
        results.publish([result])

    for feed, store in stores.items():
        stream_into_store(spark, stream_source_path(location, FEED_TABLES[feed]), store, f"{work_root}/checkpoint/{feed}",
                          max_files_per_trigger, after=publish if build else None).awaitTermination()
    return stores


def live_result(spark: SparkSession, work_root: str, result: str) -> DataFrame:
    """A streamed report as it stands after the last batch."""
    return TableStore(spark, f"{work_root}/results").scan(result)


def streaming_carts_table(spark: SparkSession, location: str, work_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The cart line table maintained from streamed landings, with each line's page and pos."""
    stores = run_feeds(spark, location, ["carts"], work_root, max_files_per_trigger)
    lines = T.cart_lines(stores["carts"].stored_rows(), ("id", "price", "quantity"))
    return lines.select(*T.CART_COLUMNS, "page", "pos")


def category_sales(products: DataFrame, carts: DataFrame) -> DataFrame:
    return T.category_sales_summary(T.carts_table(carts), T.products_table(products, carts))


def purchaser_spend(users: DataFrame, carts: DataFrame) -> DataFrame:
    return reports.purchaser_spend(T.users_table(users, carts), T.carts_table(carts))


def streaming_category_sales(spark: SparkSession, location: str, work_root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-category summary kept current from streamed cart and product landings."""
    run_feeds(spark, location, ["products", "carts"], work_root, max_files_per_trigger, "category_sales", category_sales)
    return live_result(spark, work_root, "category_sales")


def streaming_purchaser_spend(spark: SparkSession, location: str, work_root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-buyer carts, units and true spend kept current from streamed user and cart landings."""
    run_feeds(spark, location, ["users", "carts"], work_root, max_files_per_trigger, "purchaser_spend", purchaser_spend)
    return live_result(spark, work_root, "purchaser_spend")


def fetch_failure_counts(log: DataFrame) -> DataFrame:
    """Attempts, failures and failed pages per feed in ten-minute windows of fetch time."""
    failed = F.col("status") != OK_STATUS
    return (log.withColumn("feed", feed_from_url("url"))
            .groupBy(F.window("fetched_at", "10 minutes").alias("w"), "feed")
            .agg(F.count("*").alias("attempts"), F.count_if(failed).alias("failures"),
                 F.size(F.collect_set(F.when(failed, F.col("page")))).cast("bigint").alias("pages"))
            .select(F.col("w.start").alias("window_start"), "feed", "attempts", "failures", "pages"))


def streaming_fetch_failures(spark: SparkSession, location: str, work_root: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Stream the fetch log and keep per-window failure counts in a result table.

    No watermark is set: a row however late still updates its window. Each
    batch rewrites the (small) result table from the complete aggregation
    state, so a restart from the checkpoint leaves the same table.
    """
    result = f"{work_root}/result"
    reader = spark.readStream.schema(FEED_DDL["fetch_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = fetch_failure_counts(reader.parquet(stream_source_path(location, "fetch_log")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, _id: batch.write.mode("overwrite").parquet(result))
              .option("checkpointLocation", f"{work_root}/checkpoint/fetch_log"))
    query = (writer.trigger(availableNow=True) if available_now else
             writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(result)


def streaming_carts_table_job(spark: SparkSession, location: str) -> DataFrame:
    return streaming_carts_table(spark, location, scratch_location(spark, "streaming-carts"))


def streaming_category_sales_job(spark: SparkSession, location: str) -> DataFrame:
    return streaming_category_sales(spark, location, scratch_location(spark, "streaming-categories"))


def streaming_purchaser_spend_job(spark: SparkSession, location: str) -> DataFrame:
    return streaming_purchaser_spend(spark, location, scratch_location(spark, "streaming-spend"))


def streaming_fetch_failures_job(spark: SparkSession, location: str) -> DataFrame:
    return streaming_fetch_failures(spark, location, scratch_location(spark, "streaming-fetches"))
