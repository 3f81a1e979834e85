"""Keep the counted rows of a feed up to date while page landings stream in.

A landing store holds, per feed, the rows of each page's current landing
(greatest ``fetched_at``, then ``fetch_id``) and a small table of which
landing is current for each page. Each micro-batch is merged by page:

- a page whose batch landing is newer than the stored one is replaced whole;
- a page whose batch landing equals the stored one gains the rows it lacked
  (a landing can arrive split across batches); copies count once;
- a page whose batch landing is older changes nothing.

The merge is idempotent, so Structured Streaming's checkpoint (which may
replay the last batch after a restart) neither loses nor doubles rows.
Rows are kept in parts of neighbouring pages. A batch writes anew only the
parts whose pages it changes, and all of them become current in one step, so
a stop at any point leaves the store as it was before the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.landing import current_rows
from basketlake.schemas import FEED_DDL, FEED_TABLES, columns_of
from basketlake.session import materialize
from basketlake.sources.tables import TableStore

PAGES_PER_PART = 256
PAGES_DDL = "page bigint, fetched_at timestamp, fetch_id bigint"


def stream_source_path(location: str, table: str) -> str:
    """Glob naming a landed table at ``location`` (a file or a folder of files) for a file stream."""
    return f"{location.rstrip('/')}/{table}.parque[t]"


class LandingStore:
    """Counted rows of one feed, stored in parts of neighbouring pages under ``root``."""

    def __init__(self, spark: SparkSession, root: str, feed: str, pages_per_part: int = PAGES_PER_PART):
        self.spark, self.root, self.feed, self.pages_per_part = spark, root.rstrip("/"), feed, pages_per_part
        self.rows_ddl = FEED_DDL[FEED_TABLES[feed]]

    def _part(self):
        return F.floor(F.col("page") / self.pages_per_part)

    def stored_rows(self) -> DataFrame:
        """The counted rows as they stand."""
        return TableStore(self.spark, self.root).scan_parts("rows", self.rows_ddl)

    def stored_pages(self) -> DataFrame:
        return TableStore(self.spark, self.root).scan_parts("pages", PAGES_DDL)

    def merge(self, batch: DataFrame) -> None:
        """Merge one batch of landed rows (any landings, any order) into the store.

        The batch is read from its files each time it is needed. Kept in memory, its unpacked rows would take
        many times the files' size, and each task would go through a whole file of them.
        """
        batch = batch.select(*columns_of(self.rows_ddl))
        batch_rows = current_rows(batch)
        batch_pages = (batch.groupBy("page").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("b")))
        stored_pages = self.stored_pages().select("page", F.struct("fetched_at", "fetch_id").alias("s"))
        compared = batch_pages.join(stored_pages, "page", "left")
        changed = compared.filter(F.col("s").isNull() | (F.col("b") >= F.col("s")))
        changed = materialize(changed.select("page", "b", (F.col("s").isNotNull() & (F.col("b") == F.col("s"))).alias("same")),
                              f"landing-{self.feed}-changed")
        if changed.isEmpty():
            return
        parts = changed.select(self._part().alias("part")).distinct()

        def beside(stored: DataFrame) -> DataFrame:
            """What is stored in the parts that are written anew."""
            return stored.withColumn("part", self._part()).join(parts, "part", "left_semi").select(*stored.columns)

        replaced = changed.filter(~F.col("same")).select("page")
        rows = (beside(self.stored_rows()).join(replaced, "page", "left_anti")
                .unionByName(batch_rows.join(changed.select("page"), "page", "left_semi")))
        pages = (beside(self.stored_pages()).join(changed.select("page"), "page", "left_anti")
                 .unionByName(changed.select("page", "b.fetched_at", "b.fetch_id")))
        # Dealt out by part, so that each is written as one file.
        rows = rows.withColumn("part", self._part()).repartition("part").dropDuplicates(["part", "page", "pos"])
        pages = pages.withColumn("part", self._part()).repartition("part")
        store = TableStore(self.spark, self.root)
        store.publish(store.stage_parts(rows, "rows", "part") + store.stage_parts(pages, "pages", "part"))


def stream_into_store(spark: SparkSession, source: str, store: LandingStore, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      after: Callable[[], None] | None = None):
    """Start a stream of a landed feed table into ``store``; returns the StreamingQuery.

    ``after`` is called once each batch is stored, and again when a batch is replayed.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running and merges new landings as they arrive.
    """
    def take(batch: DataFrame, _number: int) -> None:
        store.merge(batch)
        if after:
            after()

    reader = spark.readStream.schema(store.rows_ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(take)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
