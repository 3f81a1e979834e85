"""Streamed landings in any order and batching, with a restart, give the batch results."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlake.plans import reports, tables
from basketlake.schemas import FEED_DDL
from basketlake.sources.tables import TableStore
from basketlake.streaming import jobs
from tests.fixtures import HAND_CARTS, HAND_PRODUCTS, HAND_USERS, cart, landed, line, write_landing
from tests.support import rows_of_spark

PARTS = 5


def split_landing(spark, source, target, tables_to_split, first_parts):
    """Write each table's rows, shuffled, as PARTS files; only the first ``first_parts`` now."""
    for table in tables_to_split:
        rows = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
        shuffled = rows.withColumn("_part", (F.rand(seed=11) * PARTS).cast("int"))
        for part in range(first_parts[0], first_parts[1]):
            (shuffled.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append")
             .parquet(os.path.join(target, f"{table}.parquet")))


@pytest.fixture
def streamed(spark, odd, tmp_path):
    def run(job, feed_tables):
        landing = str(tmp_path / "landing")
        work = str(tmp_path / "work")
        split_landing(spark, odd, landing, feed_tables, (0, 3))
        job(spark, landing, work, max_files_per_trigger=1)
        split_landing(spark, odd, landing, feed_tables, (3, PARTS))
        return job(spark, landing, work, max_files_per_trigger=1)
    return run


def test_streaming_carts_table(spark, odd, streamed):
    got = streamed(jobs.streaming_carts_table, ["feed_carts"])
    shop = tables.ShopTables(spark, odd)
    expected = tables.cart_lines(shop.carts_feed).select(*tables.CART_COLUMNS, "page", "pos")
    assert rows_of_spark(got) == rows_of_spark(expected)


def test_streaming_category_sales(spark, odd, streamed):
    got = streamed(jobs.streaming_category_sales, ["feed_carts", "feed_products"])
    assert rows_of_spark(got) == rows_of_spark(tables.category_sales_summary_job(spark, odd))


def test_streaming_purchaser_spend(spark, odd, streamed):
    got = streamed(jobs.streaming_purchaser_spend, ["feed_carts", "feed_users"])
    assert rows_of_spark(got) == rows_of_spark(reports.purchaser_spend_job(spark, odd))


def test_streaming_fetch_failures_counts_late_rows(spark, odd, streamed):
    from basketlake.sources.feeds import fetch_log
    got = streamed(jobs.streaming_fetch_failures, ["fetch_log"])
    expected = jobs.fetch_failure_counts(fetch_log(spark, odd))
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert got.count() > 0


def test_earlier_landing_after_a_later_one_changes_nothing(spark, tmp_path):
    from basketlake.streaming.landing import LandingStore
    from tests.fixtures import T0, cart, landed, line
    import datetime as dt
    later = landed([cart(1, 7, "2.00", [line(5, "x", "2.00", 1, "c")])], page=0, fetch_id=9,
                   fetched_at=T0 + dt.timedelta(hours=3))
    earlier = landed([cart(1, 7, "1.00", []), cart(2, 7, "1.00", [])], page=0, fetch_id=1)
    store = LandingStore(spark, str(tmp_path / "store"), "carts", pages_per_part=4)
    ddl = FEED_DDL["feed_carts"]
    store.merge(spark.createDataFrame(later, ddl))
    store.merge(spark.createDataFrame(earlier, ddl))
    store.merge(spark.createDataFrame(later + later, ddl))
    got = store.stored_rows().collect()
    assert [(r.page, r.pos, r.fetch_id) for r in got] == [(0, 0, 9)]


def test_results_are_live_after_each_batch_and_survive_a_stop(spark, tmp_path, monkeypatch):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    write_landing(spark, landing, HAND_USERS, HAND_PRODUCTS, HAND_CARTS)
    jobs.streaming_purchaser_spend(spark, landing, work)
    spend = lambda: {r.user_id: r.spend for r in jobs.live_result(spark, work, "purchaser_spend").collect()}
    first = spend()
    assert first[1] == Decimal("420.01")
    # Page 300 is far from page 0: its batch writes a part of its own and leaves the other as it is.
    more = landed([cart(900, 1, "10.00", [line(10, "Desk", "10.00", 1, "office")])], page=300, fetch_id=5)
    spark.createDataFrame(more, FEED_DDL["feed_carts"]).write.mode("append").parquet(f"{landing}/feed_carts.parquet")
    store = TableStore(spark, f"{work}/store/carts")
    before, publish = store.tables(), TableStore.publish

    def stopping(self, tables):
        if self.target.endswith("/results"):
            raise RuntimeError("stopped between the two writes")
        return publish(self, tables)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "publish", stopping)
        with pytest.raises(Exception, match="stopped between"):
            jobs.streaming_purchaser_spend(spark, landing, work)
    assert spend() == first
    assert before.items() <= store.tables().items() and len(store.tables()) == 2 * len(before)
    jobs.streaming_purchaser_spend(spark, landing, work)
    assert spend() == first | {1: Decimal("430.01")}


def test_a_batch_is_not_kept_in_memory(spark, tmp_path, monkeypatch):
    from basketlake.streaming.landing import LandingStore
    batch = spark.createDataFrame(landed([cart(1, 7, "2.00", [])]), FEED_DDL["feed_carts"])
    kept = []
    monkeypatch.setattr(type(batch), "persist", lambda self, *level: kept.append(self) or self)
    LandingStore(spark, str(tmp_path / "store"), "carts").merge(batch)
    assert not kept


def test_each_part_is_one_file_however_many_tasks_merge(spark, tmp_path):
    from basketlake.streaming.landing import LandingStore
    pages = [landed([cart(10 * page + n, 7, "2.00", []) for n in range(3)], page=page, fetch_id=page + 1) for page in range(40)]
    batch = spark.createDataFrame([row for page in pages for row in page], FEED_DDL["feed_carts"])
    store, setting = LandingStore(spark, str(tmp_path / "store"), "carts", pages_per_part=20), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        store.merge(batch)
    finally:
        spark.conf.set(setting, before)
    assert store.stored_rows().count() == 120
    assert [len(list(tmp_path.glob(f"store/data/*/{table}/part={part}/*.parquet"))) for table in ("rows", "pages") for part in (0, 1)] == [1] * 4
