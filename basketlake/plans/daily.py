"""The daily run: from the URLs of the feed pages to sales lines with their buyers and products."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.urls import page_from_url
from basketlake.plans.tables import ShopTables
from basketlake.schemas import FEED_TABLES
from basketlake.session import materialize
from basketlake.sources.raw import ask_for_pages, fetch_bodies, scan_feed_records


def tables_from_documents(spark, raw_root: str, whole_documents: bool = False) -> ShopTables:
    """The shop's tables over landed JSON documents, each page's records in document order."""
    return ShopTables.of(*[materialize(scan_feed_records(spark, raw_root, feed, whole_documents), f"scanned-{feed}")
                           for feed in FEED_TABLES])


def sales_lines(shop: ShopTables) -> DataFrame:
    """Every cart line with the name and city of its buyer and the name, category and brand of its product."""
    buyers = shop.users.select(F.col("user_id").alias("_buyer"), "first_name", "last_name", "city")
    return (shop.enriched.join(buyers, F.col("user_id") == F.col("_buyer"), "left")
            .select("cart_id", "user_id", "first_name", "last_name", "city", "product_id", "product_name", "category", "brand",
                    "quantity", "price", "total_cart_value"))


def sales_lines_from_urls(urls: DataFrame, raw_root: str, ask: Callable[[DataFrame], DataFrame] = fetch_bodies) -> DataFrame:
    """Fetch every page in ``urls`` (column ``url``), land it and build the sales lines from the landed documents.

    When a page is not served, the run ends with ``FetchFailed`` before any table is built. Each landed page
    replaces its last copy, so a second run gives the same lines. Documents are landed compressed: as plain
    text they take many times the room of everything else that the run writes.
    """
    ask_for_pages(urls.select("url", page_from_url("url").alias("page")).distinct(), raw_root, ask, "gzip")
    return sales_lines(tables_from_documents(urls.sparkSession, raw_root))
