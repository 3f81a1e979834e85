"""Read landed feed tables with explicit schemas.

A landing location holds one Parquet dataset per feed table
(``feed_users``, ``feed_products``, ``feed_carts``) and the fetch log
(``fetch_log``). Reading with the declared schema keeps types fixed (money as
decimal(18,2), ids as bigint) and lets the scan prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.landing import current_rows
from basketlake.schemas import CART_LINE_FIELDS, FEED_DDL, FEED_TABLES


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one landed table (a feed table or ``fetch_log``) with its declared schema."""
    reader = spark.read
    if table in FEED_DDL:
        reader = reader.schema(FEED_DDL[table])
    return reader.parquet(table_path(location, table))


def read_feed(spark: SparkSession, location: str, feed: str, line_fields=None) -> DataFrame:
    """All landed rows of a feed (``users``, ``products`` or ``carts``), every landing included.

    For carts, ``line_fields`` narrows the declared line struct to the named
    fields, so the scan reads only those nested columns (cart titles and
    thumbnails are most of a cart's bytes and most jobs never use them).
    """
    table = FEED_TABLES[feed]
    if feed == "carts" and line_fields is not None:
        full = f"products array<struct<{CART_LINE_FIELDS}>>"
        kept = ", ".join(f for f in CART_LINE_FIELDS.split(", ") if f.split(":")[0] in line_fields)
        ddl = FEED_DDL[table].replace(full, f"products array<struct<{kept}>>")
        return spark.read.schema(ddl).parquet(table_path(location, table))
    return read_table(spark, location, table)


def counted_feed(spark: SparkSession, location: str, feed: str, line_fields=None,
                 first_by: str | None = None, until=None) -> DataFrame:
    """The rows of a feed that count: each page's latest landing, exact copies once.

    With ``first_by`` (e.g. ``"id"``), only each value's first counted row in
    document order is kept. With ``until`` (a timestamp), later landings don't count.
    """
    rows = read_feed(spark, location, feed, line_fields)
    return current_rows(rows if until is None else rows.filter(F.col("fetched_at") <= F.lit(until)), first_by)


def fetch_log(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "fetch_log")
