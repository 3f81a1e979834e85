"""Refresh the tables from feeds with bad records: set those aside with their reasons, build from the rest."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.text import THUMBNAIL_CATEGORY_PIECE, code_point_length, path_piece, thumbnail_too_short
from basketlake.operators.ordering import later_listings
from basketlake.plans.checks import REQUIRED_FIELDS, REQUIRED_LINE_FIELDS
from basketlake.plans.refresh import ALL_TABLES, RefreshRefused, build_into, table_violations
from basketlake.plans.tables import MIN_PRODUCT_PRICE, USER_ATTRIBUTES, USER_COLUMNS, ShopTables
from basketlake.schemas import text_limit
from basketlake.session import materialize, output_root
from basketlake.sources.feeds import counted_feed
from basketlake.sources.tables import open_tables

# Stored beside the tables: the records set aside, and the list of all records, from which the next run sees what changed.
SET_ASIDE, RECORDS = "set_aside_records", "landed_records"

# Feed fields whose text ends up in a table, and the table column that limits it.
TEXT_FIELDS = {
    "users": {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "address.address": "street",
              "address.city": "city", "address.postalCode": "postal_code"},
    "products": {"title": "name", "category": "category", "brand": "brand"},
    "carts": {},
}


def named(found: dict[str, Column]) -> Column:
    """The reasons that hold."""
    return F.array_compact(F.array(*[F.when(holds, F.lit(reason)) for reason, holds in found.items()]))


def reasons(feed: str) -> Column:
    """Why a record can't be used, as far as its own fields show."""
    missing = F.lit(False)
    for field in REQUIRED_FIELDS[feed]:
        missing |= F.col(field).isNull()
    long = F.lit(False)
    for field, column in TEXT_FIELDS[feed].items():
        long |= code_point_length(field) > text_limit(column)
    found = {"missing_field": missing, "too_long": long}
    if feed == "carts":
        ids = F.filter(F.col("products.id"), lambda i: i.isNotNull())
        found = {"missing_field": missing, "repeated_product": F.size(F.array_distinct(ids)) < F.size(ids)}
    return named(found)


def line_reasons() -> dict[str, Column]:
    """Why a cart can't be used, as far as one of its lines (column ``line``) shows."""
    missing = F.lit(False)
    for field in REQUIRED_LINE_FIELDS:
        missing |= F.col(f"line.{field}").isNull()
    thumbnail, limit = F.col("line.thumbnail"), text_limit("category")
    # A category is part of its thumbnail, so it is only taken out of long ones.
    long_category = (code_point_length(thumbnail) > limit) & (code_point_length(path_piece(thumbnail, THUMBNAIL_CATEGORY_PIECE)) > limit)
    return {"missing_field": missing, "too_long": code_point_length("line.title") > text_limit("name"),
            "bad_thumbnail": (F.col("line.price") > MIN_PRODUCT_PRICE) & (thumbnail_too_short(thumbnail) | long_category)}


def judged(feed: str, records: DataFrame) -> DataFrame:
    """One row per record and reason that the record itself shows."""
    place = [F.lit(feed).alias("feed"), "page", "pos", "id"]
    found = records.select(*place, F.explode(reasons(feed)).alias("reason"))
    if feed != "carts":
        return found
    # Nearly all lines are sound: the reasons are only listed for the others.
    tests = line_reasons()
    lines = (records.select("page", "pos", "id", F.explode("products").alias("line"))
             .filter(reduce(or_, tests.values())).select(*place, F.explode(named(tests)).alias("reason")))
    return found.unionByName(lines).distinct()


def repeated_carts(carts: DataFrame) -> DataFrame:
    """The records of a cart id after its first, from ``id``, ``page`` and ``pos`` of all records."""
    later = later_listings(carts.select("id", "page", "pos"), "id")
    return (carts.select("id", "page", "pos").join(later, ["page", "pos"], "left_semi")
            .select(F.lit("carts").alias("feed"), "page", "pos", "id", F.lit("repeated_cart").alias("reason")))


def records_set_aside(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per counted record that can't be used and reason.

    ``missing_field``: a field the tables need is NULL in the record or one of its lines. ``too_long``: a text
    exceeds its column's limit. ``bad_thumbnail``: a line dear enough to become a product names no usable
    category. ``repeated_cart``: an earlier record has the cart's id. ``repeated_product``: two lines have one id.
    """
    found = repeated_carts(feeds["carts"])
    for feed, records in feeds.items():
        found = found.unionByName(judged(feed, records))
    return found


def without(records: DataFrame, feed: str, aside: DataFrame) -> DataFrame:
    """The records of a feed that are not set aside."""
    return records.join(aside.filter(F.col("feed") == feed).select("page", "pos"), ["page", "pos"], "left_anti").select(*records.columns)


def record_list(feeds: dict[str, DataFrame]) -> DataFrame:
    """Which record stands where in each feed, from which landing, with a cart's buyer."""
    columns = ["page", "pos", "fetch_id", "fetched_at", "id"]
    parts = [rows.select(F.lit(feed).alias("feed"), *columns,
                         (F.col("userId") if feed == "carts" else F.lit(None).cast("bigint")).alias("user_id")) for feed, rows in feeds.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def landed_until(spark: SparkSession, location: str, until=None) -> dict[str, DataFrame]:
    """Counted records of the three feeds; with ``until`` only of what had landed by then."""
    return {feed: counted_feed(spark, location, feed, until=until) for feed in ("users", "products", "carts")}


def refresh_with_quarantine(spark: SparkSession, location: str, target: str, until=None, prepare=None) -> DataFrame:
    """Build all eight tables from the usable records, publish them in one step and return the others.

    The records set aside are published with the tables, as ``set_aside_records``. The tables pass every check
    of a full refresh; should one fail all the same, nothing is published and the run ends with an error.
    ``prepare`` is called with the shop before its tables are built and can put other rows in place of some.
    """
    store = open_tables(spark, target)
    feeds = {feed: materialize(rows, f"counted-{feed}") for feed, rows in landed_until(spark, location, until).items()}
    aside = store.stage(records_set_aside(feeds), SET_ASIDE)
    store.stage(record_list(feeds), RECORDS)
    shop = ShopTables.of(*[without(rows, feed, aside) for feed, rows in feeds.items()])
    if prepare is not None:
        prepare(shop)
    counts = table_violations(shop, build_into(shop, ALL_TABLES, store))
    if any(violations for _, _, violations in counts):
        store.discard()
        raise RefreshRefused("checks failed; no table was replaced", spark.createDataFrame(
            counts, "table_name string, rows bigint, violations bigint"))
    store.publish([*ALL_TABLES, SET_ASIDE, RECORDS])
    return aside


def completed_users(users: DataFrame, listed: DataFrame, history: DataFrame) -> DataFrame:
    """The user dimension with its stubs filled in from ``history``, and where each row comes from.

    Users in ``listed`` (the ids that the feed holds) keep their row as it is: source ``feed``. The others take
    all they can from the historical record with their id: ``history``, or ``none`` without one. ``history`` has
    user_id and any of the other user columns; of several records of one id the least counts.
    """
    details = [(F.col(c) if c in history.columns else F.lit(None)).cast(kind).alias(c) for c, kind in USER_ATTRIBUTES]
    past = history.filter("user_id is not null").groupBy("user_id").agg(F.min(F.struct(*details)).alias("past"))
    stubs = users.select("user_id").join(listed, "user_id", "left_anti").join(past, "user_id", "left").select(
        "user_id", *[f"past.{c}" for c in USER_COLUMNS[1:]], F.when(F.col("past").isNull(), "none").otherwise("history").alias("source"))
    known = users.join(listed, "user_id", "left_semi").select(*USER_COLUMNS, F.lit("feed").alias("source"))
    return known.unionByName(stubs)


def complete_stub_users(spark: SparkSession, location: str, target: str, history: DataFrame) -> DataFrame:
    """Refresh all eight tables with buyers whom only carts mention filled in from a historical user dataset.

    Every table that shows such a buyer shows the completed row. Historical users whom no cart names are not
    added. A historical text longer than its column allows stops the run, and all tables stay as they were.
    An update from new landings alone doesn't know the history, so refresh with it again afterwards.

    Returns the user dimension with ``source``: ``feed``, ``history`` or ``none``.
    """
    found = []

    def complete(shop: ShopTables) -> None:
        listed = shop.users_feed.select(F.col("id").alias("user_id")).distinct()
        found.append(materialize(completed_users(materialize(shop.users, "users"), listed, history), "completed-users"))
        shop.use_users(found[0].select(*USER_COLUMNS))

    refresh_with_quarantine(spark, location, target, prepare=complete)
    return found[0]


def refresh_with_quarantine_job(spark: SparkSession, location: str) -> DataFrame:
    return refresh_with_quarantine(spark, location, output_root(spark, "shop"))
