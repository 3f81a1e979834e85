"""Bring the stored tables up to date from the feed pages landed since the last refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.changes import row_changes
from basketlake.operators.landing import current_rows
from basketlake.operators.ordering import first_listing
from basketlake.plans import tables as T
from basketlake.plans.quarantine import RECORDS, SET_ASIDE, judged, record_list, repeated_carts, without
from basketlake.plans.refresh import ALL_TABLES, STORED_ORDER
from basketlake.schemas import FEED_TABLES
from basketlake.session import materialize
from basketlake.sources.feeds import read_feed
from basketlake.sources.tables import TableStore


def latest_landings(landed: DataFrame) -> DataFrame:
    """Each page's latest landing, from landing columns alone."""
    return landed.groupBy("page").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("landing"))


def changed_pages(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Pages whose latest landing is not the one the stored tables were built from."""
    now = latest_landings(landed.select("page", "fetched_at", "fetch_id"))
    before = latest_landings(known).withColumnRenamed("landing", "known")
    return now.join(before, "page", "full").filter(~F.col("landing").eqNullSafe(F.col("known"))).select("page")


class Update:
    """Replaces the rows of some keys in stored tables and counts what that changes."""

    def __init__(self, store: TableStore):
        self.store, self.report, self.now = store, {}, {}

    def swap(self, table: str, key: str, stale: DataFrame, fresh: DataFrame) -> DataFrame:
        """Put ``fresh`` in place of the rows whose key is in ``stale``; returns the keys of rows that changed.

        All rows of ``fresh`` must have a key in ``stale``. Only these rows are compared; the others are copied.
        """
        before = self.store.scan(table)
        stale = stale.select(key).distinct()
        old = before.join(stale, key, "left_semi").select(*before.columns)
        fresh = materialize(fresh.select(*before.columns), f"fresh-{table}")
        changed = materialize(row_changes(old, fresh, [key]), f"changed-{table}")
        removed, added = changed.agg(F.coalesce(F.sum("removed"), F.lit(0)), F.coalesce(F.sum("added"), F.lit(0))).first()
        rows = before.count()
        self.report[table] = (rows, rows - removed + added, added, removed)
        if removed or added:
            kept = before.join(stale, key, "left_anti").select(*before.columns)
            self.now[table] = self.store.stage(kept.unionByName(fresh), table, STORED_ORDER.get(table, ()))
        else:
            self.now[table] = before
        return changed.select(key)


def incremental_refresh(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Update all eight tables to what ``refresh_with_quarantine`` would build from all landings now.

    The stored list of records says which landing of each page the tables were built from. Pages with
    another one give the carts, users and products whose rows can differ: those on the page before and now, and
    what these carts name. Their rows are built anew and swapped in; all other rows are copied as they are.
    Everything is published in one step, so a run that stops changes nothing and can be repeated; a run without
    new landings writes nothing.

    Returns one row per table: rows_before, rows_after, added and removed (rows matched one to one).
    """
    store = TableStore(spark, target)
    known, aside = store.scan(RECORDS), store.scan(SET_ASIDE)
    feeds = {feed: read_feed(spark, location, feed) for feed in FEED_TABLES}
    pages = {feed: materialize(changed_pages(rows, known.filter(F.col("feed") == feed)), f"changed-{feed}")
             for feed, rows in feeds.items()}
    if all(found.isEmpty() for found in pages.values()):
        rows = {table: store.scan(table).count() for table in ALL_TABLES}
        return spark.createDataFrame([(t, n, n, 0, 0) for t, n in rows.items()], REPORT)
    on_pages = pages["users"].select(F.lit("users").alias("feed"), "page")
    for feed in ("products", "carts"):
        on_pages = on_pages.unionByName(pages[feed].select(F.lit(feed).alias("feed"), "page"))

    # The list of records as it stands now, and everything that stood or stands on a changed page.
    landed = {feed: materialize(current_rows(rows.join(pages[feed], "page", "left_semi").select(*rows.columns)), f"landed-{feed}")
              for feed, rows in feeds.items()}
    records = store.stage(known.join(on_pages, ["feed", "page"], "left_anti").select(*known.columns)
                          .unionByName(record_list(landed)), RECORDS)
    touched = materialize(known.join(on_pages, ["feed", "page"], "left_semi").select("feed", "id")
                          .unionByName(record_list(landed).select("feed", "id")).distinct(), "touched")
    of = lambda feed: touched.filter(F.col("feed") == feed).select("id")

    # A cart's first record can have moved, so carts with a touched id are judged again wherever they stand.
    carts = records.filter("feed = 'carts'")
    again = aside.filter("reason = 'repeated_cart'").join(of("carts"), "id", "left_semi").select(*aside.columns)
    still = aside.join(on_pages, ["feed", "page"], "left_anti").select(*aside.columns)
    still = still.join(again.select("feed", "page", "pos", "reason"), ["feed", "page", "pos", "reason"], "left_anti").select(*aside.columns)
    found = still.unionByName(repeated_carts(carts.join(of("carts"), "id", "left_semi")))
    for feed, rows in landed.items():
        found = found.unionByName(judged(feed, rows))
    set_aside = store.stage(found, SET_ASIDE)

    current = {feed: latest_landings(records.filter(F.col("feed") == feed)).select("page", "landing.fetch_id") for feed in feeds}

    def usable(feed: str, *fields: str) -> DataFrame:
        """The feed's usable records, read by landing; a landing written twice gives copies."""
        rows = read_feed(spark, location, feed, fields or None)
        return without(rows.join(current[feed], ["page", "fetch_id"], "left_semi").select(*rows.columns), feed, set_aside)

    update = Update(store)
    cart_ids = of("carts").withColumnRenamed("id", "cart_id")
    new_carts = materialize(usable("carts", "id", "price", "quantity").join(of("carts"), "id", "left_semi")
                            .dropDuplicates(["page", "pos"]), "new-carts")
    old_lines = materialize(store.scan("carts_table").join(cart_ids, "cart_id", "left_semi"), "old-lines")
    new_lines = materialize(T.carts_table(new_carts), "new-lines")
    update.swap("carts_table", "cart_id", cart_ids, new_lines)
    lines = update.now["carts_table"]

    # Buyers of touched carts, also of those without lines, can gain or lose their stub.
    buyers = (known.filter("feed = 'carts'").join(of("carts"), "id", "left_semi").select("user_id")
              .unionByName(new_carts.select(F.col("userId").alias("user_id"))))
    user_ids = materialize(buyers.unionByName(of("users").withColumnRenamed("id", "user_id")).filter("user_id is not null").distinct(),
                           "user-ids")
    listed = first_listing(usable("users").join(user_ids, F.col("id") == F.col("user_id"), "left_semi")
                           .dropDuplicates(["page", "pos"]), "id")
    naming = without(carts, "carts", set_aside).join(user_ids, "user_id", "left_semi").withColumnRenamed("user_id", "userId")
    changed_users = update.swap("users_table", "user_id", user_ids, T.users_table_from_first(listed, naming))
    users = update.now["users_table"]

    product_ids = materialize(old_lines.select("product_id").unionByName(new_lines.select("product_id"))
                              .unionByName(of("products").withColumnRenamed("id", "product_id")).distinct(), "product-ids")
    listings = usable("products").join(product_ids, F.col("id") == F.col("product_id"), "left_semi")
    dear = without(T.dear_cart_lines(read_feed(spark, location, "carts", ("id", "title", "price", "thumbnail"))
                                     .join(current["carts"], ["page", "fetch_id"], "left_semi"))
                   .join(product_ids, "product_id", "left_semi"), "carts", set_aside)
    changed_products = update.swap("products_table", "product_id", product_ids, T.products_from_lines(listings, dear))
    products = update.now["products_table"]

    def carts_with(keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Touched carts and those that name a changed key, with their lines."""
        found = materialize(lines.join(keys, key, "left_semi").select("cart_id").unionByName(cart_ids).distinct(), "stale-carts")
        return found, lines.join(found, "cart_id", "left_semi").select(*lines.columns)

    stale, own = carts_with(changed_users, "user_id")
    update.swap("user_transactions", "cart_id", stale, T.user_transactions(users, own))
    update.swap("cart_details", "cart_id", cart_ids, new_lines)
    stale, own = carts_with(changed_products, "product_id")
    update.swap("enriched_transactions", "cart_id", stale, T.enriched_transactions(own, products))
    own = lines.join(user_ids, "user_id", "left_semi").select(*lines.columns)
    update.swap("user_summaries", "user_id", user_ids, T.user_summaries(users, own))
    before, summary = store.scan("category_sales_summary"), materialize(T.category_sales_summary(lines, products), "summary")
    update.swap("category_sales_summary", "category", before.select("category").unionByName(summary.select("category")), summary)

    store.publish([RECORDS, SET_ASIDE, *[t for t in ALL_TABLES if sum(update.report[t][2:])]])
    return spark.createDataFrame([(t, *update.report[t]) for t in ALL_TABLES], REPORT)


REPORT = "table_name string, rows_before bigint, rows_after bigint, added bigint, removed bigint"
