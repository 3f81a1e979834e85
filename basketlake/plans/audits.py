"""Data audits of the landed feeds: what the table builds silently decide.

Keep-first deduplication discards listings, cart prices drift from the
catalogue, stated totals disagree with their lines, thumbnails lack a
category, pages are landed twice. Each audit returns the offending rows so a
team can watch feed quality over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.money import line_amount
from basketlake.functions.text import thumbnail_category, thumbnail_malformed
from basketlake.plans.tables import MIN_PRODUCT_PRICE, ShopTables, cart_lines
from basketlake.schemas import FEED_TABLES, LANDING_COLUMNS
from basketlake.sources.feeds import fetch_log, read_feed


def _content_columns(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in LANDING_COLUMNS]


def dedup_conflicts_of(feed: DataFrame, feed_name: str) -> DataFrame:
    """Ids listed more than once with different content, for one counted feed.

    A narrow count finds the ids listed more than once; only their rows are
    compared whole: reduced per id to the count of distinct contents and the
    first row, then, for ids with two or more contents, joined back to their
    rows to name the columns that differ.
    """
    content = _content_columns(feed)
    others = [c for c in content if c != "id"]
    repeated = feed.groupBy("id").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select("id")
    feed = feed.join(repeated, "id", "left_semi")
    per_id = feed.groupBy("id").agg(
        F.count_distinct(F.struct(*others)).alias("listings"),
        F.min_by(F.struct(F.col("page").alias("kept_page"), F.col("pos").alias("kept_pos"),
                          *[F.col(c).alias(f"_first_{c}") for c in others]),
                 F.struct("page", "pos")).alias("_first"))
    conflicts = per_id.filter(F.col("listings") >= 2).select("id", "listings", "_first.*")
    rows = feed.select("id", *others).join(conflicts, "id")
    flags = [F.max((~F.col(c).eqNullSafe(F.col(f"_first_{c}"))).cast("int")).alias(f"_d_{c}")
             for c in others]
    per_conflict = rows.groupBy("id", "listings", "kept_page", "kept_pos").agg(*flags)
    names = sorted(others)
    differing = F.filter(F.array(*[F.when(F.col(f"_d_{c}") == 1, F.lit(c)) for c in names]),
                         lambda x: x.isNotNull())
    return per_conflict.select(F.lit(feed_name).alias("feed"), "id", "listings", "kept_page",
                               "kept_pos", differing.alias("differing"))


def dedup_conflicts(users_feed: DataFrame, products_feed: DataFrame) -> DataFrame:
    return dedup_conflicts_of(users_feed, "users").unionByName(
        dedup_conflicts_of(products_feed, "products"))


def catalogue_first(first_products: DataFrame) -> DataFrame:
    """Catalogue price and category of each product's first counted listing, whatever its price."""
    return first_products.select("id", "price", "category")


def price_discrepancy_audit(lines: DataFrame, first_products: DataFrame) -> DataFrame:
    """Cart lines priced differently from the product's first catalogue listing."""
    catalogue = catalogue_first(first_products).select(
        F.col("id").alias("product_id"), F.col("price").alias("catalogue_price"))
    priced = lines.filter(F.col("price").isNotNull() & F.col("product_id").isNotNull())
    joined = priced.join(catalogue.filter(F.col("catalogue_price").isNotNull()), "product_id")
    return (joined.filter(F.col("price") != F.col("catalogue_price"))
            .select("cart_id", "product_id", F.col("price").alias("line_price"), "catalogue_price",
                    (F.col("price") - F.col("catalogue_price")).cast("decimal(19,2)").alias("diff")))


def cart_total_mismatch(first_carts: DataFrame) -> DataFrame:
    """Carts (each id once, by first listing) whose stated total differs from the sum of their lines."""
    first = first_carts.filter(
        F.col("total").isNotNull() & F.col("products").isNotNull())
    line_sum = F.aggregate(
        "products", F.lit(0).cast("decimal(38,2)"),
        lambda acc, line: (acc + line_amount(line["quantity"], line["price"])).cast("decimal(38,2)"))
    with_sum = first.select(F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), "total",
                            line_sum.alias("line_sum"))
    return (with_sum.filter(F.col("line_sum").isNotNull() & (F.col("total") != F.col("line_sum")))
            .select("cart_id", "user_id", "total", "line_sum",
                    (F.col("total") - F.col("line_sum")).cast("decimal(38,2)").alias("diff")))


def malformed_thumbnails(first_carts: DataFrame, min_price=MIN_PRODUCT_PRICE) -> DataFrame:
    """Lines (carts each once, by first listing) whose thumbnail yields no category.

    ``fails_job`` flags the lines that would stop the product build.
    """
    lines = cart_lines(first_carts, ("id", "price", "thumbnail"))
    return (lines.filter(thumbnail_malformed("thumbnail"))
            .select("cart_id", F.col("line_pos").cast("int").alias("line_pos"), "product_id", "price",
                    "thumbnail",
                    (F.col("price").isNotNull() & (F.col("price") > F.lit(min_price))).alias("fails_job")))


def category_mismatch_audit(carts_feed: DataFrame, first_products: DataFrame) -> DataFrame:
    """Products whose thumbnail category differs from their first catalogue listing's category."""
    catalogue = (catalogue_first(first_products).filter(F.col("category").isNotNull())
                 .select(F.col("id").alias("product_id"), F.col("category").alias("catalogue_category")))
    lines = cart_lines(carts_feed, ("id", "thumbnail")).filter(~thumbnail_malformed("thumbnail"))
    per_pair = (lines.select("product_id", thumbnail_category("thumbnail").alias("thumbnail_category"))
                .groupBy("product_id", "thumbnail_category").agg(F.count("*").alias("lines")))
    joined = per_pair.join(catalogue, "product_id")
    return (joined.filter(F.col("thumbnail_category") != F.col("catalogue_category"))
            .select("product_id", "catalogue_category", "thumbnail_category", "lines"))


def repeated_cart_listings(carts_feed: DataFrame) -> DataFrame:
    """Cart ids with two or more counted rows, their pages, and whether the rows are identical.

    Repeated ids are found by a narrow count first; only their rows are
    compared whole.
    """
    compared = [c for c in carts_feed.columns if c not in ("page", "pos")]
    repeated_ids = (carts_feed.groupBy("id").agg(F.count("*").alias("_n"))
                    .filter(F.col("_n") > 1).select("id"))
    listed = carts_feed.join(repeated_ids, "id", "left_semi")
    return (listed.groupBy(F.col("id").alias("cart_id"))
            .agg(F.count("*").alias("listings"),
                 F.array_sort(F.collect_set("page")).alias("pages"),
                 (F.count_distinct(F.struct(*compared)) == 1).alias("identical"))
            .filter(F.col("listings") >= 2))


def _landing_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per (feed, page, fetch_id) of the raw landed rows: rows, distinct positions, fetch time."""
    parts = []
    for feed, table in FEED_TABLES.items():
        raw = read_feed(spark, location, feed)
        parts.append(raw.groupBy("page", "fetch_id").agg(
            F.count("*").alias("rows"), F.count_distinct("pos").alias("distinct_rows"),
            F.max("fetched_at").alias("fetched_at")).withColumn("feed", F.lit(feed)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_page_landings(spark: SparkSession, location: str) -> DataFrame:
    """Pages stored more than once (by a later fetch or a repeated write) and their surplus rows.

    Rows equal in (fetch_id, pos) are copies (a repeated write stores a page again), so the
    distinct rows of a landing are its distinct positions; the work is a
    narrow aggregate per (page, fetch_id), never a comparison of whole rows.
    """
    per_landing = _landing_summary(spark, location)
    latest = F.max_by(F.col("distinct_rows"), F.struct("fetched_at", "fetch_id"))
    per_page = per_landing.groupBy("feed", "page").agg(
        F.count("*").alias("landings"), F.sum("rows").alias("stored_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        latest.alias("_latest_rows"))
    return (per_page.filter((F.col("landings") > 1) | (F.col("stored_rows") > F.col("distinct_rows")))
            .select("feed", "page", "landings", "stored_rows", "distinct_rows", "first_fetched_at",
                    "last_fetched_at", (F.col("stored_rows") - F.col("_latest_rows")).alias("extra_rows")))


def late_landings(spark: SparkSession, location: str, cutoff=None) -> DataFrame:
    """Pages whose current copy landed after the cut-off (default: first fetch + 6 hours)."""
    per_landing = _landing_summary(spark, location)
    if cutoff is None:
        first = fetch_log(spark, location).select(F.min("fetched_at")).scalar()
        cutoff_col = first + F.expr("INTERVAL 6 HOURS")
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp")
    per_page = per_landing.groupBy("feed", "page").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "distinct_rows"),
                 F.struct("fetched_at", "fetch_id")).alias("_latest"),
        F.count("*").alias("_landings"))
    return (per_page.filter(F.col("_latest.fetched_at") > cutoff_col)
            .select("feed", "page", F.col("_latest.fetch_id").alias("fetch_id"),
                    F.col("_latest.fetched_at").alias("fetched_at"),
                    F.col("_latest.distinct_rows").alias("records"),
                    (F.col("_landings") - 1).alias("earlier_landings")))


def never_sold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products of the product dimension that no cart line names."""
    sold = lines.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", "name", "category", "brand", "price")


def inactive_users(users: DataFrame, users_feed: DataFrame, carts_feed: DataFrame) -> DataFrame:
    """Feed users with no counted cart at all, empty carts included."""
    listed = users_feed.select(F.col("id").alias("user_id")).distinct()
    buyers = carts_feed.filter(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id")).distinct()
    return (users.join(listed, "user_id", "left_semi").join(buyers, "user_id", "left_anti")
            .select("user_id", "first_name", "last_name", "city"))


# ---------------------------------------------------------------- jobs

def dedup_conflicts_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return dedup_conflicts(t.users_feed, t.products_feed)


def price_discrepancy_audit_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return price_discrepancy_audit(t.lines, t.first_listings("products"))


def cart_total_mismatch_job(spark: SparkSession, location: str) -> DataFrame:
    return cart_total_mismatch(ShopTables(spark, location).first_listings("carts", "quantity", "price"))


def malformed_thumbnails_job(spark: SparkSession, location: str) -> DataFrame:
    return malformed_thumbnails(ShopTables(spark, location).first_listings("carts", "id", "price", "thumbnail"))


def category_mismatch_audit_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return category_mismatch_audit(t.carts_with("id", "thumbnail"), t.first_listings("products"))


def repeated_cart_listings_job(spark: SparkSession, location: str) -> DataFrame:
    return repeated_cart_listings(ShopTables(spark, location).carts_feed)


def duplicate_page_landings_job(spark: SparkSession, location: str) -> DataFrame:
    return duplicate_page_landings(spark, location)


def late_landings_job(spark: SparkSession, location: str) -> DataFrame:
    return late_landings(spark, location)


def never_sold_products_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return never_sold_products(t.products, t.lines)


def inactive_users_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return inactive_users(t.users, t.users_feed, t.carts_feed)


def current_landing_job(spark: SparkSession, location: str) -> DataFrame:
    """The landed cart rows as the raw zone holds them: one copy per page, latest fetch."""
    return ShopTables(spark, location).carts_feed

