"""The shop's base and reporting tables, built from the counted feed rows.

Base tables: ``users_table`` (user dimension, with stubs for buyers only
carts mention), ``products_table`` (catalogue products above the price
threshold, then products derived from cart lines) and ``carts_table`` (one
row per cart line). Reporting tables: ``user_transactions``,
``enriched_transactions``, ``user_summaries``, ``category_sales_summary`` and
``cart_details``.

Each builder takes DataFrames and returns a DataFrame; the ``*_job``
functions take a session and a landing location and read the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketlake.functions.money import mean_round_half_up, mean_round_twice
from basketlake.functions.text import (strip_whitespace, THUMBNAIL_CATEGORY_PIECE, thumbnail_category,
                                       thumbnail_too_short)
from basketlake.operators.nested import explode_lines, stub_rows
from basketlake.operators.ordering import first_by_order, first_listing
from basketlake.session import materialize
from basketlake.sources.feeds import counted_feed

# Products enter the product dimension only when priced strictly above this.
MIN_PRODUCT_PRICE = 50

USER_ATTRIBUTES = [("first_name", "string"), ("last_name", "string"), ("gender", "string"),
                   ("age", "int"), ("street", "string"), ("city", "string"),
                   ("postal_code", "string")]
USER_COLUMNS = ["user_id"] + [c for c, _ in USER_ATTRIBUTES]
PRODUCT_COLUMNS = ["product_id", "name", "category", "brand", "price"]
CART_COLUMNS = ["cart_id", "user_id", "product_id", "quantity", "price", "total_cart_value"]


# ---------------------------------------------------------------- cart lines

LINE_FIELDS = ("id", "title", "price", "quantity", "thumbnail")
# Name of each line field in the exploded line table.
LINE_COLUMN = {"id": "product_id", "title": "title", "price": "price", "quantity": "quantity",
               "thumbnail": "thumbnail", "discountPercentage": "discount_percentage"}


def cart_lines(carts: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    """Counted carts exploded to lines, with document order kept.

    Columns: cart_id, user_id, total_cart_value, page, pos, line_pos and the
    requested line fields (product_id, title, price, quantity, thumbnail).
    When lines have texts that were not requested, only the requested fields
    are zipped from the ``products`` list, so the Parquet scan passes over
    those texts; otherwise the list is exploded as it is, which is faster. An
    empty or NULL list gives no line.
    """
    spare_text = any(f.name not in fields and isinstance(f.dataType, StringType)
                     for f in carts.schema["products"].dataType.elementType)
    listed = F.arrays_zip(*[F.col(f"products.{f}") for f in fields]) if spare_text else F.col("products")
    lines = explode_lines(carts.withColumn("_lines", listed), "_lines",
                          ["id", "userId", "total", "page", "pos"])
    return lines.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("user_id"),
        F.col("total").alias("total_cart_value"), "page", "pos", "line_pos",
        *[F.col(f"line.{f}").alias(LINE_COLUMN[f]) for f in fields])


def carts_table(carts: DataFrame) -> DataFrame:
    """One row per cart line: no filter, no deduplication, NULLs passed through."""
    return cart_lines(carts, ("id", "price", "quantity")).select(*CART_COLUMNS)


# ---------------------------------------------------------------- users

def users_table(users: DataFrame, carts: DataFrame) -> DataFrame:
    """User dimension: feed users first (document order), then one stub per cart.

    One row per user_id, the first candidate taken whole. A feed listing
    always comes before any stub, and stubs (the cart's userId, every
    attribute NULL) are all alike, so: each feed id keeps its first listing,
    and the distinct userIds of carts that no feed row lists become stubs --
    a NULL userId included, as one all-NULL row. Text is kept exactly.
    """
    first = first_listing(users.select("id", "firstName", "lastName", "gender", "age", "address",
                                       "page", "pos"), "id")
    return users_table_from_first(first, carts)


def users_table_from_first(first_users: DataFrame, carts: DataFrame) -> DataFrame:
    """``users_table`` given each feed user id's first counted listing."""
    feed_rows = first_users.select(
        F.col("id").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "age",
        F.col("address.address").alias("street"), F.col("address.city").alias("city"),
        F.col("address.postalCode").alias("postal_code"))
    buyers = carts.select(F.col("userId").alias("user_id")).distinct()
    unlisted = buyers.join(first_users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return feed_rows.unionByName(stub_rows(unlisted, "user_id", USER_ATTRIBUTES))


# ---------------------------------------------------------------- products

def dear_cart_lines(carts: DataFrame, min_price=MIN_PRODUCT_PRICE) -> DataFrame:
    """Cart lines priced above ``min_price``, from which products can be derived."""
    lines = cart_lines(carts, ("id", "title", "price", "thumbnail"))
    return lines.filter(F.col("price") > F.lit(min_price))


def _usable_thumbnail() -> Column:
    """The thumbnail of a qualifying cart line, from which a product can be derived.

    A line without title or thumbnail, or whose thumbnail has too few pieces,
    stops the job: the product it should yield cannot be built.
    """
    broken = F.col("title").isNull() | thumbnail_too_short("thumbnail")
    message = F.concat(F.lit("cart line cannot yield a product (cart "),
                       F.coalesce(F.col("cart_id").cast("string"), F.lit("NULL")),
                       F.lit(", line "), F.col("line_pos").cast("string"),
                       F.lit("): NULL title or thumbnail without piece "),
                       F.lit(str(THUMBNAIL_CATEGORY_PIECE)))
    return F.when(broken, F.raise_error(message)).otherwise(F.col("thumbnail"))


def cart_products(carts: DataFrame, min_price=MIN_PRODUCT_PRICE) -> DataFrame:
    """One candidate product per cart line priced above ``min_price``; nothing merged."""
    name = strip_whitespace("title")
    return dear_cart_lines(carts, min_price).select(
        "product_id", name.alias("name"), thumbnail_category(_usable_thumbnail()).alias("category"),
        name.alias("brand"), "price")


def products_table(products: DataFrame, carts: DataFrame, min_price=MIN_PRODUCT_PRICE) -> DataFrame:
    """Product dimension: catalogue rows above ``min_price``, then cart-derived rows.

    The price filter runs on each source before the choice, so a catalogue
    product at or below the threshold can return through a dearer cart line.
    Per product_id the first candidate (catalogue in document order, then cart
    lines in cart and line order) is taken whole. Catalogue text is not stripped.
    """
    return products_from_lines(products, dear_cart_lines(carts, min_price), min_price)


def products_from_lines(products: DataFrame, dear_lines: DataFrame, min_price=MIN_PRODUCT_PRICE) -> DataFrame:
    """``products_table`` given the cart lines priced above ``min_price``.

    Every line is checked, but name, brand and category are derived only from
    the line that is taken for a product, not from all that name it.
    """
    catalogue = (products.filter(F.col("price") > F.lit(min_price))
                 .select(F.col("id").alias("product_id"), F.col("title").alias("name"),
                         "category", "brand", "price", F.lit(0).alias("_source"),
                         "page", "pos", F.lit(0).alias("line_pos")))
    lines = dear_lines.select("product_id", F.col("title").alias("name"), _usable_thumbnail().alias("category"),
                              F.lit(None).cast("string").alias("brand"), "price", F.lit(1).alias("_source"),
                              "page", "pos", "line_pos")
    chosen = first_by_order(catalogue.unionByName(lines).withColumn("_from_line", F.col("_source") == 1),
                            ["product_id"], ["_source", "page", "pos", "line_pos"], [*PRODUCT_COLUMNS[1:], "_from_line"])

    def either(derived: Column, listed: str) -> Column:
        return F.when(F.col("_from_line"), derived).otherwise(F.col(listed)).alias(listed)

    return chosen.select("product_id", either(strip_whitespace("name"), "name"), either(thumbnail_category("category"), "category"),
                         either(strip_whitespace("name"), "brand"), "price")


# ---------------------------------------------------------------- reporting tables

def user_transactions(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Every cart line with its buyer's attributes; user_id is the user side's.

    A line whose user is missing (or NULL) keeps its place with NULL user
    columns. Adaptive execution splits a buyer that holds a large share of
    all lines across several join tasks.
    """
    u = users.select(*[F.col(c).alias(f"u_{c}") for c in USER_COLUMNS])
    joined = lines.join(u, lines["user_id"] == u["u_user_id"], "left")
    return joined.select(
        F.col("u_user_id").alias("user_id"), "cart_id",
        *[F.col(f"u_{c}").alias(c) for c, _ in USER_ATTRIBUTES],
        "product_id", "quantity", "price", "total_cart_value")


def enriched_transactions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every cart line with product name, category and brand; a NULL line price takes the catalogue's."""
    p = products.select(F.col("product_id").alias("p_product_id"), F.col("name").alias("product_name"),
                        F.col("category"), F.col("brand"), F.col("price").alias("p_price"))
    joined = lines.join(p, lines["product_id"] == p["p_product_id"], "left")
    return joined.select(
        "cart_id", "user_id", "product_id", "quantity",
        F.coalesce(F.col("price"), F.col("p_price")).alias("price"),
        "total_cart_value", "product_name", "category", "brand")


def user_summaries(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user: the line-weighted mean cart total, rounded to 3 then 2 places, and units.

    Equivalent to grouping ``user_transactions`` by (user_id, first_name,
    age, city): the user dimension has one row per user_id, so the lines are
    aggregated per user_id first (map-side, before any shuffle) and only the
    per-user results meet the dimension.
    """
    per_user = lines.groupBy("user_id").agg(
        F.sum("total_cart_value").alias("_sum"), F.count("total_cart_value").alias("_n"),
        F.sum("quantity").alias("total_items"))
    u = users.select(F.col("user_id").alias("u_user_id"), "first_name", "age", "city")
    joined = per_user.join(u, per_user["user_id"] == u["u_user_id"], "left")
    return joined.select(
        F.col("u_user_id").alias("user_id"), "first_name",
        mean_round_twice(F.col("_sum"), F.col("_n")).alias("total_spend"),
        F.col("total_items").cast("bigint").alias("total_items"), "age", "city")


def category_sales_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per non-NULL category: line-weighted mean cart total (rounded once) and units.

    Lines are aggregated per product_id before the join, so the join sees one
    row per product instead of every line of a popular product.
    """
    per_product = lines.groupBy("product_id").agg(
        F.sum("total_cart_value").alias("_sum"), F.count("total_cart_value").alias("_n"),
        F.sum("quantity").alias("_units"))
    p = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    per_category = (per_product.join(p, "product_id", "inner").groupBy("category")
                    .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"),
                         F.sum("_units").alias("_units")))
    return per_category.select(
        "category", mean_round_half_up(F.col("_sum"), F.col("_n")).alias("total_sales"),
        F.col("_units").cast("bigint").alias("total_items_sold"))


def cart_details(transactions: DataFrame) -> DataFrame:
    """The six cart columns of the buyer-enriched lines."""
    return transactions.select(*CART_COLUMNS)


# ---------------------------------------------------------------- building blocks for jobs

class ShopTables:
    """Lazily built tables over one landing location, sharing the counted feeds."""

    def __init__(self, spark: SparkSession, location: str, min_price=MIN_PRODUCT_PRICE):
        self.spark, self.location, self.min_price = spark, location, min_price
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, users: DataFrame, products: DataFrame, carts: DataFrame) -> ShopTables:
        """Tables over counted feed records that are already at hand (stored, as they are read more than once)."""
        shop = cls(users.sparkSession, "")
        shop._cache = {"users_feed": users, "products_feed": products, "carts_feed": carts}
        return shop

    def use_users(self, users: DataFrame) -> None:
        """Take these rows as the user dimension of every table built from now on."""
        self._cache["users"] = users

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def users_feed(self) -> DataFrame:
        return self._get("users_feed", lambda: counted_feed(self.spark, self.location, "users"))

    @property
    def products_feed(self) -> DataFrame:
        return self._get("products_feed", lambda: counted_feed(self.spark, self.location, "products"))

    @property
    def carts_feed(self) -> DataFrame:
        return self._get("carts_feed", lambda: counted_feed(self.spark, self.location, "carts"))

    def first_listings(self, feed: str, *line_fields: str) -> DataFrame:
        """Counted rows of a feed, each id once by its first listing in document order."""
        whole = f"{feed}_feed"
        if whole in self._cache:  # already built (or written) whole: reuse it
            return self._get(f"first:{feed}", lambda: first_listing(self._cache[whole], "id"))
        fields = line_fields if feed == "carts" and line_fields else None
        return self._get(f"first:{feed}:{','.join(line_fields)}", lambda: counted_feed(
            self.spark, self.location, feed, fields, first_by="id"))

    def carts_with(self, *line_fields: str) -> DataFrame:
        """Counted carts whose line structs carry only ``line_fields`` (a narrower scan)."""
        if "carts_feed" in self._cache:  # already built (or written) whole: reuse it
            return self.carts_feed
        return self._get(f"carts_with:{','.join(line_fields)}", lambda: counted_feed(
            self.spark, self.location, "carts", line_fields))

    @property
    def carts_lines_feed(self) -> DataFrame:
        """Counted carts with only the line fields the line table needs (id, price, quantity)."""
        return self.carts_with("id", "price", "quantity")

    @property
    def users(self) -> DataFrame:
        return self._get("users", lambda: users_table_from_first(self.first_listings("users"),
                                                                 self.carts_with("id")))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: products_table(
            self.products_feed, self.carts_with("id", "title", "price", "thumbnail"), self.min_price))

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: carts_table(self.carts_lines_feed))

    @property
    def transactions(self) -> DataFrame:
        return self._get("transactions", lambda: user_transactions(self.users, self.lines))

    @property
    def enriched(self) -> DataFrame:
        return self._get("enriched", lambda: enriched_transactions(self.lines, self.products))

    # Tables whose built copy the properties above reuse.
    _SHARED = {"users_table": "users", "products_table": "products", "carts_table": "lines",
               "user_transactions": "transactions", "enriched_transactions": "enriched"}
    # What each table is built from.
    DEPENDS = {"user_transactions": ["users_table", "carts_table"],
               "enriched_transactions": ["carts_table", "products_table"],
               "user_summaries": ["users_table", "carts_table"],
               "category_sales_summary": ["carts_table", "products_table"],
               "cart_details": ["user_transactions"]}
    ORDER = ["users_table", "products_table", "carts_table", "user_transactions", "enriched_transactions",
             "user_summaries", "category_sales_summary", "cart_details"]

    def materialize_feeds(self) -> None:
        """Compute the counted feeds once and keep them as written tables."""
        for feed in ("users_feed", "products_feed", "carts_feed"):
            self._cache[feed] = materialize(getattr(self, feed), f"counted-{feed}")

    def materialize(self, names, write=materialize) -> dict[str, DataFrame]:
        """Build the named tables (and what they are built from) once each, as written tables.

        ``write`` stores a table under its name and reads it back; tables that are only needed on the way go
        to the scratch folder.
        """
        needed, stack = set(), list(names)
        while stack:
            name = stack.pop()
            if name not in needed:
                needed.add(name)
                stack.extend(self.DEPENDS.get(name, []))
        for name in self.ORDER:
            if name in needed and f"table:{name}" not in self._cache:
                built = (write if name in names else materialize)(self.table(name), name)
                self._cache[f"table:{name}"] = built
                if name in self._SHARED:
                    self._cache[self._SHARED[name]] = built
        return {name: self._cache[f"table:{name}"] for name in names}

    def table(self, name: str) -> DataFrame:
        if f"table:{name}" in self._cache:
            return self._cache[f"table:{name}"]
        builders = {
            "users_table": lambda: self.users,
            "products_table": lambda: self.products,
            "carts_table": lambda: self.lines,
            "user_transactions": lambda: self.transactions,
            "enriched_transactions": lambda: self.enriched,
            "user_summaries": lambda: user_summaries(self.users, self.lines),
            "category_sales_summary": lambda: category_sales_summary(self.lines, self.products),
            "cart_details": lambda: cart_details(self.transactions),
        }
        return builders[name]()


def cart_products_job(spark: SparkSession, location: str) -> DataFrame:
    return cart_products(counted_feed(spark, location, "carts"))


def user_transactions_job(spark: SparkSession, location: str) -> DataFrame:
    return ShopTables(spark, location).transactions


def enriched_transactions_job(spark: SparkSession, location: str) -> DataFrame:
    return ShopTables(spark, location).enriched


def user_summaries_job(spark: SparkSession, location: str) -> DataFrame:
    return ShopTables(spark, location).table("user_summaries")


def category_sales_summary_job(spark: SparkSession, location: str) -> DataFrame:
    return ShopTables(spark, location).table("category_sales_summary")


def cart_details_job(spark: SparkSession, location: str) -> DataFrame:
    return ShopTables(spark, location).table("cart_details")
