"""Sales reports over the shop tables.

The reporting tables keep line-weighted averages as the shop defines them;
these reports answer the questions those averages only approximate: true
spend per buyer (each cart's stated total counted once), revenue per
category, brand and city, season totals, distributions and top-k lists.

Plans aggregate cart lines to the coarsest key they can (per product, per
(buyer, cart)) before meeting a dimension, so a popular product or a buyer
holding a large share of all carts is reduced map-side instead of flowing
through a join as millions of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.functions.money import line_amount, mean_round_half_up
from basketlake.plans.tables import ShopTables

REVENUE = "decimal(38,2)"


# ---------------------------------------------------------------- buyer level

def per_buyer_cart(lines: DataFrame) -> DataFrame:
    """Lines reduced to one row per (user_id, cart_id): units, revenue, stated total."""
    return (lines.filter(F.col("cart_id").isNotNull())
            .groupBy("user_id", "cart_id")
            .agg(F.sum("quantity").alias("units"),
                 F.sum(line_amount("quantity", "price")).alias("revenue"),
                 F.max("total_cart_value").alias("cart_total")))


def _with_user_side(per_cart: DataFrame, users: DataFrame, attributes: list[str]) -> DataFrame:
    """Replace user_id by the user dimension's (NULL when absent) and add attributes."""
    u = users.select(F.col("user_id").alias("u_user_id"), *attributes)
    joined = per_cart.join(u, per_cart["user_id"] == u["u_user_id"], "left")
    return joined.drop("user_id").withColumnRenamed("u_user_id", "user_id")


def purchaser_spend(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Per buyer: city, carts, units and true spend (each cart's stated total once)."""
    per_buyer = (per_buyer_cart(lines).groupBy("user_id")
                 .agg(F.count("cart_id").alias("carts"),
                      F.sum("units").cast("bigint").alias("units"),
                      F.sum("cart_total").cast(REVENUE).alias("spend")))
    return _with_user_side(per_buyer, users, ["city"]).select("user_id", "city", "carts", "units", "spend")


def top_spenders(users: DataFrame, lines: DataFrame, k: int = 100) -> DataFrame:
    """The k buyers with the greatest true spend; ties go to the smaller user_id.

    ``orderBy(...).limit(k)`` keeps k rows per task before one merge, so only
    k rows ever meet in one place; ranks are numbered on those k rows.
    """
    spend = purchaser_spend(users, lines).filter(
        F.col("user_id").isNotNull() & F.col("spend").isNotNull())
    order = [F.col("spend").desc(), F.col("user_id").asc()]
    top = spend.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "user_id", "city", "carts", "units", "spend")


def city_revenue(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Line revenue, units, buyers and carts per buyer city (NULL city is a group)."""
    per_cart = (lines.groupBy("user_id", "cart_id")
                .agg(F.sum("quantity").alias("units"),
                     F.sum(line_amount("quantity", "price")).alias("revenue")))
    per_cart = _with_user_side(per_cart, users, ["city"])
    return (per_cart.groupBy("city")
            .agg(F.count_distinct("user_id").alias("buyers"),
                 F.count_distinct("cart_id").alias("carts"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


def demographic_spend(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Line revenue, units and buyers per gender and ten-year age band."""
    per_user = (lines.groupBy("user_id")
                .agg(F.sum("quantity").alias("units"),
                     F.sum(line_amount("quantity", "price")).alias("revenue")))
    per_user = _with_user_side(per_user, users, ["gender", "age"])
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (per_user.withColumn("age_band", band)
            .groupBy("gender", "age_band")
            .agg(F.count("user_id").alias("buyers"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(REVENUE).alias("revenue")))


# ---------------------------------------------------------------- product level

def per_product_lines(lines: DataFrame) -> DataFrame:
    """Lines reduced to one row per product_id, keeping what enrichment needs.

    The catalogue price fills a missing line price, so revenue is split into
    the part with a known line price and the units still to be priced.
    """
    has_q = F.col("quantity").isNotNull()
    no_price = F.col("price").isNull()
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(line_amount("quantity", "price")).alias("known_revenue"),
        F.count_if(has_q & ~no_price).alias("known_lines"),
        F.sum(F.when(no_price, F.col("quantity"))).alias("unpriced_units"),
        F.count_if(has_q & no_price).alias("unpriced_lines"),
        F.count("*").alias("lines"))


def _enriched_revenue() -> F.Column:
    """Revenue of a product row from ``per_product_lines`` joined to its catalogue price."""
    filled = line_amount(F.col("unpriced_units"), F.col("p_price"))
    contributing = F.col("known_lines") + F.when(F.col("p_price").isNotNull(),
                                                 F.col("unpriced_lines")).otherwise(0)
    return F.when(contributing > 0,
                  F.coalesce(F.col("known_revenue"), F.lit(0)) + F.coalesce(filled, F.lit(0)))


def product_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product_id of the lines: units, revenue as enriched lines give it, and attributes."""
    p = products.select(F.col("product_id").alias("p_product_id"), F.col("name").alias("product_name"),
                        "category", "brand", F.col("price").alias("p_price"))
    per_product = per_product_lines(lines)
    joined = per_product.join(p, per_product["product_id"] == p["p_product_id"], "left")
    return joined.select("product_id", "product_name", "category", "brand", "units", "lines",
                         _enriched_revenue().alias("revenue"))


def category_revenue_ranking(lines: DataFrame, products: DataFrame, k: int | None = None) -> DataFrame:
    """Categories by line revenue, highest first; uncategorised lines form the NULL group.

    The number of categories is set by the catalogue's taxonomy, not by data
    volume, so numbering them in one ordered window is cheap.
    """
    per_category = (product_revenue(lines, products).groupBy("category")
                    .agg(F.sum("revenue").cast(REVENUE).alias("revenue"),
                         F.sum("units").cast("bigint").alias("units")))
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    ranked = per_category.withColumn("rank", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select("category", "revenue", "units", "rank")


def top_products_by_revenue(lines: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """The k products with the greatest line revenue; ties go to the smaller product_id."""
    carts = (lines.filter(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count_distinct("cart_id").alias("carts")))
    revenue = product_revenue(lines.filter(F.col("product_id").isNotNull()), products)
    per_product = revenue.join(carts, "product_id")
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_id", "product_name",
                         F.col("revenue").cast(REVENUE).alias("revenue"),
                         F.col("units").cast("bigint").alias("units"), "carts")


def brand_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, units and distinct products per brand, with share of all revenue."""
    per_brand = (product_revenue(lines, products).groupBy("brand")
                 .agg(F.sum("revenue").cast(REVENUE).alias("revenue"),
                      F.sum("units").cast("bigint").alias("units"),
                      F.count("product_id").alias("products")))
    total = per_brand.select(F.sum("revenue")).scalar()
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return per_brand.select("brand", "revenue", "units", "products", share.alias("share"))


def category_buyer_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Exact distinct buyers, carts and lines per (non-NULL) product category."""
    per_key = lines.groupBy("product_id", "cart_id", "user_id").agg(F.count("*").alias("lines"))
    p = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    return (per_key.join(p, "product_id").groupBy("category")
            .agg(F.count_distinct("user_id").alias("buyers"),
                 F.count_distinct("cart_id").alias("carts"),
                 F.sum("lines").cast("bigint").alias("lines")))


def total_sales(lines: DataFrame) -> DataFrame:
    """One row of season totals: sales, carts, buyers and units; one row even when empty."""
    per_cart = (lines.groupBy("cart_id")
                .agg(F.max("total_cart_value").alias("cart_total"), F.sum("quantity").alias("units"))
                .select("cart_id", "cart_total", "units", F.lit(None).cast("bigint").alias("buyer")))
    buyers = (lines.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
              .select(F.lit(None).cast("bigint").alias("cart_id"),
                      F.lit(None).cast("decimal(18,2)").alias("cart_total"),
                      F.lit(None).cast("bigint").alias("units"), F.col("user_id").alias("buyer")))
    return per_cart.unionByName(buyers).agg(
        F.sum("cart_total").cast(REVENUE).alias("sales"), F.count("cart_id").alias("carts"),
        F.count("buyer").alias("buyers"), F.sum("units").cast("bigint").alias("units"))


def missing_reference_audit(users_feed: DataFrame, products_feed: DataFrame,
                            carts_feed: DataFrame, lines: DataFrame) -> DataFrame:
    """User and product ids that carts mention but the user and product feeds lack."""
    user_mentions = (carts_feed.filter(F.col("userId").isNotNull())
                     .groupBy(F.col("userId").alias("id")).agg(F.count("*").alias("mentions")))
    product_mentions = (lines.filter(F.col("product_id").isNotNull())
                        .groupBy(F.col("product_id").alias("id")).agg(F.count("*").alias("mentions")))
    known_users = users_feed.select("id").distinct()
    known_products = products_feed.select("id").distinct()
    users_missing = user_mentions.join(known_users, "id", "left_anti").select(
        F.lit("user").alias("kind"), "id", "mentions")
    products_missing = product_mentions.join(known_products, "id", "left_anti").select(
        F.lit("product").alias("kind"), "id", "mentions")
    return users_missing.unionByName(products_missing)


# ---------------------------------------------------------------- distributions

def basket_size_distribution(first_carts: DataFrame) -> DataFrame:
    """Carts by number of lines, with the units they hold.

    ``first_carts`` holds each counted cart id once, by its first listing.
    """
    first = first_carts.filter(F.col("products").isNotNull())
    units = F.aggregate("products", F.lit(0).cast("bigint"),
                        lambda acc, line: acc + F.coalesce(line["quantity"], F.lit(0).cast("bigint")))
    return (first.select(F.size("products").cast("int").alias("lines"), units.alias("units"))
            .groupBy("lines").agg(F.count("*").alias("carts"), F.sum("units").cast("bigint").alias("units")))


# Value bands of stated cart totals: (label, lower bound included, upper bound excluded).
VALUE_BANDS = [("0-25", 0, 25), ("25-50", 25, 50), ("50-100", 50, 100), ("100-250", 100, 250),
               ("250-500", 250, 500), ("500-1000", 500, 1000), ("1000+", 1000, None)]


def value_band(total: F.Column) -> F.Column:
    band = F.when(total < 0, F.lit("negative"))
    for label, low, high in VALUE_BANDS:
        cond = total >= low if high is None else (total >= low) & (total < high)
        band = band.when(cond, F.lit(label))
    return band


def cart_value_bands(first_carts: DataFrame) -> DataFrame:
    """Carts (each id once, by first listing) by stated total in fixed bands, with each band's value."""
    first = first_carts
    return (first.select(value_band(F.col("total")).alias("band"), "total")
            .groupBy("band").agg(F.count("*").alias("carts"),
                                 F.sum("total").cast(REVENUE).alias("value")))


def category_price_stats(products: DataFrame) -> DataFrame:
    """Per category: products, priced, min, lower median, max and exact mean price.

    The lower median is found from counts per (category, price) and their
    running totals, so a category with very many products never has to be
    held or sorted as one group -- only its distinct prices are.
    """
    per_category = products.groupBy("category").agg(
        F.count("*").alias("products"), F.count("price").alias("priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.sum("price").alias("_sum"))
    per_price = (products.filter(F.col("price").isNotNull())
                 .groupBy("category", "price").agg(F.count("*").alias("_n")))
    running = Window.partitionBy("category").orderBy("price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_price = per_price.withColumn("_upto", F.sum("_n").over(running))
    priced = per_category.select(F.col("category").alias("_cat"), "priced")
    joined = per_price.join(priced, per_price["category"].eqNullSafe(priced["_cat"]))
    medians = (joined.filter(F.col("_upto") >= F.ceil(F.col("priced") / 2))
               .groupBy(F.col("category").alias("_cat")).agg(F.min("price").alias("median_price")))
    out = per_category.join(medians, per_category["category"].eqNullSafe(medians["_cat"]), "left")
    return out.select("category", "products", "priced", "min_price",
                      F.col("median_price").cast("decimal(18,2)").alias("median_price"), "max_price",
                      mean_round_half_up(F.col("_sum"), F.col("priced")).alias("avg_price"))


def repeat_buyer_rate(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Per buyer city: buyers, buyers with two or more distinct carts, and their share.

    Built on ``purchaser_spend``, so each cart counts once per buyer however
    many lines it has; buyers without a city form the NULL group.
    """
    spend = purchaser_spend(users, lines).filter(F.col("user_id").isNotNull())
    return (spend.groupBy("city")
            .agg(F.count("*").alias("buyers"), F.count_if(F.col("carts") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_share", (F.col("repeat_buyers") / F.col("buyers")).cast("double")))


def cart_discount_bands(first_carts: DataFrame) -> DataFrame:
    """Per value band of stated cart total (each cart id once): carts, stated and discounted value.

    ``discount`` is the stated total minus the discounted total over carts
    that state both; ``discount_share`` is that discount over their stated total.
    """
    first = first_carts
    both = F.col("total").isNotNull() & F.col("discountedTotal").isNotNull()
    per_band = (first.select(value_band(F.col("total")).alias("band"), "total", "discountedTotal",
                             F.when(both, F.col("total")).alias("_t"),
                             F.when(both, F.col("total") - F.col("discountedTotal")).alias("_d"))
                .groupBy("band")
                .agg(F.count("*").alias("carts"), F.sum("total").cast(REVENUE).alias("value"),
                     F.sum("discountedTotal").cast(REVENUE).alias("discounted_value"),
                     F.sum("_d").cast(REVENUE).alias("discount"), F.sum("_t").alias("_t")))
    share = F.when(F.col("_t") != 0, F.col("discount").cast("double") / F.col("_t").cast("double"))
    return per_band.select("band", "carts", "value", "discounted_value", "discount",
                           share.alias("discount_share"))


# ---------------------------------------------------------------- jobs

def repeat_buyer_rate_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return repeat_buyer_rate(t.users, t.lines)


def cart_discount_bands_job(spark: SparkSession, location: str) -> DataFrame:
    return cart_discount_bands(ShopTables(spark, location).first_listings("carts", "id"))

def purchaser_spend_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return purchaser_spend(t.users, t.lines)


def top_spenders_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return top_spenders(t.users, t.lines)


def city_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return city_revenue(t.users, t.lines)


def demographic_spend_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return demographic_spend(t.users, t.lines)


def category_revenue_ranking_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return category_revenue_ranking(t.lines, t.products)


def top_products_by_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return top_products_by_revenue(t.lines, t.products)


def brand_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return brand_revenue(t.lines, t.products)


def category_buyer_counts_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return category_buyer_counts(t.lines, t.products)


def total_sales_job(spark: SparkSession, location: str) -> DataFrame:
    return total_sales(ShopTables(spark, location).lines)


def missing_reference_audit_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return missing_reference_audit(t.users_feed, t.products_feed, t.carts_lines_feed, t.lines)


def basket_size_distribution_job(spark: SparkSession, location: str) -> DataFrame:
    return basket_size_distribution(ShopTables(spark, location).first_listings("carts", "quantity"))


def cart_value_bands_job(spark: SparkSession, location: str) -> DataFrame:
    return cart_value_bands(ShopTables(spark, location).first_listings("carts", "id"))


def category_price_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return category_price_stats(ShopTables(spark, location).products)
