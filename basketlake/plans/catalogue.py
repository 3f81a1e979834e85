"""How the product catalogue changes from run to run, and what it asks for: prices, stock, discounts, offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.functions.text import WHITESPACE
from basketlake.plans.analytics import basket_pairs, baskets
from basketlake.plans.tables import PRODUCT_COLUMNS, ShopTables, cart_lines
from basketlake.session import materialize
from basketlake.sources.feeds import read_feed, table_path

COMPARED = ["brand", "category", "price", "title"]
LANDING = ["page", "pos", "fetch_id", "fetched_at"]
PAIR_CARTS, OFFERS = 20, 5


def read_landings(spark: SparkSession, location: str) -> DataFrame:
    """Catalogue records of earlier daily runs, one row per record and landing."""
    return spark.read.parquet(table_path(location, "catalogue_landings"))


def all_runs(landings: DataFrame, products: DataFrame) -> DataFrame:
    """The earlier runs' records and today's feed as one more run."""
    latest = landings.agg(F.max("run")).first()[0] or 0
    columns = ["id", *COMPARED, *LANDING]
    return landings.select(*columns, "run").unionByName(products.select(*columns, F.lit(latest + 1).alias("run")))


# ---------------------------------------------------------------- changes between runs

def catalogue_periods(landings: DataFrame, values: list[str]) -> DataFrame:
    """For which runs each catalogue record counts: the record, ``since`` and ``until`` (the first run without it).

    A page's latest landing of a run replaces what the page held before; a page that lands nothing keeps its
    records. So a landing counts from its run until the next run that lands the page (null: to this day). Of
    several records of one id, the first in document order counts, which can change with any of their pages.
    """
    page = Window.partitionBy("page")
    runs = (landings.groupBy("page", "run").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_last"))
            .withColumn("until", F.lead("run").over(page.orderBy("run")))
            .select("page", "run", F.col("_last.fetch_id").alias("fetch_id"), "until"))
    counted = (landings.join(runs, ["page", "run", "fetch_id"]).dropDuplicates(["page", "run", "pos"])
               .select("id", F.col("run").alias("since"), "until", "page", "pos", F.struct(*values).alias("record")))
    # Between two turning points of an id the same records compete, and the first of them wins.
    turns = (counted.select("id", F.explode(F.array("since", "until")).alias("turn")).filter("turn is not null").distinct()
             .withColumn("next", F.lead("turn").over(Window.partitionBy("id").orderBy("turn"))))
    held = counted.join(turns, "id").filter("turn >= since and (until is null or turn < until)")
    first = held.groupBy("id", "turn", "next").agg(F.min_by("record", F.struct("page", "pos")).alias("record"))
    return first.select("id", F.col("turn").alias("since"), F.col("next").alias("until"), "record")


def catalogue_changes(landings: DataFrame, products: DataFrame) -> DataFrame:
    """What each run changed in the catalogue: products added, removed, or changed in which fields, with prices.

    Work follows the changes, not runs times products: neighbouring periods of a product are compared.
    Text is compared exactly and NULL equals NULL.
    """
    runs = all_runs(landings, products)
    first_run = runs.agg(F.min("run")).first()[0]
    periods = materialize(catalogue_periods(runs, COMPARED), "catalogue-periods")
    order = Window.partitionBy("id").orderBy("since")
    beside = periods.withColumn("before", F.when(F.lag("until").over(order) == F.col("since"), F.lag("record").over(order)))
    differ = F.array_compact(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"record.{c}")), F.lit(c)) for c in COMPARED]))
    none = F.array().cast("array<string>")
    came = (beside.filter(F.col("since") > F.lit(first_run))
            .withColumn("fields", F.when(F.col("before").isNull(), none).otherwise(differ))
            .filter(F.col("before").isNull() | (F.size("fields") > 0))
            .select(F.col("since").alias("run"), F.col("id").alias("product_id"),
                    F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"), "fields",
                    F.col("before.price").alias("old_price"), F.col("record.price").alias("new_price")))
    after = periods.withColumn("later", F.lead("since").over(order))
    gone = (after.filter("until is not null and (later is null or later > until)")
            .select(F.col("until").alias("run"), F.col("id").alias("product_id"), F.lit("removed").alias("change"),
                    none.alias("fields"), F.col("record.price").alias("old_price"),
                    F.lit(None).cast("decimal(18,2)").alias("new_price")))
    return came.unionByName(gone)


def price_change_history(landings: DataFrame, products: DataFrame) -> DataFrame:
    """Per product the periods in which its catalogue price stayed the same, in order of fetch time.

    Every landing that holds a product shows one price, that of its first record. A price that comes back
    later starts a new period.
    """
    columns = ["id", "price", *LANDING]
    seen = (landings.select(*columns, F.lit(0).alias("source"))
            .unionByName(products.select(*columns, F.lit(1).alias("source")))
            .groupBy("id", "source", "fetch_id").agg(F.min("fetched_at").alias("fetched_at"),
                                                     F.min_by(F.struct("price"), "pos").alias("at")))
    order = Window.partitionBy("id").orderBy("fetched_at", "fetch_id", "source")
    starts = F.lag("at").over(order).isNull() | ~F.col("at.price").eqNullSafe(F.lag("at.price").over(order))
    periods = (seen.withColumn("starts", starts.cast("int")).withColumn("seq", F.sum("starts").over(order))
               .groupBy("id", "seq").agg(F.first("at.price").alias("price"), F.min("fetched_at").alias("first_seen"),
                                         F.max("fetched_at").alias("last_seen"), F.count("*").alias("landings")))
    before = F.lag("price").over(Window.partitionBy("id").orderBy("seq"))
    return periods.select(F.col("id").alias("product_id"), F.col("seq").cast("int").alias("seq"), "price", "first_seen",
                          "last_seen", "landings", (F.col("price") - before).cast("decimal(19,2)").alias("change"))


# ---------------------------------------------------------------- stock and discounts

def restock_list(first_products: DataFrame, first_carts: DataFrame) -> DataFrame:
    """Catalogue products of which carts hold more units than are in stock, and how many are short."""
    units = (first_carts.select(F.explode(F.arrays_zip("products.id", "products.quantity")).alias("line"))
             .groupBy(F.col("line.id").alias("product_id")).agg(F.sum("line.quantity").alias("units")))
    return (first_products.select(F.col("id").alias("product_id"), "title", "category", "stock").join(units, "product_id", "left")
            .withColumn("units", F.coalesce("units", F.lit(0))).filter("stock < units").withColumn("shortfall", F.col("units") - F.col("stock")))


def stockout_forecast(landings: DataFrame, first_products: DataFrame) -> DataFrame:
    """For how many more runs each product's stock lasts at the pace it has been falling.

    The stock after each run is compared with that after the run before, for products that both hold. A rise is
    a delivery and tells nothing about sales; any other pair is a selling run, in which the fall was sold.
    ``first_products`` has today's stock. Products without one are left out; those without history have no pace.
    """
    # Runs are numbered without gaps, so a period's length is the number of runs in it.
    numbers = (landings.select("run").distinct().withColumn("number", F.row_number().over(Window.orderBy("run")))
               .withColumnRenamed("run", "_run"))
    numbered = landings.join(numbers, F.col("run") == F.col("_run")).withColumn("run", F.col("number")).select(*landings.columns)
    runs = landings.select("run").distinct().count()
    order = Window.partitionBy("id").orderBy("since")
    stock, before = F.col("record.stock"), F.when(F.lag("until").over(order) == F.col("since"), F.lag("record.stock").over(order))
    periods = catalogue_periods(numbered, ["stock"]).withColumn("before", before).filter(stock.isNotNull())
    # Within a period the stock stays as it is: selling runs that sold nothing.
    still = F.coalesce("until", F.lit(runs + 1)) - F.col("since") - 1
    history = periods.groupBy(F.col("id").alias("product_id")).agg(
        F.count(F.when(stock > F.col("before"), 1)).alias("deliveries"),
        (F.sum(still) + F.count(F.when(stock <= F.col("before"), 1))).alias("selling_runs"),
        F.sum(F.when(stock <= F.col("before"), F.col("before").cast("long") - stock)).alias("sold"))
    pace = F.when(F.col("selling_runs") > 0, F.coalesce("sold", F.lit(0)) / F.col("selling_runs"))
    return (first_products.filter("stock is not null").select(F.col("id").alias("product_id"), "stock")
            .join(history, "product_id", "left")
            .select("product_id", "stock", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("deliveries", "selling_runs")],
                    pace.alias("per_run"))
            .withColumn("runs_left", F.when(F.col("per_run") != 0, F.col("stock") / F.col("per_run"))))


def discount_depth_by_category(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per category the value of its cart lines, what their discounts take off, and its share of all discounts."""
    lines = cart_lines(carts, ("id", "price", "quantity", "discountPercentage"))
    percent = F.col("discount_percentage")
    gross = (F.col("quantity") * F.col("price")).cast("decimal(38,2)")
    per_product = (lines.filter(F.col("quantity").isNotNull() & F.col("price").isNotNull() & percent.isNotNull()
                                & ~F.isnan(percent) & (F.abs(percent) != float("inf")))
                   .groupBy("product_id").agg(F.count("*").alias("lines"), F.sum(gross).alias("gross"),
                                              F.sum(gross.cast("double") * percent / 100).alias("discount")))
    by_category = materialize(per_product.join(products.select("product_id", "category"), "product_id", "left")
                              .groupBy("category").agg(F.sum("lines").alias("lines"), F.sum("gross").cast("decimal(38,2)").alias("gross"),
                                                       F.sum("discount").alias("discount")), "discounts")
    total = by_category.agg(F.sum("discount")).first()[0] or 0.0
    return by_category.select(
        "category", "lines", "gross", "discount",
        F.when(F.col("gross") != 0, F.col("discount") / F.col("gross").cast("double")).alias("depth"),
        (F.col("discount") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"))


# ---------------------------------------------------------------- brands

def comparable(text: Column | str) -> Column:
    """Text in lower case without white space at its ends, and with one space for each run of it inside."""
    return F.trim(F.regexp_replace(F.translate(F.lower(text), WHITESPACE, " " * len(WHITESPACE)), " +", " "))


def recover_brands(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Products with a real brand in place of a missing one or one that repeats the whole name.

    Such a product gets the longest brand known in the ``catalogue`` whose words its name starts with, spelled as
    there. Each start of a name is looked up by equality, so the work grows with the names, not with names
    times brands. ``source`` tells whether the brand was given, found in the title, or is none.
    """
    known = materialize(catalogue.select("brand", comparable("brand").alias("start")).filter("start != ''")
                        .groupBy("start").agg(F.min("brand").alias("found")), "brands")
    longest = known.agg(F.max(F.size(F.split("start", " ")))).first()[0] or 1
    lacking = F.col("brand").isNull() | F.coalesce(F.col("brand") == F.col("name"), F.lit(False))
    words = F.split(comparable("name"), " ")
    starts = F.transform(F.sequence(F.lit(1), F.least(F.size(words), F.lit(longest))),
                         lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    looked_up = (products.filter(lacking).select("product_id", "name", "category", "price", F.explode_outer(
        F.when(F.col("name").isNotNull(), starts)).alias("start")).join(known, "start", "left")
        .groupBy("product_id", "name", "category", "price")
        .agg(F.max_by("found", F.when(F.col("found").isNotNull(), F.length("start"))).alias("brand"))
        .withColumn("source", F.when(F.col("brand").isNull(), "none").otherwise("title")))
    given = products.filter(~lacking).withColumn("source", F.lit("given"))
    return given.select(*PRODUCT_COLUMNS, "source").unionByName(looked_up)


# ---------------------------------------------------------------- recommendations

def best_offers(candidates: DataFrame, owned: DataFrame, k: int) -> DataFrame:
    """Each buyer's ``k`` best candidates that they don't own, from rows of user_id, owned, product_id and lift."""
    best = (candidates.groupBy("user_id", "product_id").agg(F.max(F.struct("lift", (-F.col("owned")).alias("owned"))).alias("best"))
            .join(owned.withColumnRenamed("owned", "product_id"), ["user_id", "product_id"], "left_anti"))
    order = F.struct((-F.col("best.lift")).alias("low"), "product_id", F.col("best.owned").alias("owned"))
    rank = Window.partitionBy("user_id").orderBy("offer")
    return (best.select("user_id", order.alias("offer")).withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "offer.product_id", (-F.col("offer.owned")).alias("because_of"),
                    (-F.col("offer.low")).alias("lift")))


def promising(owned: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """The partners of products that buyers own, without those that can't be among a buyer's ``k`` best offers.

    The closest ``k`` partners of each product give most buyers ``k`` offers already. No partner with a lower lift
    than the last of these can be offered, so it is dropped before rows are gathered by buyer. Buyers
    with fewer offers than that keep all partners.
    """
    place = F.row_number().over(Window.partitionBy("owned").orderBy(F.desc("lift"), "product_id"))
    closest = links.withColumn("place", place).filter(F.col("place") <= k).drop("place")
    least = best_offers(owned.join(closest, "owned"), owned, k).filter(F.col("rank") == k).select("user_id", F.col("lift").alias("least"))
    return (owned.join(materialize(least, "least-lifts"), "user_id", "left").join(links, "owned")
            .filter(F.col("least").isNull() | (F.col("lift") >= F.col("least"))).drop("least"))


def buyer_recommendations(carts: DataFrame, min_carts: int = PAIR_CARTS, k: int = OFFERS) -> DataFrame:
    """The ``k`` products that go best with what each buyer has, by how often carts hold both.

    The lift of a pair says how many times more carts hold both products than chance would give. A buyer's
    candidates are partners, with a lift above 1, of products they own. ``carts`` has each cart id once.
    """
    filled = materialize(baskets(carts), "baskets")
    pairs, total = basket_pairs(filled, min_carts), filled.count()
    held = filled.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    lift = F.col("carts") * F.lit(float(total)) / (F.col("_a.n").cast("double") * F.col("_b.n"))
    lifted = (pairs.join(held.alias("_a"), F.col("_a.item") == F.col("product_a"))
              .join(held.alias("_b"), F.col("_b.item") == F.col("product_b"))
              .select("product_a", "product_b", lift.alias("lift")).filter("lift > 1"))
    links = materialize(lifted.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("owned"), F.col("product_b").alias("product_id"), "lift"),
        F.struct(F.col("product_b").alias("owned"), F.col("product_a").alias("product_id"), "lift"))).alias("x")).select("x.*"),
        "product-links")
    owned = materialize(filled.filter("user_id is not null").select("user_id", F.explode("items").alias("owned")).distinct(),
                        "owned-products")
    return best_offers(promising(owned, links, k), owned, k)


# ---------------------------------------------------------------- jobs

def catalogue_changes_job(spark: SparkSession, location: str) -> DataFrame:
    return catalogue_changes(read_landings(spark, location), read_feed(spark, location, "products"))


def price_change_history_job(spark: SparkSession, location: str) -> DataFrame:
    return price_change_history(read_landings(spark, location), read_feed(spark, location, "products"))


def restock_list_job(spark: SparkSession, location: str) -> DataFrame:
    shop = ShopTables(spark, location)
    return restock_list(shop.first_listings("products"), shop.first_listings("carts", "id", "quantity"))


def stockout_forecast_job(spark: SparkSession, location: str) -> DataFrame:
    return stockout_forecast(read_landings(spark, location), ShopTables(spark, location).first_listings("products"))


def recover_brands_job(spark: SparkSession, location: str) -> DataFrame:
    shop = ShopTables(spark, location)
    return recover_brands(materialize(shop.products, "products"), shop.products_feed)


def discount_depth_by_category_job(spark: SparkSession, location: str) -> DataFrame:
    shop = ShopTables(spark, location)
    return discount_depth_by_category(shop.carts_with("id", "price", "quantity", "discountPercentage"), shop.products)


def buyer_recommendations_job(spark: SparkSession, location: str) -> DataFrame:
    return buyer_recommendations(ShopTables(spark, location).first_listings("carts", "id"))
