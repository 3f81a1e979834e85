"""Basket analytics: co-purchase pairs and components, favourite categories,
approximate counts and quantiles, buyer segments and a title classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.graph import connected_components
from basketlake.plans.tables import ShopTables
from basketlake.session import materialize


# ---------------------------------------------------------------- co-purchase

def frequent_pairs(items: DataFrame, item: str) -> DataFrame:
    """Unordered pairs (a < b) of items found together in a cart, with the number of such carts."""
    a = items.select("cart_id", F.col(item).alias("item_a"))
    b = items.select(F.col("cart_id").alias("_cart"), F.col(item).alias("item_b"))
    pairs = a.join(b, (a["cart_id"] == b["_cart"]) & (a["item_a"] < b["item_b"]))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("carts"))


def baskets(first_carts: DataFrame) -> DataFrame:
    """Per cart its buyer and the distinct products on its lines, in order."""
    items = F.array_sort(F.array_distinct(F.filter("products.id", lambda item: item.isNotNull())))
    return first_carts.select(F.col("userId").alias("user_id"), items.alias("items"))


def product_pair_counts(first_carts: DataFrame, min_carts: int = 20) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_carts`` carts (each cart id once)."""
    return basket_pairs(baskets(first_carts), min_carts)


def basket_pairs(carts: DataFrame, min_carts: int) -> DataFrame:
    """Count product pairs from each cart's own list, so carts are neither taken apart nor joined."""
    first = carts.select("items", F.posexplode("items").alias("_at", "product_a"))
    return (first.select("product_a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count("*").alias("carts")).filter(F.col("carts") >= min_carts))


def cart_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (cart_id, category) of enriched lines with a category."""
    per_cart = lines.filter(F.col("product_id").isNotNull()).select("cart_id", "product_id").distinct()
    p = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    return per_cart.join(p, "product_id").select("cart_id", "category").distinct()


def category_pair_counts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of distinct categories found together in at least one cart, with the cart count."""
    pairs = frequent_pairs(cart_categories(lines, products), "category")
    return pairs.select(F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"), "carts")


def product_copurchase_components(first_carts: DataFrame, min_carts: int = 3) -> DataFrame:
    """Products grouped into connected components of the co-purchase graph.

    Edges are product pairs bought together in at least ``min_carts`` carts.
    """
    pairs = product_pair_counts(first_carts, min_carts)
    labels = connected_components(pairs, "product_a", "product_b")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("product_id"), F.col("label").alias("component"), "size"))


# ---------------------------------------------------------------- favourites

def user_top_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer: the category with most units (ties to the least name) and how many categories."""
    per_product = (lines.filter(F.col("user_id").isNotNull())
                   .groupBy("user_id", "product_id").agg(F.sum("quantity").alias("units")))
    p = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    per_category = (per_product.join(p, "product_id").groupBy("user_id", "category")
                    .agg(F.sum("units").alias("units")))
    best = F.min_by(F.struct("category", "units"),
                    F.struct(F.col("units").isNull(), -F.col("units"), F.col("category")))
    return (per_category.groupBy("user_id")
            .agg(best.alias("_best"), F.count("*").alias("categories"))
            .select("user_id", F.col("_best.category").alias("category"),
                    F.col("_best.units").cast("bigint").alias("units"), "categories"))


# ---------------------------------------------------------------- approximate answers

def approx_buyers_per_category(lines: DataFrame, products: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate of distinct buyers per category by HyperLogLog sketches (about 1% off at 2**14 cells).

    Buyers are sketched per product, and the sketches of a category's products are merged.
    """
    per_product = lines.groupBy("product_id").agg(F.hll_sketch_agg("user_id", precision).alias("buyers"))
    p = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    return (per_product.join(p, "product_id").groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_buyers")))


QUANTILES = [0.5, 0.9, 0.99]


def approx_cart_total_quantiles(first_carts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of stated cart totals (each cart id once).

    Greenwald-Khanna summaries merged across tasks; the rank error is at most
    1/accuracy of the count.
    """
    estimate = first_carts.agg(F.percentile_approx("total", QUANTILES, accuracy).alias("_q"))
    return estimate.select(F.posexplode(F.array(*[F.lit(q) for q in QUANTILES])).alias("_i", "q"), "_q") \
        .select(F.col("q").cast("double"), F.col("_q")[F.col("_i")].cast("decimal(18,2)").alias("total"))


def approx_top_products(lines: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Products holding at least ``phi`` of all units sold.

    Units per product are summed with map-side combining, which is exact and
    cheaper on Spark than a streaming sketch; exact counts meet the
    guarantee that every reported count lies within ``eps`` of the truth.
    """
    per_product = (lines.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    total = lines.select(F.sum("quantity")).scalar()
    return (per_product.filter(F.col("units") >= F.lit(phi) * total)
            .select("product_id", F.col("units").cast("bigint").alias("approx_units")))


# ---------------------------------------------------------------- learning

def buyer_features(users: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer: spend, carts, units, lines and the share of units in each category."""
    from basketlake.plans.reports import purchaser_spend
    spend = purchaser_spend(users, lines).filter(F.col("user_id").isNotNull())
    per_product = (lines.filter(F.col("user_id").isNotNull())
                   .groupBy("user_id", "product_id").agg(F.sum("quantity").alias("units")))
    p = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    mix = (per_product.join(p, "product_id").groupBy("user_id")
           .pivot("category").agg(F.sum("units")).na.fill(0))
    features = spend.join(mix, "user_id", "left").na.fill(0)
    return features


def customer_segments(users: DataFrame, lines: DataFrame, products: DataFrame,
                      k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster buyers by spend, carts, units and category mix with k-means (Spark ML).

    Features are standardised; spend and units enter on a log scale so a few
    very large buyers do not define the clusters alone.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = buyer_features(users, lines, products)
    mix_columns = [c for c in features.columns if c not in ("user_id", "city", "carts", "units", "spend")]
    units_total = sum((F.col(f"`{c}`") for c in mix_columns), F.lit(0)) if mix_columns else F.lit(0)
    prepared = features.select(
        "user_id", "carts", "units", "spend",
        F.log1p(F.col("spend").cast("double")).alias("_log_spend"),
        F.log1p(F.col("units").cast("double")).alias("_log_units"),
        F.col("carts").cast("double").alias("_carts"),
        *[(F.col(f"`{c}`") / F.greatest(units_total, F.lit(1))).cast("double").alias(f"_mix_{i}")
          for i, c in enumerate(mix_columns)])
    # K-means passes over its input many times; write the features once so no
    # pass recomputes the feeds behind them.
    prepared = materialize(prepared, "buyer-features")
    inputs = ["_log_spend", "_log_units", "_carts"] + [f"_mix_{i}" for i in range(len(mix_columns))]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(prepared)
    return model.transform(prepared).select(
        "user_id", F.col("segment").cast("int"), "spend", "carts", "units")


def normalized_title(title: F.Column) -> F.Column:
    """Lower-case title with surrounding white space removed, so case never changes a prediction."""
    from basketlake.functions.text import strip_whitespace
    return F.lower(strip_whitespace(title))


def title_examples(first_products: DataFrame) -> DataFrame:
    """First counted catalogue row per id, kept when it has both a title and a category."""
    return (first_products.filter(F.col("title").isNotNull() & F.col("category").isNotNull())
            .select(F.col("id").alias("product_id"), "title", "category"))


def category_from_title(first_products: DataFrame, holdout_modulus: int = 5,
                        num_features: int = 1 << 16) -> DataFrame:
    """Train a title -> category classifier and report predictions on held-out products.

    Products whose id is divisible by ``holdout_modulus`` are held out; the
    rest train a multinomial logistic regression (Spark ML, L-BFGS over the
    executors) on hashed word counts of the normalised title, so letter case
    and surrounding white space never change a prediction. The examples are
    written once before fitting, as the optimiser passes over them many times.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer

    examples = materialize(title_examples(first_products)
                           .withColumn("_text", normalized_title(F.col("title"))), "title-examples")
    held_out = F.col("product_id") % holdout_modulus == 0
    train, test = examples.filter(~held_out), examples.filter(held_out)
    labels = StringIndexer(inputCol="category", outputCol="_label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}]+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=num_features),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                           family="multinomial", maxIter=15, regParam=0.001),
        IndexToString(inputCol="_pred", outputCol="predicted", labels=labels.labels),
    ])
    model = pipeline.fit(labels.transform(train))
    return model.transform(test).select("product_id", "title", "category", "predicted")


# ---------------------------------------------------------------- jobs

def product_pair_counts_job(spark: SparkSession, location: str) -> DataFrame:
    return product_pair_counts(ShopTables(spark, location).first_listings("carts", "id"))


def category_pair_counts_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return category_pair_counts(t.lines, t.products)


def product_copurchase_components_job(spark: SparkSession, location: str) -> DataFrame:
    return product_copurchase_components(ShopTables(spark, location).first_listings("carts", "id"))


def user_top_category_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return user_top_category(t.lines, t.products)


def approx_buyers_per_category_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return approx_buyers_per_category(t.lines, t.products)


def approx_cart_total_quantiles_job(spark: SparkSession, location: str) -> DataFrame:
    return approx_cart_total_quantiles(ShopTables(spark, location).first_listings("carts", "id"))


def approx_top_products_job(spark: SparkSession, location: str) -> DataFrame:
    return approx_top_products(ShopTables(spark, location).lines)


def customer_segments_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return customer_segments(t.users, t.lines, t.products)


def category_from_title_job(spark: SparkSession, location: str) -> DataFrame:
    return category_from_title(ShopTables(spark, location).first_listings("products"))
