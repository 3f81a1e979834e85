"""Sales by season: which categories grow, and which buyers come back.

Both reports need carts with a date. A season is a calendar quarter, written like ``2026-Q4``; inside this
module quarters are counted from year 0, so that neighbouring ones differ by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.session import materialize


def quarter_number(day: Column | str) -> Column:
    return F.year(day) * 4 + F.quarter(day) - 1


def season_name(quarter: Column | str) -> Column:
    quarter = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.format_string("%04d-Q%d", F.floor(quarter / 4), F.pmod(quarter, F.lit(4)) + 1)


def finite(value: Column | str) -> Column:
    """A number as double; NULL when it is not finite."""
    value = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def cents(value: Column | str) -> Column:
    """An amount rounded to cents as an exact decimal; NULL when it is not finite."""
    return finite(value).cast("decimal(28,2)")


def exact_sum(amount: Column | str) -> Column:
    """Sum of exact amounts; 0 when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


def seasonal_category_sales(carts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per season and category: revenue, units, the category's rank and its growth on the season before.

    ``carts`` has cart_id and day, ``lines`` cart_id, product_id, amount and quantity, ``products`` product_id
    (unique) and category. Lines without a dated cart are left out. Lines without product or category form one
    group. Growth is NULL when the category sold nothing, or nothing of value, in the quarter before.

    Lines are summed per season and product before the catalogue is joined, so that a product in very many
    carts meets it as one row for each season.
    """
    dated = carts.filter("cart_id is not null and day is not null").select("cart_id", quarter_number("day").alias("quarter"))
    per_product = (lines.join(dated, "cart_id").groupBy("quarter", "product_id")
                   .agg(F.sum(cents("amount")).alias("revenue"), F.sum(finite("quantity")).alias("units")))
    sales = (per_product.join(products.select("product_id", "category"), "product_id", "left").groupBy("quarter", "category")
             .agg(exact_sum("revenue").alias("revenue"), F.coalesce(F.sum("units"), F.lit(0.0)).alias("units")))
    own, season = Window.partitionBy("category").orderBy("quarter"), Window.partitionBy("quarter")
    before = F.when(F.lag("quarter").over(own) == F.col("quarter") - 1, F.lag("revenue").over(own))
    rank = F.row_number().over(season.orderBy(F.desc("revenue"), F.asc_nulls_last("category")))
    return (sales.withColumn("before", before).withColumn("rank", rank)
            .select(season_name("quarter").alias("season"), "category", "revenue", "units", "rank",
                    F.when(F.col("before") != 0, (F.col("revenue").cast("double") - F.col("before").cast("double"))
                           / F.col("before").cast("double")).alias("growth")))


def buyer_retention(carts: DataFrame) -> DataFrame:
    """Per season of first purchase and quarter since: how many buyers came back, their share and their spend.

    ``carts`` has user_id, day and total; carts without buyer or day don't count. Each cohort has a row for
    every quarter up to the latest in which anyone bought, also for those in which nobody returned.
    """
    per_buyer = (carts.filter("user_id is not null and day is not null")
                 .groupBy("user_id", quarter_number("day").alias("quarter")).agg(F.sum(cents("total")).alias("spend"))
                 .withColumn("cohort", F.min("quarter").over(Window.partitionBy("user_id"))))
    # From here on there is one row for each pair of quarters.
    seen = materialize(per_buyer.groupBy("cohort", "quarter").agg(F.count("*").alias("buyers"), exact_sum("spend").alias("spend")),
                       "retention")
    latest = seen.agg(F.max("quarter")).first()[0]
    grid = (seen.filter("quarter = cohort")
            .select("cohort", F.col("buyers").alias("everyone"), F.explode(F.sequence("cohort", F.lit(latest).cast("int"))).alias("quarter")))
    buyers = F.coalesce("buyers", F.lit(0))
    return grid.join(seen, ["cohort", "quarter"], "left").select(
        season_name("cohort").alias("cohort"), (F.col("quarter") - F.col("cohort")).alias("seasons_later"), buyers.alias("buyers"),
        (buyers / F.col("everyone")).alias("retention"), F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"))
