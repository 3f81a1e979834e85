"""Checks the sinks run before writing: keys, declared limits, required fields, drift.

Each check returns a DataFrame of violations (or a profile). A sink refuses
to write when a check reports anything; the counts are computed as one
action before the first write, and only counts and a few examples reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from basketlake.functions.text import code_point_length
from basketlake.plans.tables import ShopTables
from basketlake.schemas import LANDING_COLUMNS, MONEY_PRECISION, MONEY_SCALE, text_limit

# Money columns of the reporting tables.
MONEY_COLUMNS = ("price", "total_cart_value", "total_spend", "total_sales")


def null_key(key: Sequence[str]) -> F.Column:
    """True when any column of a key is NULL."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return any_null


def key_violations(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key tuples that contain a NULL or occur on more than one row (NULL equals NULL).

    Columns: the key columns, ``rows`` and ``null_key``. Empty when the key holds.
    """
    return (table.groupBy(*key).agg(F.count("*").alias("rows"))
            .withColumn("null_key", null_key(key))
            .filter((F.col("rows") > 1) | F.col("null_key")))


def primary_key_check(lines: DataFrame) -> DataFrame:
    """Key violations of the cart line table, keyed by (cart_id, product_id)."""
    return key_violations(lines, ["cart_id", "product_id"])


def _limit_checks(table: DataFrame, money_columns=MONEY_COLUMNS):
    """(column, length, limit, breaks) expressions for every limited column of ``table``."""
    checks = []
    for field in table.schema.fields:
        name = field.name
        if isinstance(field.dataType, StringType):
            limit = text_limit(name)
            length = code_point_length(name)
            checks.append((name, length.cast("int"), F.lit(limit), length > limit))
        elif name in money_columns and isinstance(field.dataType, DecimalType):
            bound = F.lit(10 ** (MONEY_PRECISION - MONEY_SCALE)).cast(
                f"decimal({MONEY_PRECISION + 2},0)")
            breaks = F.round(F.abs(F.col(name)), MONEY_SCALE) >= bound
            checks.append((name, F.lit(None).cast("int"), F.lit(None).cast("int"), breaks))
    return checks


def schema_conformance(table: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose value breaks its declared length or money range.

    Text limits are counted in code points; NULLs never break a limit.
    """
    checks = _limit_checks(table)
    found = F.array(*[
        F.when(breaks, F.struct(F.lit(name).alias("column_name"), length.alias("length"),
                                limit.cast("int").alias("limit_value")))
        for name, length, limit, breaks in checks])
    exploded = table.select(*id_columns, F.explode(F.filter(found, lambda x: x.isNotNull())).alias("_v"))
    return exploded.select(*id_columns, "_v.column_name", "_v.length", "_v.limit_value")


def limit_violation_rows(table: DataFrame) -> F.Column:
    """An aggregate counting the rows with any value over its limit."""
    breaks = F.lit(False)
    for _, _, _, b in _limit_checks(table):
        breaks = breaks | F.coalesce(b, F.lit(False))
    return F.count_if(breaks)


# Fields the table builds read, per feed; line fields are read from every cart line.
REQUIRED_FIELDS = {
    "users": ["id"],
    "products": ["id"],
    "carts": ["id", "userId", "total", "products"],
}
REQUIRED_LINE_FIELDS = ["id", "title", "price", "quantity", "thumbnail"]


def _missing_stats(df: DataFrame, fields: list[tuple[str, F.Column]], example: F.Column) -> DataFrame:
    aggs = []
    for name, value in fields:
        aggs.append(F.struct(F.lit(name).alias("field"), F.count_if(value.isNull()).alias("missing"),
                             F.min(F.when(value.isNull(), example)).alias("example_id")))
    return df.agg(F.array(*aggs).alias("_f")).select(F.explode("_f").alias("_f")).select("_f.*")


def required_fields_check(users_feed: DataFrame, products_feed: DataFrame,
                          carts_feed: DataFrame) -> DataFrame:
    """Per (feed, required field): counted records lacking it and the least such id."""
    feeds = {"users": users_feed, "products": products_feed, "carts": carts_feed}
    parts = []
    for feed, fields in REQUIRED_FIELDS.items():
        stats = _missing_stats(feeds[feed], [(f, F.col(f)) for f in fields], F.col("id"))
        parts.append(stats.select(F.lit(feed).alias("feed"), "*"))
    lines = carts_feed.filter(F.col("products").isNotNull()).select(
        "id", F.explode("products").alias("line"))
    line_stats = _missing_stats(lines, [(f"products.{f}", F.col(f"line.{f}")) for f in REQUIRED_LINE_FIELDS],
                                F.col("id"))
    parts.append(line_stats.select(F.lit("carts").alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile_of(feed: DataFrame, feed_name: str) -> DataFrame:
    """Per top-level column: rows, NULLs, distinct non-NULL values and code-point length range."""
    columns = [f for f in feed.schema.fields if f.name not in LANDING_COLUMNS]
    aggs = [F.count("*").alias("_rows")]
    for f in columns:
        is_text = isinstance(f.dataType, StringType)
        aggs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.count_if(F.col(f.name).isNull()).alias("nulls"),
            F.count_distinct(F.col(f.name)).alias("distinct_values"),
            (F.min(code_point_length(f.name)) if is_text else F.lit(None)).cast("int").alias("min_length"),
            (F.max(code_point_length(f.name)) if is_text else F.lit(None)).cast("int").alias("max_length"),
        ).alias(f"_c_{f.name}"))
    profile = feed.agg(*aggs)
    return (profile.select("_rows", F.explode(F.array(*[F.col(f"_c_{f.name}") for f in columns])).alias("_c"))
            .select(F.lit(feed_name).alias("feed"), "_c.column_name", F.col("_rows").alias("rows"),
                    "_c.nulls", "_c.distinct_values", "_c.min_length", "_c.max_length"))


def null_profile(users_feed: DataFrame, products_feed: DataFrame, carts_feed: DataFrame) -> DataFrame:
    return (null_profile_of(users_feed, "users").unionByName(null_profile_of(products_feed, "products"))
            .unionByName(null_profile_of(carts_feed, "carts")))


# ---------------------------------------------------------------- jobs

def primary_key_check_job(spark: SparkSession, location: str) -> DataFrame:
    return primary_key_check(ShopTables(spark, location).lines)


def schema_conformance_job(spark: SparkSession, location: str) -> DataFrame:
    return schema_conformance(ShopTables(spark, location).transactions,
                              ["user_id", "cart_id", "product_id"])


def required_fields_check_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return required_fields_check(t.users_feed, t.products_feed, t.carts_feed)


def null_profile_job(spark: SparkSession, location: str) -> DataFrame:
    t = ShopTables(spark, location)
    return null_profile(t.users_feed, t.products_feed, t.carts_feed)
