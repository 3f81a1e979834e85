"""Schemas of the landed feeds and of the tables the jobs build.

Landed feeds carry the record fields as the shop API sends them plus four
landing columns: ``page`` and ``pos`` (document order), ``fetch_id`` and
``fetched_at`` (the fetch that stored the page).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

LANDING_COLUMNS = ["page", "pos", "fetch_id", "fetched_at"]
_LANDING_DDL = "page bigint, pos int, fetch_id bigint, fetched_at timestamp"

ADDRESS_DDL = "struct<address:string, city:string, state:string, postalCode:string, country:string>"
CART_LINE_FIELDS = ("id:bigint, title:string, price:decimal(18,2), quantity:bigint, "
                    "discountPercentage:double, thumbnail:string")
CART_LINE_DDL = f"struct<{CART_LINE_FIELDS}>"
META_DDL = "struct<createdAt:timestamp, updatedAt:timestamp, barcode:string>"

USER_RECORD_DDL = (
    "id bigint, firstName string, lastName string, gender string, age int, "
    f"email string, username string, role string, address {ADDRESS_DDL}")
PRODUCT_RECORD_DDL = (
    "id bigint, title string, description string, category string, brand string, "
    "price decimal(18,2), discountPercentage double, rating double, stock int, "
    f"tags array<string>, sku string, thumbnail string, meta {META_DDL}")
CART_RECORD_DDL = (
    "id bigint, userId bigint, total decimal(18,2), discountedTotal decimal(18,2), "
    f"products array<{CART_LINE_DDL}>")

FEED_RECORD_DDL = {
    "users": USER_RECORD_DDL,
    "products": PRODUCT_RECORD_DDL,
    "carts": CART_RECORD_DDL,
}

FEED_TABLES = {"users": "feed_users", "products": "feed_products", "carts": "feed_carts"}

FEED_DDL = {
    "feed_users": f"{USER_RECORD_DDL}, {_LANDING_DDL}",
    "feed_products": f"{PRODUCT_RECORD_DDL}, {_LANDING_DDL}",
    "feed_carts": f"{CART_RECORD_DDL}, {_LANDING_DDL}",
    "fetch_log": ("fetch_id bigint, url string, page bigint, attempt int, status int, "
                  "fetched_at timestamp, duration_ms int, bytes bigint, error string"),
}

# Base and reporting tables: column DDL and key.
TABLE_DDL = {
    "users_table": ("user_id bigint, first_name string, last_name string, gender string, age int, "
                    "street string, city string, postal_code string"),
    "products_table": "product_id bigint, name string, category string, brand string, price decimal(18,2)",
    "carts_table": ("cart_id bigint, user_id bigint, product_id bigint, quantity bigint, "
                    "price decimal(18,2), total_cart_value decimal(18,2)"),
    "user_transactions": (
        "user_id bigint, cart_id bigint, first_name string, last_name string, gender string, age int, "
        "street string, city string, postal_code string, product_id bigint, quantity bigint, "
        "price decimal(18,2), total_cart_value decimal(18,2)"),
    "enriched_transactions": (
        "cart_id bigint, user_id bigint, product_id bigint, quantity bigint, price decimal(18,2), "
        "total_cart_value decimal(18,2), product_name string, category string, brand string"),
    "user_summaries": ("user_id bigint, first_name string, total_spend decimal(18,2), total_items bigint, "
                       "age int, city string"),
    "category_sales_summary": "category string, total_sales decimal(18,2), total_items_sold bigint",
    "cart_details": ("cart_id bigint, user_id bigint, product_id bigint, quantity bigint, "
                     "price decimal(18,2), total_cart_value decimal(18,2)"),
}

TABLE_KEYS = {
    "users_table": ["user_id"],
    "products_table": ["product_id"],
    "carts_table": ["cart_id", "product_id"],
    "user_transactions": ["user_id", "cart_id", "product_id"],
    "enriched_transactions": ["cart_id", "product_id"],
    "user_summaries": ["user_id"],
    "category_sales_summary": ["category"],
    "cart_details": ["cart_id", "product_id"],
}

BASE_TABLES = ["users_table", "products_table", "carts_table"]
REPORTING_TABLES = ["user_transactions", "enriched_transactions", "user_summaries",
                    "category_sales_summary", "cart_details"]

# Text length limits of the reporting tables, in code points: 255 for every
# text column except these.
DEFAULT_TEXT_LIMIT = 255
TEXT_LIMITS = {"gender": 50, "postal_code": 20}

# Money columns are stored as decimal(18,2).
MONEY_TYPE = "decimal(18,2)"
MONEY_PRECISION, MONEY_SCALE = 18, 2


def struct_of(ddl: str) -> StructType:
    """Parse a column DDL list into a StructType."""
    return StructType.fromDDL(ddl)


def columns_of(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]


def text_limit(column: str) -> int:
    return TEXT_LIMITS.get(column, DEFAULT_TEXT_LIMIT)
