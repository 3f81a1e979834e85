"""Reference SQL (DuckDB dialect) for the checks in ``basketlake.plans.checks``."""

from basketlake.plans.tables_sql import with_tables

PRIMARY_KEY_CHECK_SQL = with_tables("""
SELECT cart_id, product_id, count(*) AS rows, (cart_id IS NULL OR product_id IS NULL) AS null_key
FROM ct GROUP BY cart_id, product_id
HAVING count(*) > 1 OR cart_id IS NULL OR product_id IS NULL""")

_TEXT_LIMITS = [("first_name", 255), ("last_name", 255), ("gender", 50), ("street", 255),
                ("city", 255), ("postal_code", 20)]

SCHEMA_CONFORMANCE_SQL = with_tables("\nUNION ALL\n".join(
    f"SELECT user_id, cart_id, product_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, "
    f"{n} AS limit_value FROM tx WHERE length({c}) > {n}" for c, n in _TEXT_LIMITS))

_REQ = [("users", "id", "cu", "id"), ("products", "id", "cp", "id"), ("carts", "id", "cc", "id"),
        ("carts", "userId", "cc", "userId"), ("carts", "total", "cc", "total"),
        ("carts", "products", "cc", "products")]
_LINE_REQ = ["id", "title", "price", "quantity", "thumbnail"]

REQUIRED_FIELDS_SELECT = "\nUNION ALL\n".join(
    [f"SELECT '{feed}' AS feed, '{field}' AS field, count(*) FILTER (WHERE {col} IS NULL) AS missing, "
     f"min(id) FILTER (WHERE {col} IS NULL) AS example_id FROM {cte}" for feed, field, cte, col in _REQ]
    + [f"SELECT 'carts', 'products.{f}', count(*) FILTER (WHERE line.{f} IS NULL), "
       f"min(id) FILTER (WHERE line.{f} IS NULL) "
       f"FROM (SELECT id, unnest(products) AS line FROM cc WHERE products IS NOT NULL)" for f in _LINE_REQ])

REQUIRED_FIELDS_CHECK_SQL = with_tables(REQUIRED_FIELDS_SELECT)

_PROFILED = {
    "users": ("cu", ["id", "firstName", "lastName", "gender", "age", "email", "username", "role", "address"],
              {"firstName", "lastName", "gender", "email", "username", "role"}),
    "products": ("cp", ["id", "title", "description", "category", "brand", "price", "discountPercentage",
                        "rating", "stock", "tags", "sku", "thumbnail", "meta"],
                 {"title", "description", "category", "brand", "sku", "thumbnail"}),
    "carts": ("cc", ["id", "userId", "total", "discountedTotal", "products"], set()),
}

NULL_PROFILE_SQL = with_tables("\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    + (f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length "
       if c in text else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length ")
    + f"FROM {cte}"
    for feed, (cte, cols, text) in _PROFILED.items() for c in cols))
