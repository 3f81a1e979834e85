"""Reference SQL (DuckDB dialect) for the reports of the refresh jobs in ``basketlake.plans.refresh``."""

from basketlake.plans.checks_sql import REQUIRED_FIELDS_SELECT
from basketlake.plans.tables_sql import ALL_TABLE_CTES

# CTE holding each table, its key and its limited text columns (limit in code points).
TABLES = {
    "users_table": ("ut", ["user_id"], []),
    "products_table": ("pt", ["product_id"], []),
    "carts_table": ("ct", ["cart_id", "product_id"], []),
    "user_transactions": ("tx", ["user_id", "cart_id", "product_id"],
                          [("first_name", 255), ("last_name", 255), ("gender", 50), ("street", 255),
                           ("city", 255), ("postal_code", 20)]),
    "enriched_transactions": ("et", ["cart_id", "product_id"],
                              [("product_name", 255), ("category", 255), ("brand", 255)]),
    "user_summaries": ("us", ["user_id"], [("first_name", 255), ("city", 255)]),
    "category_sales_summary": ("cs", ["category"], [("category", 255)]),
    "cart_details": ("tx", ["cart_id", "product_id"], []),
}

_SUMMARY_CTES = """us AS (SELECT user_id, first_name, city FROM tx GROUP BY user_id, first_name, age, city),
cs AS (SELECT category FROM et WHERE category IS NOT NULL GROUP BY category)"""


def _keys(cte: str, key: list[str]) -> str:
    cols = ", ".join(key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return f"(SELECT count(*) FROM (SELECT {cols} FROM {cte} GROUP BY {cols} HAVING count(*) > 1 OR {nulls}))"


def _long(cte: str, limits) -> str:
    if not limits:
        return "0"
    cond = " OR ".join(f"length({c}) > {n}" for c, n in limits)
    return f"(SELECT count(*) FROM {cte} WHERE {cond})"


def _with(select: str, extra: str = "") -> str:
    more = f",\n{extra}" if extra else ""
    return f"WITH {ALL_TABLE_CTES},\n{_SUMMARY_CTES}{more}\n{select}"


LOAD_STAGED_CSV_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {cte}) AS rows_read, "
    f"{_keys(cte, key)} AS key_violations, {_keys(cte, key)} = 0 AS loaded"
    for t, (cte, key, _) in TABLES.items() if t in ("users_table", "products_table", "carts_table")))

REFRESH_REPORTING_TABLES_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {cte}) AS rows, "
    f"{_long(cte, limits)} AS length_violations, {_keys(cte, key)} AS key_violations, "
    f"({_long(cte, limits)}) + ({_keys(cte, key)}) = 0 AS replaced"
    for t, (cte, key, limits) in TABLES.items()
    if t not in ("users_table", "products_table", "carts_table")))

def _full_refresh_sql() -> str:
    required_select = REQUIRED_FIELDS_SELECT
    parts = []
    feed_of = {"users_table": "users", "products_table": "products", "carts_table": "carts"}
    for t, (cte, key, limits) in TABLES.items():
        missing = (f"(SELECT coalesce(sum(missing), 0) FROM required WHERE feed = '{feed_of[t]}')"
                   if t in feed_of else "0")
        parts.append(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {cte}) AS rows, "
                     f"CAST(({_long(cte, limits)}) + ({_keys(cte, key)}) + {missing} AS BIGINT) AS violations")
    return _with(f"""SELECT table_name, rows, violations, (SELECT sum(violations) FROM checked) = 0 AS written
FROM checked""", f"required AS ({required_select}),\nchecked AS ({' UNION ALL '.join(parts)})")


FULL_REFRESH_SQL = _full_refresh_sql()

CSV_ROUND_TRIP_SQL = _with("SELECT * FROM ut")
