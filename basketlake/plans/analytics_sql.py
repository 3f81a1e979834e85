"""Reference SQL (DuckDB dialect) for the exact basket analytics in ``basketlake.plans.analytics``."""

from basketlake.plans.reports_sql import FIRST_CARTS
from basketlake.plans.tables_sql import with_tables


def product_pairs_sql(min_carts: int) -> str:
    """Pairs of distinct products together in at least ``min_carts`` carts (each cart id once)."""
    items = f"""items AS (
    SELECT DISTINCT cart_id, line.id AS product_id
    FROM (SELECT id AS cart_id, unnest(products) AS line FROM {FIRST_CARTS}))"""
    return with_tables(f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS carts
FROM items a JOIN items b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= {min_carts}""", items)


PRODUCT_PAIR_COUNTS_SQL = product_pairs_sql(20)

CATEGORY_PAIR_COUNTS_SQL = with_tables("""
SELECT a.category AS category_a, b.category AS category_b, count(*) AS carts
FROM (SELECT DISTINCT cart_id, category FROM et WHERE category IS NOT NULL) a
JOIN (SELECT DISTINCT cart_id, category FROM et WHERE category IS NOT NULL) b
  ON a.cart_id = b.cart_id AND a.category < b.category
GROUP BY a.category, b.category""")

USER_TOP_CATEGORY_SQL = with_tables("""
SELECT user_id, arg_min(category, (units IS NULL, -units, category)) AS category,
       CAST(arg_min(units, (units IS NULL, -units, category)) AS BIGINT) AS units,
       count(*) AS categories
FROM (SELECT user_id, category, sum(quantity) AS units FROM et
      WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY user_id, category)
GROUP BY user_id""")
