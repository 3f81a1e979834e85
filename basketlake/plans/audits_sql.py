"""Reference SQL (DuckDB dialect) for the feed audits in ``basketlake.plans.audits``."""

from basketlake.plans.reports_sql import FIRST_CARTS
from basketlake.plans.tables_sql import with_tables

_CATALOGUE_FIRST = """cat AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS rn FROM cp)
    WHERE rn = 1)"""

PRICE_DISCREPANCY_AUDIT_SQL = with_tables("""
SELECT c.cart_id, c.product_id, c.price AS line_price, cat.price AS catalogue_price,
       CAST(c.price - cat.price AS DECIMAL(19,2)) AS diff
FROM ct c JOIN cat ON c.product_id = cat.id
WHERE c.price IS NOT NULL AND cat.price IS NOT NULL AND c.price <> cat.price""", _CATALOGUE_FIRST)

CART_TOTAL_MISMATCH_SQL = with_tables(f"""
SELECT cart_id, user_id, total, line_sum, CAST(total - line_sum AS DECIMAL(38,2)) AS diff FROM (
    SELECT id AS cart_id, userId AS user_id, total,
           CASE WHEN len(products) = 0 THEN CAST(0 AS DECIMAL(38,2))
                WHEN list_bool_or(list_transform(products, lambda x: x.quantity IS NULL OR x.price IS NULL))
                THEN NULL
                ELSE CAST(list_sum(list_transform(products, lambda x: CAST(x.quantity AS DECIMAL(20,0)) * x.price))
                          AS DECIMAL(38,2)) END AS line_sum
    FROM {FIRST_CARTS} WHERE total IS NOT NULL AND products IS NOT NULL)
WHERE line_sum IS NOT NULL AND total <> line_sum""")

_THUMB_OK = """(thumbnail IS NOT NULL AND len(string_split(thumbnail, '/')) >= 6
      AND length(trim(string_split(thumbnail, '/')[6], {ws})) > 0)"""


def _thumb_ok() -> str:
    from basketlake.plans.tables_sql import WHITESPACE_SQL
    return _THUMB_OK.format(ws=WHITESPACE_SQL)


MALFORMED_THUMBNAILS_SQL = with_tables(f"""
SELECT id AS cart_id, CAST(line_pos AS INTEGER) AS line_pos, line.id AS product_id, line.price AS price,
       line.thumbnail AS thumbnail, coalesce(line.price > 50, false) AS fails_job
FROM (SELECT id, unnest(products) AS line, unnest(range(len(products))) AS line_pos FROM {FIRST_CARTS})
WHERE NOT {_thumb_ok().replace('thumbnail', 'line.thumbnail')}""")


def _category_mismatch() -> str:
    from basketlake.plans.tables_sql import WHITESPACE_SQL
    return with_tables(f"""
SELECT product_id, cat.category AS catalogue_category, thumbnail_category, count(*) AS lines FROM (
    SELECT product_id, trim(string_split(thumbnail, '/')[6], {WHITESPACE_SQL}) AS thumbnail_category
    FROM cl WHERE {_thumb_ok()}) l
JOIN cat ON l.product_id = cat.id
WHERE cat.category IS NOT NULL AND thumbnail_category <> cat.category
GROUP BY product_id, cat.category, thumbnail_category""", _CATALOGUE_FIRST)


CATEGORY_MISMATCH_AUDIT_SQL = _category_mismatch()

REPEATED_CART_LISTINGS_SQL = with_tables("""
SELECT id AS cart_id, count(*) AS listings, list_sort(list_distinct(list(page))) AS pages,
       count(DISTINCT (id, userId, total, discountedTotal, products, fetch_id, fetched_at)) = 1 AS identical
FROM cc GROUP BY id HAVING count(*) >= 2""")

_LANDINGS = """landing AS (
    SELECT feed, page, fetch_id, count(*) AS rows, count(DISTINCT pos) AS distinct_rows,
           max(fetched_at) AS fetched_at
    FROM (SELECT 'users' AS feed, page, fetch_id, pos, fetched_at FROM feed_users
          UNION ALL SELECT 'products', page, fetch_id, pos, fetched_at FROM feed_products
          UNION ALL SELECT 'carts', page, fetch_id, pos, fetched_at FROM feed_carts)
    GROUP BY feed, page, fetch_id)"""

DUPLICATE_PAGE_LANDINGS_SQL = f"""WITH {_LANDINGS}
SELECT feed, page, count(*) AS landings, CAST(sum(rows) AS BIGINT) AS stored_rows,
       CAST(sum(distinct_rows) AS BIGINT) AS distinct_rows,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       CAST(sum(rows) - arg_max(distinct_rows, (fetched_at, fetch_id)) AS BIGINT) AS extra_rows
FROM landing GROUP BY feed, page
HAVING count(*) > 1 OR sum(rows) > sum(distinct_rows)"""

LATE_LANDINGS_SQL = f"""WITH {_LANDINGS}
SELECT feed, page, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, max(fetched_at) AS fetched_at,
       arg_max(distinct_rows, (fetched_at, fetch_id)) AS records, count(*) - 1 AS earlier_landings
FROM landing GROUP BY feed, page
HAVING max(fetched_at) > (SELECT min(fetched_at) FROM fetch_log) + INTERVAL 6 HOUR"""

NEVER_SOLD_PRODUCTS_SQL = with_tables("""
SELECT * FROM pt WHERE NOT EXISTS (SELECT 1 FROM ct WHERE ct.product_id = pt.product_id)""")

INACTIVE_USERS_SQL = with_tables("""
SELECT user_id, first_name, last_name, city FROM ut
WHERE EXISTS (SELECT 1 FROM cu WHERE cu.id = ut.user_id)
  AND NOT EXISTS (SELECT 1 FROM cc WHERE cc.userId = ut.user_id)""")

CURRENT_LANDING_SQL = with_tables("SELECT * FROM cc")


def _differing(cols) -> str:
    """SQL list of the column names whose values are not all equal within the group."""
    items = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
        for c in sorted(cols))
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


_USER_CONTENT = ["firstName", "lastName", "gender", "age", "email", "username", "role", "address"]
_PRODUCT_CONTENT = ["title", "description", "category", "brand", "price", "discountPercentage", "rating",
                    "stock", "tags", "sku", "thumbnail", "meta"]


def _conflicts(feed: str, cte: str, cols) -> str:
    tuple_cols = ", ".join(cols)
    return f"""SELECT '{feed}' AS feed, id, count(DISTINCT ({tuple_cols})) AS listings,
       arg_min(page, (page, pos)) AS kept_page, arg_min(pos, (page, pos)) AS kept_pos,
       {_differing(cols)} AS differing
FROM {cte} GROUP BY id HAVING count(DISTINCT ({tuple_cols})) >= 2"""


DEDUP_CONFLICTS_SQL = with_tables(
    _conflicts("users", "cu", _USER_CONTENT) + "\nUNION ALL\n" + _conflicts("products", "cp", _PRODUCT_CONTENT))
