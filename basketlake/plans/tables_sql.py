"""Reference SQL (DuckDB dialect) stating what each shop table holds.

Run over views named after the landed tables (``feed_users``,
``feed_products``, ``feed_carts``, ``fetch_log``), each statement returns the
rows its Spark builder in ``basketlake.plans.tables`` must return. The tests
compare the two. The building blocks below are common table expressions;
every ``*_SQL`` constant is one complete statement.
"""

# The 29 white-space characters stripped from cart titles and thumbnail pieces,
# as code points: 9-13, 28-32, 133, 160, 5760, 8192-8202, 8232, 8233, 8239,
# 8287, 12288.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
             8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
             8232, 8233, 8239, 8287, 12288]
WHITESPACE_SQL = " || ".join(f"chr({c})" for c in _WS_CODES)


def counted_cte(alias: str, table: str) -> str:
    """Rows of a feed table that count: each page's latest landing, copies once."""
    return f"""{alias} AS (
    SELECT DISTINCT f.* FROM {table} f
    JOIN (SELECT page, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
          FROM {table} GROUP BY page) latest
      ON f.page = latest.page AND f.fetch_id = latest.fetch_id)"""


COUNTED_CTES = ",\n".join([counted_cte("cu", "feed_users"), counted_cte("cp", "feed_products"),
                           counted_cte("cc", "feed_carts")])

# Cart lines with document order: cart page, cart pos, line position from 0.
LINES_CTE = """cl AS (
    SELECT id AS cart_id, userId AS user_id, total AS total_cart_value, page, pos,
           line.id AS product_id, line.title AS title, line.price AS price,
           line.quantity AS quantity, line.thumbnail AS thumbnail, line_pos
    FROM (SELECT id, userId, total, page, pos,
                 unnest(products) AS line, unnest(range(len(products))) AS line_pos
          FROM cc))"""

USERS_CTE = """ut AS (
    SELECT user_id, first_name, last_name, gender, age, street, city, postal_code
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src, page, pos) AS rn
        FROM (
            SELECT id AS user_id, firstName AS first_name, lastName AS last_name, gender, age,
                   struct_extract(address, 'address') AS street,
                   struct_extract(address, 'city') AS city,
                   struct_extract(address, 'postalCode') AS postal_code, 0 AS src, page, pos
            FROM cu
            UNION ALL
            SELECT userId, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 1, page, pos FROM cc))
    WHERE rn = 1)"""

CART_PRODUCTS_CTE = f"""cpr AS (
    SELECT product_id,
           trim(title, {WHITESPACE_SQL}) AS name,
           CASE WHEN title IS NULL OR thumbnail IS NULL OR len(string_split(thumbnail, '/')) < 6
                THEN error('cart line cannot yield a product')
                ELSE trim(string_split(thumbnail, '/')[6], {WHITESPACE_SQL}) END AS category,
           trim(title, {WHITESPACE_SQL}) AS brand,
           price, page, pos, line_pos
    FROM cl WHERE price > 50)"""

PRODUCTS_CTE = """pt AS (
    SELECT product_id, name, category, brand, price
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY src, page, pos, line_pos) AS rn
        FROM (
            SELECT id AS product_id, title AS name, category, brand, price, 0 AS src,
                   page, pos, 0 AS line_pos
            FROM cp WHERE price > 50
            UNION ALL
            SELECT product_id, name, category, brand, price, 1, page, pos, line_pos FROM cpr))
    WHERE rn = 1)"""

CARTS_CTE = """ct AS (
    SELECT cart_id, user_id, product_id, quantity, price, total_cart_value FROM cl)"""

TRANSACTIONS_CTE = """tx AS (
    SELECT u.user_id, c.cart_id, u.first_name, u.last_name, u.gender, u.age, u.street, u.city,
           u.postal_code, c.product_id, c.quantity, c.price, c.total_cart_value
    FROM ct c LEFT JOIN ut u ON c.user_id = u.user_id)"""

ENRICHED_CTE = """et AS (
    SELECT c.cart_id, c.user_id, c.product_id, c.quantity, coalesce(c.price, p.price) AS price,
           c.total_cart_value, p.name AS product_name, p.category, p.brand
    FROM ct c LEFT JOIN pt p ON c.product_id = p.product_id)"""

ALL_TABLE_CTES = ",\n".join([COUNTED_CTES, LINES_CTE, USERS_CTE, CART_PRODUCTS_CTE, PRODUCTS_CTE,
                             CARTS_CTE, TRANSACTIONS_CTE, ENRICHED_CTE])


def with_tables(select: str, extra_ctes: str = "") -> str:
    """A complete statement: every table CTE, any ``extra_ctes``, then ``select``."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {ALL_TABLE_CTES}{extra}\n{select}"


def mean_half_up_sql(total: str, count: str) -> str:
    """Exact mean of a cents column, rounded once half away from zero, as decimal(18,2)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    mag = f"((2 * abs({cents}) + {n}) // (2 * {n}))"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(CAST(sign({cents}) * {mag} AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(18,2)) END")


def mean_twice_sql(total: str, count: str) -> str:
    """Exact mean rounded to 3 places, then to 2, half away from zero, as decimal(18,2)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    mag = f"((((20 * abs({cents}) + {n}) // (2 * {n})) + 5) // 10)"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(CAST(sign({cents}) * {mag} AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(18,2)) END")


USERS_TABLE_SQL = with_tables("SELECT * FROM ut")

CART_PRODUCTS_SQL = with_tables("SELECT product_id, name, category, brand, price FROM cpr")

PRODUCTS_TABLE_SQL = with_tables("SELECT * FROM pt")

CARTS_TABLE_SQL = with_tables("SELECT * FROM ct")

USER_TRANSACTIONS_SQL = with_tables("SELECT * FROM tx")

ENRICHED_TRANSACTIONS_SQL = with_tables("SELECT * FROM et")

USER_SUMMARIES_SQL = with_tables(f"""
SELECT user_id, first_name,
       {mean_twice_sql('sum(total_cart_value)', 'count(total_cart_value)')} AS total_spend,
       CAST(sum(quantity) AS BIGINT) AS total_items, age, city
FROM tx GROUP BY user_id, first_name, age, city""")

CATEGORY_SALES_SUMMARY_SQL = with_tables(f"""
SELECT category,
       {mean_half_up_sql('sum(total_cart_value)', 'count(total_cart_value)')} AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM et WHERE category IS NOT NULL GROUP BY category""")

CART_DETAILS_SQL = with_tables(
    "SELECT cart_id, user_id, product_id, quantity, price, total_cart_value FROM tx")

SALES_LINES_SQL = with_tables("""
SELECT et.cart_id, et.user_id, ut.first_name, ut.last_name, ut.city, et.product_id, et.product_name, et.category, et.brand,
       et.quantity, et.price, et.total_cart_value
FROM et LEFT JOIN ut ON et.user_id = ut.user_id""")
