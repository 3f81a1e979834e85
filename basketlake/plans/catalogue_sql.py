"""Reference SQL (DuckDB dialect) for ``basketlake.plans.catalogue``."""

from basketlake.plans.analytics_sql import product_pairs_sql
from basketlake.plans.reports_sql import FIRST_CARTS
from basketlake.plans.tables_sql import WHITESPACE_SQL, with_tables

# The whole catalogue after every run, which the statement below compares run by run.
CATALOGUE_CHANGES_SQL = """
WITH every AS (
    SELECT id, title, category, brand, price, run, page, pos, fetch_id, fetched_at FROM catalogue_landings
    UNION ALL
    SELECT id, title, category, brand, price, (SELECT max(run) + 1 FROM catalogue_landings), page, pos, fetch_id, fetched_at
    FROM feed_products),
runs AS (SELECT run AS r, row_number() OVER (ORDER BY run) AS n FROM (SELECT DISTINCT run FROM every)),
latest AS (
    SELECT r, n, page, arg_max((run, fetch_id), (run, fetched_at, fetch_id)) AS landing
    FROM runs JOIN every ON run <= r GROUP BY r, n, page),
catalogue AS (
    SELECT r, n, id, title, category, brand, price
    FROM (SELECT l.r, l.n, e.*, row_number() OVER (PARTITION BY l.r, e.id ORDER BY e.page, e.pos) AS listing
          FROM latest l JOIN every e ON e.page = l.page AND (e.run, e.fetch_id) = l.landing)
    WHERE listing = 1),
pairs AS (
    SELECT coalesce(b.n, a.n + 1) AS n, coalesce(b.id, a.id) AS id, a.id IS NULL AS added, b.id IS NULL AS removed,
           [field FOR field IN [CASE WHEN a.brand IS DISTINCT FROM b.brand THEN 'brand' END,
                        CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
                        CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
                        CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END] IF field IS NOT NULL] AS fields,
           a.price AS old_price, b.price AS new_price
    FROM catalogue a FULL JOIN catalogue b ON a.id = b.id AND b.n = a.n + 1)
SELECT r AS run, id AS product_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN added OR removed THEN [] ELSE fields END AS fields, old_price, new_price
FROM pairs JOIN runs USING (n)
WHERE n > 1 AND (added OR removed OR len(fields) > 0)"""

PRICE_CHANGE_HISTORY_SQL = """
WITH seen AS (
    SELECT id, 0 AS source, fetch_id, min(fetched_at) AS seen_at, arg_min(struct_pack(p := price), pos).p AS price
    FROM catalogue_landings GROUP BY id, fetch_id
    UNION ALL
    SELECT id, 1, fetch_id, min(fetched_at), arg_min(struct_pack(p := price), pos).p FROM feed_products GROUP BY id, fetch_id),
marked AS (
    SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS starts
    FROM seen WINDOW w AS (PARTITION BY id ORDER BY seen_at, fetch_id, source)),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY id ORDER BY seen_at, fetch_id, source) AS seq FROM marked)
SELECT id AS product_id, CAST(seq AS INTEGER) AS seq, any_value(price) AS price, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(*) AS landings, any_value(price) - lag(any_value(price)) OVER (PARTITION BY id ORDER BY seq) AS change
FROM numbered GROUP BY id, seq"""

RESTOCK_LIST_SQL = with_tables(f"""
SELECT id AS product_id, title, category, stock, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(units, 0) - stock AS BIGINT) AS shortfall
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS listing FROM cp) p
LEFT JOIN (SELECT line.id AS product, sum(line.quantity) AS units FROM (SELECT unnest(products) AS line FROM {FIRST_CARTS})
           GROUP BY 1) u ON p.id = u.product
WHERE listing = 1 AND stock < coalesce(units, 0)""")

DISCOUNT_DEPTH_BY_CATEGORY_SQL = with_tables("""
SELECT category, count(*) AS lines, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS gross, sum(off) AS discount,
       CASE WHEN sum(quantity * price) <> 0 THEN sum(off) / sum(quantity * price) END AS depth,
       CASE WHEN sum(sum(off)) OVER () <> 0 THEN sum(off) / sum(sum(off)) OVER () END AS share
FROM (SELECT line.id AS product_id, line.quantity AS quantity, line.price AS price,
             line.quantity * CAST(line.price AS DOUBLE) * line.discountPercentage / 100 AS off
      FROM (SELECT unnest(products) AS line FROM cc)) LEFT JOIN (SELECT product_id, category FROM pt) USING (product_id)
WHERE isfinite(off) GROUP BY category""")

BUYER_RECOMMENDATIONS_SQL = f"""
WITH pairs AS ({product_pairs_sql(20)}),
basket AS (
    SELECT DISTINCT id AS cart_id, userId AS user_id, line.id AS item
    FROM (SELECT id, userId, unnest(products) AS line FROM (
        WITH latest AS (SELECT page, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM feed_carts GROUP BY page)
        SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS listing
        FROM (SELECT DISTINCT * FROM feed_carts) f JOIN latest USING (page, fetch_id)) WHERE listing = 1)
    WHERE line.id IS NOT NULL),
total AS (
    SELECT count(DISTINCT id) AS carts FROM feed_carts
    WHERE (page, fetch_id) IN (SELECT (page, arg_max(fetch_id, (fetched_at, fetch_id))) FROM feed_carts GROUP BY page)),
held AS (SELECT item, count(*) AS n FROM basket GROUP BY item),
lifted AS (
    SELECT product_a, product_b, p.carts * CAST(total.carts AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
    FROM pairs p, total, held a, held b WHERE a.item = product_a AND b.item = product_b),
links AS (SELECT product_a AS mine, product_b AS other, lift FROM lifted WHERE lift > 1
          UNION ALL SELECT product_b, product_a, lift FROM lifted WHERE lift > 1),
owned AS (SELECT DISTINCT user_id, item FROM basket WHERE user_id IS NOT NULL),
best AS (
    SELECT user_id, other AS product_id, max(lift) AS lift, arg_min(mine, (-lift, mine)) AS because_of
    FROM owned JOIN links ON item = mine GROUP BY user_id, other),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY lift DESC, product_id) AS rank
    FROM best WHERE (user_id, product_id) NOT IN (SELECT (user_id, item) FROM owned))
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, because_of, lift FROM ranked WHERE rank <= 5"""


# The stock of every product after every run, compared run by run.
STOCKOUT_FORECAST_SQL = """
WITH runs AS (SELECT run AS r, row_number() OVER (ORDER BY run) AS n FROM (SELECT DISTINCT run FROM catalogue_landings)),
latest AS (
    SELECT r, n, page, arg_max((run, fetch_id), (run, fetched_at, fetch_id)) AS landing
    FROM runs JOIN catalogue_landings ON run <= r GROUP BY r, n, page),
held AS (
    SELECT n, id, stock
    FROM (SELECT l.n, e.id, e.stock, row_number() OVER (PARTITION BY l.n, e.id ORDER BY e.page, e.pos) AS listing
          FROM latest l JOIN catalogue_landings e ON e.page = l.page AND (e.run, e.fetch_id) = l.landing)
    WHERE listing = 1 AND stock IS NOT NULL),
history AS (
    SELECT a.id, count(*) FILTER (WHERE b.stock > a.stock) AS deliveries, count(*) FILTER (WHERE b.stock <= a.stock) AS selling_runs,
           sum(a.stock - b.stock) FILTER (WHERE b.stock <= a.stock) AS sold
    FROM held a JOIN held b ON a.id = b.id AND b.n = a.n + 1 GROUP BY a.id),
today AS (
    SELECT id, stock
    FROM (SELECT f.id, f.stock, row_number() OVER (PARTITION BY f.id ORDER BY f.page, f.pos) AS listing
          FROM feed_products f JOIN (SELECT page, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM feed_products GROUP BY page) l
            ON f.page = l.page AND f.fetch_id = l.fetch_id)
    WHERE listing = 1 AND stock IS NOT NULL)
SELECT id AS product_id, stock, coalesce(deliveries, 0) AS deliveries, coalesce(selling_runs, 0) AS selling_runs,
       CASE WHEN selling_runs > 0 THEN sold / selling_runs END AS per_run,
       CASE WHEN selling_runs > 0 AND sold > 0 THEN stock / (sold / selling_runs) END AS runs_left
FROM today LEFT JOIN history USING (id)"""


def _comparable(text: str) -> str:
    spaces = f"translate(lower({text}), {WHITESPACE_SQL}, repeat(' ', 29))"
    return f"trim(regexp_replace({spaces}, ' +', ' ', 'g'))"


RECOVER_BRANDS_SQL = with_tables(f"""
SELECT p.product_id, p.name, p.category, CASE WHEN lacking THEN found.brand ELSE p.brand END AS brand, p.price,
       CASE WHEN NOT lacking THEN 'given' WHEN found.brand IS NULL THEN 'none' ELSE 'title' END AS source
FROM (SELECT *, brand IS NULL OR coalesce(brand = name, false) AS lacking FROM pt) p
LEFT JOIN (
    SELECT product_id, arg_max(k.brand, length(k.start)) AS brand
    FROM pt JOIN (SELECT {_comparable('brand')} AS start, min(brand) AS brand FROM cp WHERE {_comparable('brand')} <> '' GROUP BY 1) k
      ON starts_with({_comparable('name')} || ' ', k.start || ' ')
    GROUP BY product_id) found ON found.product_id IS NOT DISTINCT FROM p.product_id""")
