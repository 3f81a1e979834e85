"""Reference SQL (DuckDB dialect) for the sales reports in ``basketlake.plans.reports``."""

from basketlake.plans.tables_sql import mean_half_up_sql, with_tables

# First row per cart id in document order, over counted carts.
FIRST_CARTS = """(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS rn FROM cc) WHERE rn = 1)"""

_PER_BUYER_CART = """per_cart AS (
    SELECT user_id, city, cart_id, sum(quantity) AS units, max(total_cart_value) AS cart_total
    FROM tx WHERE cart_id IS NOT NULL GROUP BY user_id, city, cart_id),
spend AS (
    SELECT user_id, city, count(cart_id) AS carts, CAST(sum(units) AS BIGINT) AS units,
           CAST(sum(cart_total) AS DECIMAL(38,2)) AS spend
    FROM per_cart GROUP BY user_id, city)"""

PURCHASER_SPEND_SQL = with_tables("SELECT * FROM spend", _PER_BUYER_CART)

TOP_SPENDERS_SQL = with_tables("""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank,
           user_id, city, carts, units, spend
    FROM spend WHERE user_id IS NOT NULL AND spend IS NOT NULL)
WHERE rank <= 100""", _PER_BUYER_CART)

CITY_REVENUE_SQL = with_tables("""
SELECT city, count(DISTINCT user_id) AS buyers, count(DISTINCT cart_id) AS carts,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue
FROM tx GROUP BY city""")

DEMOGRAPHIC_SPEND_SQL = with_tables("""
SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT user_id) AS buyers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue
FROM tx GROUP BY gender, CAST(floor(age / 10) * 10 AS INTEGER)""")

CATEGORY_REVENUE_RANKING_SQL = with_tables("""
SELECT category, revenue, units,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT category, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units
      FROM et GROUP BY category)""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_tables("""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
           product_id, product_name, revenue, units, carts
    FROM (SELECT product_id, any_value(product_name) AS product_name,
                 CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue,
                 CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT cart_id) AS carts
          FROM et WHERE product_id IS NOT NULL GROUP BY product_id))
WHERE rank <= 50""")

BRAND_REVENUE_SQL = with_tables("""
SELECT brand, revenue, units, products,
       CASE WHEN sum(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM (SELECT brand, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT product_id) AS products
      FROM et GROUP BY brand)""")

CATEGORY_BUYER_COUNTS_SQL = with_tables("""
SELECT category, count(DISTINCT user_id) AS buyers, count(DISTINCT cart_id) AS carts, count(*) AS lines
FROM et WHERE category IS NOT NULL GROUP BY category""")

TOTAL_SALES_SQL = with_tables("""
SELECT (SELECT CAST(sum(t) AS DECIMAL(38,2)) FROM (SELECT max(total_cart_value) AS t FROM ct GROUP BY cart_id)) AS sales,
       count(DISTINCT cart_id) AS carts, count(DISTINCT user_id) AS buyers,
       CAST(sum(quantity) AS BIGINT) AS units
FROM ct""")

MISSING_REFERENCE_AUDIT_SQL = with_tables("""
SELECT 'user' AS kind, userId AS id, count(*) AS mentions FROM cc
WHERE userId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cu WHERE cu.id = cc.userId)
GROUP BY userId
UNION ALL
SELECT 'product', product_id, count(*) FROM cl
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cp WHERE cp.id = cl.product_id)
GROUP BY product_id""")

BASKET_SIZE_DISTRIBUTION_SQL = with_tables(f"""
SELECT CAST(len(products) AS INTEGER) AS lines, count(*) AS carts,
       CAST(sum(coalesce(list_sum(list_transform(products, lambda x: coalesce(x.quantity, 0))), 0)) AS BIGINT) AS units
FROM {FIRST_CARTS} WHERE products IS NOT NULL GROUP BY len(products)""")

CART_VALUE_BANDS_SQL = with_tables(f"""
SELECT CASE WHEN total < 0 THEN 'negative' WHEN total < 25 THEN '0-25' WHEN total < 50 THEN '25-50'
            WHEN total < 100 THEN '50-100' WHEN total < 250 THEN '100-250'
            WHEN total < 500 THEN '250-500' WHEN total < 1000 THEN '500-1000'
            WHEN total >= 1000 THEN '1000+' END AS band,
       count(*) AS carts, CAST(sum(total) AS DECIMAL(38,2)) AS value
FROM {FIRST_CARTS} GROUP BY 1""")

CATEGORY_PRICE_STATS_SQL = with_tables(f"""
SELECT category, count(*) AS products, count(price) AS priced, min(price) AS min_price,
       CAST(quantile_disc(price, 0.5) AS DECIMAL(18,2)) AS median_price, max(price) AS max_price,
       {mean_half_up_sql('sum(price)', 'count(price)')} AS avg_price
FROM pt GROUP BY category""")

REPEAT_BUYER_RATE_SQL = with_tables("""
SELECT city, count(*) AS buyers, count(*) FILTER (WHERE carts >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE carts >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM spend WHERE user_id IS NOT NULL GROUP BY city""", _PER_BUYER_CART)

CART_DISCOUNT_BANDS_SQL = with_tables(f"""
SELECT band, carts, value, discounted_value, discount,
       CASE WHEN t <> 0 THEN CAST(discount AS DOUBLE) / CAST(t AS DOUBLE) END AS discount_share
FROM (SELECT CASE WHEN total < 0 THEN 'negative' WHEN total < 25 THEN '0-25' WHEN total < 50 THEN '25-50'
                  WHEN total < 100 THEN '50-100' WHEN total < 250 THEN '100-250'
                  WHEN total < 500 THEN '250-500' WHEN total < 1000 THEN '500-1000'
                  WHEN total >= 1000 THEN '1000+' END AS band,
             count(*) AS carts, CAST(sum(total) AS DECIMAL(38,2)) AS value,
             CAST(sum(discountedTotal) AS DECIMAL(38,2)) AS discounted_value,
             CAST(sum(total - discountedTotal) AS DECIMAL(38,2)) AS discount,
             sum(total) FILTER (WHERE discountedTotal IS NOT NULL) AS t
      FROM {FIRST_CARTS} GROUP BY 1)""")
