"""Reference SQL (DuckDB dialect) for the streaming jobs: once all input has arrived,
each streamed result equals these batch statements over the whole tables."""

from basketlake.plans.fetches_sql import FEED_OF_URL
from basketlake.plans.reports_sql import PURCHASER_SPEND_SQL
from basketlake.plans.tables_sql import CATEGORY_SALES_SUMMARY_SQL, with_tables

STREAMING_CARTS_TABLE_SQL = with_tables(
    "SELECT cart_id, user_id, product_id, quantity, price, total_cart_value, page, pos FROM cl")

STREAMING_CATEGORY_SALES_SQL = CATEGORY_SALES_SUMMARY_SQL

STREAMING_PURCHASER_SPEND_SQL = PURCHASER_SPEND_SQL

STREAMING_FETCH_FAILURES_SQL = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start, {FEED_OF_URL} AS feed,
       count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failures,
       count(DISTINCT page) FILTER (WHERE status <> 200) AS pages
FROM fetch_log GROUP BY 1, 2"""
