"""The shop tables match their reference SQL on real landings, odd rows included."""

import pytest

from basketlake.plans import refresh, tables, tables_sql
from tests.support import assert_matches_sql

TABLE_QUERIES = [
    ("users_table", refresh.users_table_job, tables_sql.USERS_TABLE_SQL),
    ("cart_products", tables.cart_products_job, tables_sql.CART_PRODUCTS_SQL),
    ("products_table", refresh.products_table_job, tables_sql.PRODUCTS_TABLE_SQL),
    ("carts_table", refresh.carts_table_job, tables_sql.CARTS_TABLE_SQL),
    ("user_transactions", tables.user_transactions_job, tables_sql.USER_TRANSACTIONS_SQL),
    ("enriched_transactions", tables.enriched_transactions_job, tables_sql.ENRICHED_TRANSACTIONS_SQL),
    ("user_summaries", tables.user_summaries_job, tables_sql.USER_SUMMARIES_SQL),
    ("category_sales_summary", tables.category_sales_summary_job,
     tables_sql.CATEGORY_SALES_SUMMARY_SQL),
    ("cart_details", tables.cart_details_job, tables_sql.CART_DETAILS_SQL),
]


@pytest.mark.parametrize("name,job,sql", TABLE_QUERIES, ids=[q[0] for q in TABLE_QUERIES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_table_matches_reference_sql(spark, request, where, name, job, sql):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), sql, location)
