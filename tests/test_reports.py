"""Sales reports match their reference SQL on real landings, odd rows included."""

import pytest

from basketlake.plans import reports, reports_sql
from tests.support import assert_matches_sql

REPORTS = [
    ("purchaser_spend", reports.purchaser_spend_job, reports_sql.PURCHASER_SPEND_SQL),
    ("top_spenders", reports.top_spenders_job, reports_sql.TOP_SPENDERS_SQL),
    ("city_revenue", reports.city_revenue_job, reports_sql.CITY_REVENUE_SQL),
    ("demographic_spend", reports.demographic_spend_job, reports_sql.DEMOGRAPHIC_SPEND_SQL),
    ("category_revenue_ranking", reports.category_revenue_ranking_job,
     reports_sql.CATEGORY_REVENUE_RANKING_SQL),
    ("top_products_by_revenue", reports.top_products_by_revenue_job,
     reports_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("brand_revenue", reports.brand_revenue_job, reports_sql.BRAND_REVENUE_SQL),
    ("category_buyer_counts", reports.category_buyer_counts_job, reports_sql.CATEGORY_BUYER_COUNTS_SQL),
    ("total_sales", reports.total_sales_job, reports_sql.TOTAL_SALES_SQL),
    ("missing_reference_audit", reports.missing_reference_audit_job,
     reports_sql.MISSING_REFERENCE_AUDIT_SQL),
    ("basket_size_distribution", reports.basket_size_distribution_job,
     reports_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    ("cart_value_bands", reports.cart_value_bands_job, reports_sql.CART_VALUE_BANDS_SQL),
    ("category_price_stats", reports.category_price_stats_job, reports_sql.CATEGORY_PRICE_STATS_SQL),
    ("repeat_buyer_rate", reports.repeat_buyer_rate_job, reports_sql.REPEAT_BUYER_RATE_SQL),
    ("cart_discount_bands", reports.cart_discount_bands_job, reports_sql.CART_DISCOUNT_BANDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[r[0] for r in REPORTS])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_report_matches_reference_sql(spark, request, where, name, job, sql):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), sql, location)
