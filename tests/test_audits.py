"""Feed audits, fetch log analytics and checks match their reference SQL."""

import pytest

from basketlake.plans import audits, audits_sql, checks, checks_sql, fetches, fetches_sql
from tests.support import assert_matches_sql

QUERIES = [
    ("price_discrepancy_audit", audits.price_discrepancy_audit_job, audits_sql.PRICE_DISCREPANCY_AUDIT_SQL),
    ("cart_total_mismatch", audits.cart_total_mismatch_job, audits_sql.CART_TOTAL_MISMATCH_SQL),
    ("malformed_thumbnails", audits.malformed_thumbnails_job, audits_sql.MALFORMED_THUMBNAILS_SQL),
    ("category_mismatch_audit", audits.category_mismatch_audit_job, audits_sql.CATEGORY_MISMATCH_AUDIT_SQL),
    ("repeated_cart_listings", audits.repeated_cart_listings_job, audits_sql.REPEATED_CART_LISTINGS_SQL),
    ("duplicate_page_landings", audits.duplicate_page_landings_job, audits_sql.DUPLICATE_PAGE_LANDINGS_SQL),
    ("late_landings", audits.late_landings_job, audits_sql.LATE_LANDINGS_SQL),
    ("never_sold_products", audits.never_sold_products_job, audits_sql.NEVER_SOLD_PRODUCTS_SQL),
    ("inactive_users", audits.inactive_users_job, audits_sql.INACTIVE_USERS_SQL),
    ("current_landing", audits.current_landing_job, audits_sql.CURRENT_LANDING_SQL),
    ("feed_name_from_path", fetches.feed_name_from_path_job, fetches_sql.FEED_NAME_FROM_PATH_SQL),
    ("fetch_status_summary", fetches.fetch_status_summary_job, fetches_sql.FETCH_STATUS_SUMMARY_SQL),
    ("fetch_retry_outcomes", fetches.fetch_retry_outcomes_job, fetches_sql.FETCH_RETRY_OUTCOMES_SQL),
    ("fetch_latency_stats", fetches.fetch_latency_stats_job, fetches_sql.FETCH_LATENCY_STATS_SQL),
    ("resume_feed_landing", fetches.resume_feed_landing_job, fetches_sql.RESUME_FEED_LANDING_SQL),
    ("primary_key_check", checks.primary_key_check_job, checks_sql.PRIMARY_KEY_CHECK_SQL),
    ("schema_conformance", checks.schema_conformance_job, checks_sql.SCHEMA_CONFORMANCE_SQL),
    ("required_fields_check", checks.required_fields_check_job, checks_sql.REQUIRED_FIELDS_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_reference_sql(spark, request, where, name, job, sql):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), sql, location)
