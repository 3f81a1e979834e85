"""Sales by season and returning buyers, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from basketlake.plans import seasons

CARTS = "cart_id bigint, user_id bigint, day date, total double"
LINES = "cart_id bigint, product_id bigint, amount double, quantity double"


def test_categories_are_ranked_and_compared_with_the_quarter_before(spark):
    days = {1: dt.date(2025, 12, 31), 2: dt.date(2026, 1, 1), 3: dt.date(2026, 7, 1), 4: None}
    carts = spark.createDataFrame([(i, 1, day, 0.0) for i, day in days.items()], CARTS)
    lines = spark.createDataFrame([
        (1, 10, 10.0, 1.0), (1, 11, 10.0, 2.0), (1, 10, 10.0, 1.0), (1, 99, 20.0, 1.0), (2, 10, 30.0, 3.0), (2, 11, float("nan"), None),
        (3, 10, 5.0, 1.0), (4, 10, 7.0, 1.0), (5, 10, 7.0, 1.0), (None, 10, 7.0, 1.0), (2, None, 1.005, 1.0)], LINES)
    products = spark.createDataFrame([(10, "lamps"), (11, "desks")], "product_id bigint, category string")
    found = {tuple(r) for r in seasons.seasonal_category_sales(carts, lines, products).collect()}
    assert found == {
        ("2025-Q4", "lamps", Decimal("20.00"), 2.0, 1, None), ("2025-Q4", None, Decimal("20.00"), 1.0, 2, None),
        ("2025-Q4", "desks", Decimal("10.00"), 2.0, 3, None), ("2026-Q1", "lamps", Decimal("30.00"), 3.0, 1, 0.5),
        ("2026-Q1", None, Decimal("1.01"), 1.0, 2, (1.01 - 20.0) / 20.0), ("2026-Q1", "desks", Decimal("0.00"), 0.0, 3, -1.0),
        ("2026-Q3", "lamps", Decimal("5.00"), 1.0, 1, None)}


def test_cohorts_have_a_row_for_every_quarter(spark):
    carts = spark.createDataFrame([
        (1, 1, dt.date(2025, 11, 1), 10.0), (2, 1, dt.date(2025, 12, 1), 5.5), (3, 2, dt.date(2025, 10, 1), None),
        (4, 2, dt.date(2026, 4, 1), 7.0), (5, 3, dt.date(2026, 4, 1), float("inf")), (6, None, dt.date(2030, 1, 1), 1.0), (7, 1, None, 1.0)], CARTS)
    found = {tuple(r) for r in seasons.buyer_retention(carts).collect()}
    assert found == {("2025-Q4", 0, 2, 1.0, Decimal("15.50")), ("2025-Q4", 1, 0, 0.0, Decimal("0.00")),
                     ("2025-Q4", 2, 1, 0.5, Decimal("7.00")), ("2026-Q2", 0, 1, 1.0, Decimal("0.00"))}


def test_no_carts_give_no_rows(spark):
    none, lines = spark.createDataFrame([], CARTS), spark.createDataFrame([], LINES)
    assert seasons.buyer_retention(none).collect() == []
    assert seasons.seasonal_category_sales(none, lines, spark.createDataFrame([], "product_id bigint, category string")).collect() == []
