"""Catalogue changes, prices, stock, discounts and recommendations against reference SQL and rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from basketlake.plans import catalogue, catalogue_sql
from basketlake.schemas import FEED_DDL
from tests.fixtures import T0, cart, hand_landing, landed, line, product
from tests.support import assert_matches_sql, rows_of_duck, rows_of_spark

DDL = ("id bigint, title string, category string, brand string, price decimal(18,2), stock int, run int, page bigint, pos int, "
       "fetch_id bigint, fetched_at timestamp")


@pytest.mark.parametrize("name", ["catalogue_changes", "price_change_history", "restock_list", "buyer_recommendations",
                                  "stockout_forecast", "recover_brands"])
def test_matches_reference_sql(spark, odd, name):
    assert_matches_sql(getattr(catalogue, f"{name}_job")(spark, odd), getattr(catalogue_sql, f"{name.upper()}_SQL"), odd)


def test_discounts_match_reference_sql(spark, odd):
    _, expected = rows_of_duck(catalogue_sql.DISCOUNT_DEPTH_BY_CATEGORY_SQL, odd)
    found = {r.category: r for r in catalogue.discount_depth_by_category_job(spark, odd).collect()}
    assert len(found) == len(expected)
    for category, lines, gross, discount, depth, share in expected:
        row = found[category]
        assert (row.lines, row.gross) == (lines, gross)
        assert (row.discount, row.depth, row.share) == pytest.approx((discount, depth, share))


def seen(product_id, price, run, page=0, pos=0, fetch_id=None, title="Lamp"):
    fetch_id = fetch_id or run * 10 + page
    return (product_id, title, "lighting", None, None if price is None else Decimal(price), 5, run, page, pos, fetch_id,
            T0 + dt.timedelta(days=run, seconds=fetch_id))


@pytest.fixture
def runs(spark):
    # Page 1 lands nothing in run 2. Run 3 lands page 0 twice and writes one fetch twice.
    landings = [seen(1, "60.00", 1), seen(2, "9.00", 1, 1), seen(1, "61.00", 2), seen(3, None, 2, pos=1),
                seen(1, "99.00", 3), seen(1, "60.00", 3, fetch_id=39), seen(1, "60.00", 3, fetch_id=39),
                seen(2, "9.00", 3, 1, title="Lamp 2")]
    today = [row + (0, i, 90, T0 + dt.timedelta(days=9)) for i, row in enumerate(
        [product(1, "Lamp", "lighting", None, "60.00"), product(4, "Desk", "office", "Acme", "5.00")])]
    return spark.createDataFrame(landings, DDL), spark.createDataFrame(today, FEED_DDL["feed_products"])


def test_changes_of_each_run(runs):
    found = {(r.run, r.product_id): (r.change, r.fields, r.old_price, r.new_price) for r in catalogue.catalogue_changes(*runs).collect()}
    assert found == {
        (2, 1): ("changed", ["price"], Decimal("60.00"), Decimal("61.00")), (2, 3): ("added", [], None, None),
        (3, 1): ("changed", ["price"], Decimal("61.00"), Decimal("60.00")), (3, 3): ("removed", [], None, None),
        (3, 2): ("changed", ["title"], Decimal("9.00"), Decimal("9.00")), (4, 4): ("added", [], None, Decimal("5.00"))}


def test_a_price_that_returns_starts_a_new_period(runs):
    found = sorted((r.seq, r.price, r.landings, r.change) for r in catalogue.price_change_history(*runs).filter("product_id = 1").collect())
    assert found == [(1, Decimal("60.00"), 1, None), (2, Decimal("61.00"), 1, Decimal("1.00")),
                     (3, Decimal("99.00"), 1, Decimal("38.00")), (4, Decimal("60.00"), 2, Decimal("-39.00"))]


def test_recommendations_leave_out_what_a_buyer_owns(spark):
    lines = lambda *ids: [line(i, "x", "1.00", 1, "c") for i in ids]
    carts = landed([cart(1, 7, "1.00", lines(1, 2, 2)), cart(2, 8, "1.00", lines(1, 2)), cart(3, 9, "1.00", lines(1)),
                    cart(4, 9, "1.00", lines(5)), cart(5, None, "1.00", lines(5, 6)), cart(6, 6, "1.00", lines(5, 6))])
    found = catalogue.buyer_recommendations(spark.createDataFrame(carts, FEED_DDL["feed_carts"]), min_carts=2)
    # Products 1 and 2 share 2 of 6 carts; they are in 3 and 2. Products 5 and 6 likewise.
    assert rows_of_spark(found) == {(9, 1, 2, 1, 2.0): 1, (9, 2, 6, 5, 2.0): 1}


def test_products_to_restock(spark, tmp_path):
    landing = hand_landing(spark, str(tmp_path / "landing"))
    assert catalogue.restock_list_job(spark, landing).collect() == []  # no stock is known


def test_pace_counts_falls_and_leaves_deliveries_out(spark):
    stock = lambda run, product_id, n, page=0: (*seen(product_id, "1.00", run, page)[:5], n, *seen(product_id, "1.00", run, page)[6:])
    # Product 1: 10, 10, 4, 9 and 7 in runs 1, 2, 5, 6 and 7. Product 2 is on a page that lands only twice.
    landings = [stock(1, 1, 10), stock(2, 1, 10), stock(5, 1, 4), stock(6, 1, 9), stock(7, 1, 7), stock(1, 2, 5, 1), stock(6, 2, 3, 1),
                stock(1, 3, None, 2), stock(7, 3, 8, 2)]
    today = spark.createDataFrame([(1, 6), (2, 3), (3, 8), (4, 0), (5, None)], "id bigint, stock int")
    found = {tuple(r) for r in catalogue.stockout_forecast(spark.createDataFrame(landings, DDL), today).collect()}
    assert found == {(1, 6, 1, 3, 8 / 3, 2.25), (2, 3, 0, 4, 0.5, 6.0), (3, 8, 0, 0, None, None), (4, 0, 0, 0, None, None)}


def test_brands_come_from_the_start_of_the_name(spark):
    known = spark.createDataFrame([("Acme",), ("ACME",), ("Acme  Home",), (" ",), (None,), ("Ac",)], "brand string")
    rows = [(1, "acme\u00a0 home Desk", None), (2, "Acme Homes", "Acme Homes"), (3, "Acmes", None),
            (4, "Acme Lamp", "Other"), (5, None, None), (6, "ACME", "ACME"), (7, "", "")]
    products = spark.createDataFrame([(i, name, None, brand, None) for i, name, brand in rows],
                                     "product_id bigint, name string, category string, brand string, price decimal(18,2)")
    found = {r.product_id: (r.brand, r.source) for r in catalogue.recover_brands(products, known).collect()}
    assert found == {1: ("Acme  Home", "title"), 2: ("ACME", "title"), 3: (None, "none"), 4: ("Other", "given"), 5: (None, "none"),
                     6: ("ACME", "title"), 7: (None, "none")}


def test_partners_that_can_not_be_offered_are_left_out_early(spark):
    # Buyer 1 owns two products with 50 partners each, buyer 2 one product with three.
    links = spark.createDataFrame([(owned, 100 + i, 2.0 + (i * 7 + owned) % 50) for owned in (1, 2) for i in range(50)]
                                  + [(3, 100 + i, 1.5) for i in range(3)], "owned long, product_id long, lift double")
    owned = spark.createDataFrame([(1, 1), (1, 2), (1, 107), (2, 3)], "user_id long, owned long")
    kept = catalogue.promising(owned, links, 5)
    every = owned.join(links, "owned")
    assert kept.filter("user_id = 1").count() < 20 and kept.filter("user_id = 2").count() == 3
    rows = [sorted(map(tuple, catalogue.best_offers(found, owned, 5).collect())) for found in (kept, every)]
    assert rows[0] == rows[1] and len(rows[0]) == 8
