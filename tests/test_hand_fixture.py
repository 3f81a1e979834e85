"""End-to-end on a hand-computed shop: every table and report against values worked out by hand."""

from decimal import Decimal as D

import pytest

from basketlake.plans import reports, tables
from tests.fixtures import cart, hand_landing, landed, line, write_landing


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return tables.ShopTables(spark, hand_landing(spark, str(tmp_path_factory.mktemp("hand"))))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_users_keep_first_listing_and_stub_cart_only_buyers(shop):
    got = {r.user_id: r for r in shop.users.collect()}
    assert sorted(got) == [1, 2, 8, 9]
    assert (got[1].first_name, got[1].postal_code, got[1].city) == ("Ada", "01234", "Reno")
    assert got[2].first_name == "Bo"
    assert all(v is None for v in tuple(got[9])[1:]) and all(v is None for v in tuple(got[8])[1:])


def test_cart_products_one_per_line_above_threshold(shop):
    got = rows(tables.cart_products(shop.carts_feed))
    assert [r[0] for r in got] == [10, 13, 20, 20]
    assert (20, "Phone", "phones", "Phone", D("80.01")) in got


def test_products_table_catalogue_first_then_earliest_line(shop):
    assert rows(shop.products) == [
        (10, "Desk", "furniture", "Acme", D("120.00")),
        (12, "Lamp", "lighting", None, D("60.00")),
        (13, "Fan", "fans", "Fan", D("55.00")),
        (20, "Phone", "phones", "Phone", D("80.01")),
    ]


LINES = sorted([(100, 1, 10, 2, D("120.00"), D("340.00")), (100, 1, 11, 2, D("50.00"), D("340.00")),
         (101, 1, 20, 1, D("80.01"), D("80.01")), (102, 9, 20, 2, D("90.00"), D("235.00")),
         (102, 9, 13, 1, D("55.00"), D("235.00"))])


def test_carts_table_and_cart_details_hold_the_same_lines(shop):
    assert rows(shop.lines) == LINES
    assert rows(shop.table("cart_details")) == LINES


def test_user_transactions_keep_every_line(shop):
    got = rows(shop.transactions)
    assert len(got) == 5
    assert [r[0] for r in got].count(9) == 2 and all(v is None for r in got if r[0] == 9 for v in r[2:9])


def test_enriched_transactions(shop):
    got = {(r.cart_id, r.product_id): r for r in shop.enriched.collect()}
    assert len(got) == 5
    assert (got[(100, 11)].product_name, got[(100, 11)].category) == (None, None)
    assert (got[(102, 20)].price, got[(102, 20)].category) == (D("90.00"), "phones")


def test_user_summaries_round_twice(shop):
    assert rows(shop.table("user_summaries")) == [
        (1, "Ada", D("253.34"), 5, 30, "Reno"), (9, None, D("235.00"), 3, None, None)]


def test_category_sales_summary_rounds_half_up(shop):
    assert rows(shop.table("category_sales_summary")) == [
        ("fans", D("235.00"), 1), ("furniture", D("340.00"), 2), ("phones", D("157.51"), 3)]


def test_reports(shop):
    assert rows(reports.purchaser_spend(shop.users, shop.lines)) == [
        (1, "Reno", 2, 5, D("420.01")), (9, None, 1, 3, D("235.00"))]
    ranking = {r.category: r.revenue for r in reports.category_revenue_ranking(shop.lines, shop.products)
               .collect()}
    assert ranking == {"phones": D("260.01"), "furniture": D("240.00"), None: D("100.00"), "fans": D("55.00")}
    assert rows(reports.total_sales(shop.lines)) == [(D("655.01"), 3, 2, 8)]
    missing = rows(reports.missing_reference_audit(shop.users_feed, shop.products_feed, shop.carts_feed,
                                                   shop.lines))
    assert [(k, i) for k, i, _ in missing] == [("product", 20), ("user", 8), ("user", 9)]


def test_double_rounding_moves_a_cent(spark, tmp_path):
    # Five one-line carts of 1.01 and six of 1.00: mean 1.004545..., 1.005 at 3 places, then 1.01.
    carts = [cart(i, 7, "1.01", [line(1, "x", "1.01", 1, "c")]) for i in range(5)] + \
            [cart(10 + i, 7, "1.00", [line(1, "x", "1.00", 1, "c")]) for i in range(6)]
    shop = tables.ShopTables(spark, write_landing(spark, str(tmp_path), carts=landed(carts)))
    assert rows(shop.table("user_summaries"))[0][2] == D("1.01")


def test_catalogue_price_fills_a_missing_line_price(spark, tmp_path):
    from tests.fixtures import product
    carts = [cart(1, 7, "240.00", [line(10, "Desk", None, 2, "office")])]
    location = write_landing(spark, str(tmp_path), products=landed([product(10, "Desk", "furniture", "A", "120.00")]),
                             carts=landed(carts))
    got = tables.ShopTables(spark, location).enriched.first()
    assert got.price == D("120.00")


def test_short_thumbnail_fails_only_above_threshold(spark, tmp_path):
    cheap = [cart(1, 7, "10.00", [line(10, "Cheap", "10.00", 1, thumbnail="a/b")])]
    location = write_landing(spark, str(tmp_path / "cheap"), carts=landed(cheap))
    assert tables.ShopTables(spark, location).products.count() == 0
    dear = [cart(1, 7, "99.00", [line(10, "Dear", "99.00", 1, thumbnail="a/b")])]
    location = write_landing(spark, str(tmp_path / "dear"), carts=landed(dear))
    with pytest.raises(Exception, match="cannot yield a product"):
        tables.ShopTables(spark, location).products.collect()
