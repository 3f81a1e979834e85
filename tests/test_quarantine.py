"""Refreshes that set bad records aside, and updates that must equal a full rebuild."""

import datetime as dt

import pytest

from basketlake.plans import incremental, quarantine, quarantine_sql, refresh
from basketlake.sources.tables import TableStore
from tests.fixtures import HAND_CARTS, HAND_PRODUCTS, HAND_USERS, T0, cart, hand_landing, landed, line, product, user, write_landing
from tests.support import assert_matches_sql, rows_of_spark


def contents(spark, target, tables=(*refresh.ALL_TABLES, quarantine.SET_ASIDE, quarantine.RECORDS)):
    store = TableStore(spark, target)
    return {table: rows_of_spark(store.scan(table)) for table in tables}


def test_records_set_aside_match_reference_sql(spark, odd):
    feeds = quarantine.landed_until(spark, odd)
    assert_matches_sql(quarantine.records_set_aside(feeds), quarantine_sql.SET_ASIDE_RECORDS_SQL, odd)


def test_good_feeds_give_the_tables_of_a_full_refresh(spark, tmp_path):
    landing = hand_landing(spark, str(tmp_path / "landing"))
    refresh.full_refresh(spark, landing, str(tmp_path / "full"))
    assert quarantine.refresh_with_quarantine(spark, landing, str(tmp_path / "kept")).collect() == []
    tables = refresh.ALL_TABLES
    assert contents(spark, str(tmp_path / "full"), tables) == contents(spark, str(tmp_path / "kept"), tables)


def test_bad_records_are_set_aside_with_every_reason(spark, tmp_path):
    bad = landed([cart(100, None, "1.00", [line(10, "Desk", "120.00", 2, thumbnail="short"), line(10, "Desk", "1.00", 1, "office")])],
                 page=1)
    landing = write_landing(spark, str(tmp_path / "landing"), HAND_USERS + landed([user(5, "x" * 256, "B", None, 1, "s", "c", "1")], page=1),
                            HAND_PRODUCTS, HAND_CARTS + bad)
    target = str(tmp_path / "target")
    found = {(r.feed, r.page, r.id, r.reason) for r in quarantine.refresh_with_quarantine(spark, landing, target).collect()}
    assert found == {("users", 1, 5, "too_long"), *[("carts", 1, 100, reason) for reason in (
        "missing_field", "bad_thumbnail", "repeated_product", "repeated_cart")]}
    assert contents(spark, target, ["carts_table"])["carts_table"].total() == 5


LATER = T0 + dt.timedelta(hours=1)


@pytest.mark.parametrize("change", ["pages land again", "a page is added"])
def test_an_update_equals_a_full_rebuild(spark, tmp_path, change):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    write_landing(spark, landing, HAND_USERS, HAND_PRODUCTS, HAND_CARTS)
    quarantine.refresh_with_quarantine(spark, landing, target)
    if change == "pages land again":
        # A listed user replaces a stub, another becomes one; a catalogue product replaces a derived one; of two
        # carts 101 the first is now bad; cart 102 is gone and with it a buyer.
        later = [landed(rows, fetch_id=2, fetched_at=LATER) for rows in (
            [user(8, "Cy", "Fox", None, 5, None, None, None), user(1, "Ada", "Stone", "female", 31, "1 Elm St", "Reno", "01234")],
            [product(20, "Phone", "phones", "Bell", "70.00"), product(12, "Lamp", "lighting", None, "40.00")],
            [cart(101, 1, None, [line(20, "Phone", "80.01", 1, "phones")]), cart(101, 2, "80.01", [line(20, "Phone", "80.01", 1, "phones")]),
             cart(103, 8, "0.00", []), cart(104, 2, "60.00", [line(12, "Lamp", "60.00", 1, "lamps")])])]
    else:
        later = [[], [], landed([cart(200, 77, "55.00", [line(13, "Fan", "52.00", 1, "fans")]), cart(100, 1, "1.00", [])],
                                page=4, fetch_id=2, fetched_at=LATER)]
    write_landing(spark, landing, HAND_USERS + later[0], HAND_PRODUCTS + later[1], HAND_CARTS + later[2])
    before = contents(spark, target, refresh.ALL_TABLES)
    report = {r.table_name: r for r in incremental.incremental_refresh(spark, landing, target).collect()}
    quarantine.refresh_with_quarantine(spark, landing, str(tmp_path / "full"))
    after = contents(spark, target)
    assert after == contents(spark, str(tmp_path / "full"))
    for table in refresh.ALL_TABLES:
        expected = (before[table].total(), after[table].total(), (after[table] - before[table]).total(), (before[table] - after[table]).total())
        assert tuple(report[table])[1:] == expected
    versions = TableStore(spark, target).versions()
    again = incremental.incremental_refresh(spark, landing, target).collect()
    assert all(r.added == r.removed == 0 for r in again) and TableStore(spark, target).versions() == versions


def test_stub_users_are_completed_in_every_table(spark, tmp_path):
    landing, target = hand_landing(spark, str(tmp_path / "landing")), str(tmp_path / "target")
    quarantine.refresh_with_quarantine(spark, landing, target)
    before = {r.user_id: (r.total_spend, r.total_items) for r in TableStore(spark, target).scan("user_summaries").collect()}
    history = spark.createDataFrame([(9, "Ivy", "Rome"), (1, "Old", "Oslo"), (70, "Else", "Bonn"), (None, "No", "One")],
                                    "user_id bigint, first_name string, city string")
    found = {r.user_id: (r.first_name, r.city, r.source) for r in quarantine.complete_stub_users(spark, landing, target, history).collect()}
    assert found == {1: ("Ada", "Reno", "feed"), 2: ("Bo", "Waco", "feed"), 9: ("Ivy", "Rome", "history"), 8: (None, None, "none")}
    store = TableStore(spark, target)
    for table in ("users_table", "user_transactions", "user_summaries"):
        assert {tuple(r) for r in store.scan(table).filter("user_id = 9").select("first_name", "city").collect()} == {("Ivy", "Rome")}
    assert {r.user_id: (r.total_spend, r.total_items) for r in store.scan("user_summaries").collect()} == before


def test_too_long_history_leaves_all_tables_as_they_were(spark, tmp_path):
    landing, target = hand_landing(spark, str(tmp_path / "landing")), str(tmp_path / "target")
    quarantine.refresh_with_quarantine(spark, landing, target)
    before = contents(spark, target)
    history = spark.createDataFrame([(9, "x" * 256)], "user_id bigint, first_name string")
    with pytest.raises(refresh.RefreshRefused):
        quarantine.complete_stub_users(spark, landing, target, history)
    assert contents(spark, target) == before
