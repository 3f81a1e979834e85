"""Refresh jobs: checks before writes, publishing in one step, reruns after a stop, CSV staging."""

import pytest

from basketlake.plans import refresh, tables
from basketlake.schemas import BASE_TABLES
from basketlake.sources.tables import TableStore, scan_table
from tests.fixtures import HAND_PRODUCTS, HAND_USERS, cart, hand_landing, landed, line, write_landing
from tests.support import rows_of_spark


def stored(spark, target, table):
    return scan_table(spark, target, table)


@pytest.fixture
def hand(spark, tmp_path):
    return hand_landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def broken(spark, tmp_path):
    # The same shop, but one cart lists a product twice: the line key repeats.
    carts = landed([cart(100, 1, "340.00", [line(10, "Desk", "120.00", 2, "office"),
                                            line(10, "Desk", "120.00", 1, "office")])])
    return write_landing(spark, str(tmp_path / "broken"), HAND_USERS, HAND_PRODUCTS, carts)


def test_full_refresh_writes_all_tables_and_a_rerun_changes_nothing(spark, hand, tmp_path):
    target = str(tmp_path / "target")
    first = rows_of_spark(refresh.full_refresh(spark, hand, target))
    shop = tables.ShopTables(spark, hand)
    for table in refresh.ALL_TABLES:
        assert rows_of_spark(stored(spark, target, table)) == rows_of_spark(shop.table(table))
    before = {t: rows_of_spark(stored(spark, target, t)) for t in refresh.ALL_TABLES}
    assert rows_of_spark(refresh.full_refresh(spark, hand, target)) == first
    assert {t: rows_of_spark(stored(spark, target, t)) for t in refresh.ALL_TABLES} == before


def test_failed_check_writes_nothing(spark, hand, broken, tmp_path):
    target = str(tmp_path / "target")
    refresh.full_refresh(spark, hand, target)
    before = {t: rows_of_spark(stored(spark, target, t)) for t in refresh.ALL_TABLES}
    with pytest.raises(refresh.RefreshRefused) as refused:
        refresh.full_refresh(spark, broken, target)
    report = {r.table_name: r for r in refused.value.report.collect()}
    assert report["carts_table"].violations == 1 and not report["carts_table"].written
    assert {t: rows_of_spark(stored(spark, target, t)) for t in refresh.ALL_TABLES} == before


@pytest.mark.parametrize("step", ["stage", "publish"])
def test_a_stop_changes_nothing_and_the_next_run_succeeds(spark, hand, tmp_path, monkeypatch, step):
    target = str(tmp_path / "target")
    refresh.full_refresh(spark, hand, target)
    before = {t: rows_of_spark(stored(spark, target, t)) for t in refresh.ALL_TABLES}
    carts = landed([cart(500, 1, "60.00", [line(10, "Desk", "60.00", 1, "office")])])
    changed = write_landing(spark, str(tmp_path / "changed"), HAND_USERS, HAND_PRODUCTS, carts)
    real, calls = getattr(TableStore, step), []

    def stopping(*args, **options):
        calls.append(args)
        if step == "publish" or len(calls) == 4:
            raise KeyboardInterrupt("stopped part-way through writing")
        return real(*args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, step, stopping)
        with pytest.raises(KeyboardInterrupt):
            refresh.full_refresh(spark, changed, target)
    assert {t: rows_of_spark(stored(spark, target, t)) for t in refresh.ALL_TABLES} == before
    result = refresh.refresh_after_stop(spark, changed, target).collect()
    assert len(result) == 8 and all(r.written and r.matches_clean_build for r in result)


def test_versions_switch_together_and_can_be_restored(spark, tmp_path):
    target = str(tmp_path / "target")
    one, two = (TableStore(spark, target) for _ in range(2))
    assert one.versions() == [] and not one.has("a")
    for store, rows in ((one, 3), (two, 5)):
        for table in ("a", "b"):
            store.stage(spark.range(rows), table)
    one.publish(["a", "b"])
    assert two.publish(["a"]) == 2
    counts = lambda version=None: [two.scan(t, version).count() for t in ("a", "b")]
    assert counts() == [5, 3] and counts(1) == [3, 3]
    assert two.restore(1) == 3 and counts() == [3, 3] and counts(2) == [5, 3]
    with pytest.raises(LookupError):
        two.scan("c")


def test_of_two_runs_that_end_together_one_fails(spark, tmp_path, monkeypatch):
    one, two = (TableStore(spark, str(tmp_path / "target")) for _ in range(2))
    for store in (one, two):
        store.stage(spark.range(1), "a")
    one.publish(["a"])
    monkeypatch.setattr(two, "versions", lambda: [])  # what it saw before the other run ended
    with pytest.raises(Exception, match="exist"):
        two.publish(["a"])


def test_base_tables_refuse_a_broken_key(spark, hand, broken, tmp_path):
    target = str(tmp_path / "target")
    rows = rows_of_spark(refresh.write_base_table(spark, hand, "carts_table", target))
    with pytest.raises(refresh.RefreshRefused):
        refresh.write_base_table(spark, broken, "carts_table", target)
    assert rows_of_spark(stored(spark, target, "carts_table")) == rows


def test_reporting_refresh_replaces_passing_tables(spark, hand, broken, tmp_path):
    target = str(tmp_path / "target")
    ok = {r.table_name: r.replaced for r in refresh.refresh_reporting_tables(spark, hand, target).collect()}
    assert all(ok.values())
    with pytest.raises(refresh.RefreshRefused) as refused:
        refresh.refresh_reporting_tables(spark, broken, target)
    report = {r.table_name: r for r in refused.value.report.collect()}
    assert not report["cart_details"].replaced and report["cart_details"].key_violations == 1
    assert report["category_sales_summary"].replaced


def test_stage_and_load_csv(spark, hand, broken, tmp_path):
    staged = str(tmp_path / "staged")
    target = str(tmp_path / "base")
    report = {r.dataset: r.rows for r in refresh.stage_clean_csv(spark, hand, staged).collect()}
    assert report == {"users": 4, "products": 4, "carts": 5}
    loaded = refresh.load_staged_csv(spark, staged, target).collect()
    assert all(r.loaded for r in loaded)
    shop = tables.ShopTables(spark, hand)
    for table in BASE_TABLES:
        assert rows_of_spark(stored(spark, target, table)) == rows_of_spark(shop.table(table))
    refresh.stage_clean_csv(spark, broken, staged)
    with pytest.raises(refresh.RefreshRefused):
        refresh.load_staged_csv(spark, staged, target)
    assert rows_of_spark(stored(spark, target, "carts_table")) == rows_of_spark(shop.lines)


def test_csv_round_trip_keeps_every_value(spark, odd):
    users = tables.ShopTables(spark, odd).users
    assert rows_of_spark(refresh.csv_round_trip_job(spark, odd)) == rows_of_spark(users)


def test_csv_round_trip_on_awkward_text(spark, tmp_path):
    from basketlake.sources.csv import read_csv, write_csv
    # Made-up names stressing the CSV rules: quotes, separators, line breaks, white space, NULL vs empty.
    rows = [(1, 'say "hi"', "a,b", "two\nlines", " pad ", "", None, "0042", "NA", "\uff4d\u00fc\u3000", "cr\rlf\r\n")]
    ddl = ("user_id bigint, first_name string, last_name string, gender string, street string, city string, "
           "postal_code string, a string, b string, c string, d string")
    df = spark.createDataFrame(rows, ddl)
    write_csv(df, str(tmp_path / "x"))
    assert read_csv(spark, str(tmp_path / "x"), ddl).collect() == df.collect()


def test_summaries_are_stored_in_order(spark, hand, tmp_path):
    target = str(tmp_path / "sorted")
    refresh.full_refresh(spark, hand, target)
    stored_rows = stored(spark, target, "user_summaries").collect()
    assert [r.user_id for r in stored_rows] == sorted(r.user_id for r in stored_rows)
    assert rows_of_spark(stored(spark, target, "user_summaries")) == rows_of_spark(
        tables.ShopTables(spark, hand).table("user_summaries"))


def test_nothing_is_built_to_verify_an_empty_target(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("basketlake.plans.refresh.built_tables", lambda *_: pytest.fail("built without need"))
    assert {row.matches_clean_build for row in refresh.verify_target(spark, scratch_dir, f"{scratch_dir}/none").collect()} == {None}
