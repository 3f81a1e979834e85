"""Refresh jobs: stage base tables as CSV, load them back, rebuild reporting tables,
and rebuild all eight tables from the landed feeds in one checked run.

Every job builds its tables once, into a new folder at the target, checks
them there and brings only counts to the driver. Tables that pass become
current in one step (see ``sources.tables``); until then, and when a job
stops on the way, readers keep the previous ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.changes import row_changes
from basketlake.plans import tables as T
from basketlake.plans.checks import key_violations, limit_violation_rows, null_key, required_fields_check
from basketlake.schemas import BASE_TABLES, REPORTING_TABLES, TABLE_DDL, TABLE_KEYS
from basketlake.session import output_root
from basketlake.sources.csv import read_csv, write_csv
from basketlake.sources.tables import TableStore, open_tables

# Base table behind each staged CSV dataset (the feed's file name up to its first '.').
STAGED_DATASETS = {"users": "users_table", "products": "products_table", "carts": "carts_table"}


class RefreshRefused(RuntimeError):
    """A refresh found violations and kept (some) previous tables; ``report`` says which."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


# Order in which reporting tables are stored. The later columns split a buyer with very many lines.
STORED_ORDER = {"user_transactions": ["user_id", "cart_id", "product_id"], "user_summaries": ["user_id"],
                "cart_details": ["cart_id", "product_id"]}


def built_tables(spark: SparkSession, location: str, names, store=None) -> tuple[T.ShopTables, dict[str, DataFrame]]:
    """Build the named tables once each (counted feeds too), staged in ``store`` or as scratch tables."""
    shop = T.ShopTables(spark, location)
    shop.materialize_feeds()
    return shop, build_into(shop, names, store)


def build_into(shop: T.ShopTables, names, store=None) -> dict[str, DataFrame]:
    if store is None:
        return shop.materialize(names)
    return shop.materialize(names, lambda df, table: store.stage(df, table, STORED_ORDER.get(table, ())))


def _check_counts(df: DataFrame, table: str) -> tuple[int, int, int]:
    """(rows, rows over a length or money limit, key violations) of one table, which is read once."""
    key = TABLE_KEYS[table]
    per_key = df.groupBy(*key).agg(F.count("*").alias("_rows"), limit_violation_rows(df).alias("_long"))
    row = per_key.agg(F.sum("_rows").alias("rows"), F.sum("_long").alias("long"),
                      F.count_if((F.col("_rows") > 1) | null_key(key)).alias("keys")).first()
    return row["rows"] or 0, row["long"] or 0, row["keys"]


# ---------------------------------------------------------------- CSV staging

def stage_clean_csv(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Write the three base tables as header CSV under ``<target>/clean_data/<dataset>/``.

    Returns one row per dataset: dataset, path and rows written (counted
    while writing, so a record spanning lines counts once).
    """
    _, built = built_tables(spark, location, BASE_TABLES)
    report = []
    for dataset, table in STAGED_DATASETS.items():
        path = f"{target.rstrip('/')}/clean_data/{dataset}"
        observed = Observation(f"staged_{dataset}")
        write_csv(built[table].observe(observed, F.count(F.lit(1)).alias("rows")), path)
        report.append((dataset, path, int(observed.get["rows"])))
    return spark.createDataFrame(report, "dataset string, path string, rows bigint")


def read_staged(spark: SparkSession, staged_root: str, dataset: str) -> DataFrame:
    """Read one staged dataset with its table's declared types."""
    table = STAGED_DATASETS[dataset]
    return read_csv(spark, f"{staged_root.rstrip('/')}/clean_data/{dataset}", TABLE_DDL[table])


def load_staged_csv(spark: SparkSession, staged_root: str, target: str,
                    raise_on_failure: bool = True) -> DataFrame:
    """Read the staged CSV datasets, check each key, and replace the base tables that pass.

    A table whose key check fails keeps its previous contents.
    """
    report, store = [], open_tables(spark, target)
    for dataset, table in STAGED_DATASETS.items():
        loaded = store.stage(read_staged(spark, staged_root, dataset), table)
        violations = key_violations(loaded, TABLE_KEYS[table]).count()
        report.append((table, loaded.count(), violations, violations == 0))
    store.publish([r[0] for r in report if r[3]])
    out = spark.createDataFrame(report, "table_name string, rows_read bigint, key_violations bigint, "
                                        "loaded boolean")
    failed = [r[0] for r in report if not r[3]]
    if failed and raise_on_failure:
        raise RefreshRefused(f"key check failed for {failed}; previous contents kept", out)
    return out


# ---------------------------------------------------------------- reporting tables

def refresh_reporting_tables(spark: SparkSession, location: str, target: str,
                             raise_on_failure: bool = True) -> DataFrame:
    """Rebuild the five reporting tables, replacing those that pass their checks together."""
    store = open_tables(spark, target)
    _, built = built_tables(spark, location, REPORTING_TABLES, store)
    report = []
    for table in REPORTING_TABLES:
        rows, long_rows, keys = _check_counts(built[table], table)
        report.append((table, rows, long_rows, keys, long_rows == 0 and keys == 0))
    store.publish([r[0] for r in report if r[4]])
    out = spark.createDataFrame(report, "table_name string, rows bigint, length_violations bigint, "
                                        "key_violations bigint, replaced boolean")
    failed = [r[0] for r in report if not r[4]]
    if failed and raise_on_failure:
        raise RefreshRefused(f"checks failed for {failed}; previous contents kept", out)
    return out


# ---------------------------------------------------------------- full refresh

# Where the required-field counts of each feed are charged.
REQUIRED_FIELD_TABLE = {"users": "users_table", "products": "products_table", "carts": "carts_table"}
ALL_TABLES = BASE_TABLES + REPORTING_TABLES


def table_violations(shop: T.ShopTables, built: dict[str, DataFrame]) -> list[tuple[str, int, int]]:
    """(table, rows, violations) of all eight tables: keys, limits of the reporting tables, required feed fields.

    Fields that a feed lacks are charged to the base table built from it.
    """
    missing = (required_fields_check(shop.users_feed, shop.products_feed, shop.carts_feed)
               .groupBy("feed").agg(F.sum("missing").alias("missing")).collect())
    missing_by_table = {REQUIRED_FIELD_TABLE[r["feed"]]: int(r["missing"]) for r in missing}
    counts = []
    for table in ALL_TABLES:
        rows, long_rows, keys = _check_counts(built[table], table)
        if table in BASE_TABLES:
            long_rows = 0  # base tables are checked like a load: keys and required fields only
        counts.append((table, rows, long_rows + keys + missing_by_table.get(table, 0)))
    return counts


def full_refresh(spark: SparkSession, location: str, target: str, raise_on_failure: bool = True) -> DataFrame:
    """Rebuild all eight tables from the landed feeds at ``location`` into ``target``.

    All tables are built and checked before any of them shows. Only when no table has a violation are they
    published, all in one step; otherwise every target table keeps its previous contents, as it does when
    the run stops at any point before.
    """
    store = open_tables(spark, target)
    shop, built = built_tables(spark, location, ALL_TABLES, store)
    counts = table_violations(shop, built)
    ok = all(violations == 0 for _, _, violations in counts)
    if ok:
        store.publish(ALL_TABLES)
    else:
        store.discard()
    out = spark.createDataFrame([(*row, ok) for row in counts],
                                "table_name string, rows bigint, violations bigint, written boolean")
    if not ok and raise_on_failure:
        raise RefreshRefused("checks failed; no table was replaced", out)
    return out


def write_base_table(spark: SparkSession, location: str, table: str, target: str, raise_on_failure: bool = True) -> DataFrame:
    """Build one base table and replace the stored one, unless its key is NULL or repeated; returns its rows."""
    store = open_tables(spark, target)
    rows = store.stage(T.ShopTables(spark, location).table(table), table)
    if key_violations(rows, TABLE_KEYS[table]).isEmpty():
        store.publish([table])
    elif raise_on_failure:
        raise RefreshRefused(f"the key of {table} is NULL or repeated; previous contents kept", rows)
    return rows


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same multiset of rows (distributed comparison)."""
    return row_changes(a, b).isEmpty()


def verify_target(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Compare every target table with a clean build from the feeds.

    One row per table: rows in the target (NULL when absent) and whether the
    target equals the clean build; an absent table counts as consistent only
    when a clean run would not have written it. Only tables that the target has are built for this.
    """
    store, rows = TableStore(spark, target), []
    present = [table for table in ALL_TABLES if store.has(table)]
    built = built_tables(spark, location, present)[1] if present else {}
    for table in ALL_TABLES:
        if table in present:
            stored = store.scan(table)
            rows.append((table, stored.count(), same_rows(stored, built[table])))
        else:
            rows.append((table, None, None))
    return spark.createDataFrame(rows, "table_name string, rows bigint, matches_clean_build boolean")


def refresh_after_stop(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Rerun the full refresh on a target where a run stopped part-way through writing.

    Returns the rerun's report joined with a check of every target table
    against a clean build; when the rerun wrote, every table must match.
    """
    report = full_refresh(spark, location, target, raise_on_failure=False)
    verified = verify_target(spark, location, target)
    return report.join(verified.withColumnRenamed("rows", "stored_rows"), "table_name").select(
        "table_name", "rows", "violations", "written", "stored_rows", "matches_clean_build")


# ---------------------------------------------------------------- jobs

def users_table_job(spark: SparkSession, location: str) -> DataFrame:
    return write_base_table(spark, location, "users_table", output_root(spark, "shop"), raise_on_failure=False)


def products_table_job(spark: SparkSession, location: str) -> DataFrame:
    return write_base_table(spark, location, "products_table", output_root(spark, "shop"), raise_on_failure=False)


def carts_table_job(spark: SparkSession, location: str) -> DataFrame:
    return write_base_table(spark, location, "carts_table", output_root(spark, "shop"), raise_on_failure=False)


def stage_clean_csv_job(spark: SparkSession, location: str) -> DataFrame:
    return stage_clean_csv(spark, location, output_root(spark, "staging"))


def load_staged_csv_job(spark: SparkSession, location: str) -> DataFrame:
    """Stage the base tables from the feeds, then load them back into the base tables."""
    staged_root = output_root(spark, "staging")
    stage_clean_csv(spark, location, staged_root)
    return load_staged_csv(spark, staged_root, output_root(spark, "base"), raise_on_failure=False)


def csv_round_trip_job(spark: SparkSession, location: str) -> DataFrame:
    """The user dimension written as staged CSV and read back with its types."""
    staged_root = output_root(spark, "round-trip")
    users = built_tables(spark, location, ["users_table"])[1]["users_table"]
    write_csv(users, f"{staged_root}/clean_data/users")
    return read_staged(spark, staged_root, "users")


def refresh_reporting_tables_job(spark: SparkSession, location: str) -> DataFrame:
    return refresh_reporting_tables(spark, location, output_root(spark, "reporting"),
                                    raise_on_failure=False)


def full_refresh_job(spark: SparkSession, location: str) -> DataFrame:
    return full_refresh(spark, location, output_root(spark, "shop"), raise_on_failure=False)


def refresh_after_stop_job(spark: SparkSession, location: str) -> DataFrame:
    return refresh_after_stop(spark, location, output_root(spark, "shop"))
