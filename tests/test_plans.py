"""Plan properties: no Python in the hot path, pruned scans, results independent of partitioning."""

import contextlib
import io

import pytest

from basketlake.plans import audits, quarantine, reports, tables
from tests.support import rows_of_spark



def users_table(spark, location):
    return tables.ShopTables(spark, location).users


def products_table(spark, location):
    return tables.ShopTables(spark, location).products


def carts_table(spark, location):
    return tables.ShopTables(spark, location).lines


JOBS = [users_table, products_table, carts_table,
        tables.user_transactions_job, tables.enriched_transactions_job, tables.user_summaries_job,
        tables.category_sales_summary_job, reports.purchaser_spend_job,
        reports.category_revenue_ranking_job, reports.total_sales_job, audits.dedup_conflicts_job]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, small, job):
    text = plan_text(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_cart_line_scan_reads_only_needed_columns(spark, small):
    text = plan_text(tables.ShopTables(spark, small).lines)
    schemas = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas
    wide = [s for s in schemas if "products" in s]
    assert wide and all("discountedTotal" not in s for s in wide)
    assert all("discountPercentage" not in s for s in wide)


def test_cart_lines_take_one_scan_and_one_shuffle(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_text(tables.ShopTables(spark, small).lines).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert tree.count("Scan parquet") == 1 and tree.count("Exchange") == 1


@pytest.mark.parametrize("job", [users_table, tables.user_summaries_job,
                                 reports.purchaser_spend_job, products_table])
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(rows_of_spark(job(spark, odd)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_products_are_derived_after_the_choice(spark, odd):
    """Thumbnails are only split for the lines that are taken for a product."""
    plan = tables.ShopTables(spark, odd).products._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate", 1)
    assert "split(" in above and "split(" not in below


def test_cart_lines_are_judged_without_lambda_functions(spark, odd):
    """Lambda functions are evaluated outside generated code, which is slow over every line."""
    carts = quarantine.landed_until(spark, odd)["carts"]
    assert "exists(" not in quarantine.judged("carts", carts)._jdf.queryExecution().optimizedPlan().toString()
