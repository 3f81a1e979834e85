"""Basket analytics: exact ones against reference SQL, the others against brute force and bounds."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketlake.operators.graph import connected_components
from basketlake.plans import analytics, analytics_sql, tables
from tests.support import assert_matches_sql, duck_connection, rows_of_duck

EXACT = [
    ("product_pair_counts", analytics.product_pair_counts_job, analytics_sql.PRODUCT_PAIR_COUNTS_SQL),
    ("category_pair_counts", analytics.category_pair_counts_job, analytics_sql.CATEGORY_PAIR_COUNTS_SQL),
    ("user_top_category", analytics.user_top_category_job, analytics_sql.USER_TOP_CATEGORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[q[0] for q in EXACT])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_exact_analytics_match_reference_sql(spark, request, where, name, job, sql):
    location = request.getfixturevalue(where)
    assert_matches_sql(job(spark, location), sql, location)


def _components_by_brute_force(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        for n in nodes:
            out[n] = (min(nodes), len(nodes))
    return out


def test_copurchase_components_match_union_find(spark, medium):
    _, pairs = rows_of_duck(analytics_sql.product_pairs_sql(3), medium)
    expected = _components_by_brute_force([(a, b) for a, b, _ in pairs.elements()])
    got = {r.product_id: (r.component, r.size)
           for r in analytics.product_copurchase_components_job(spark, medium).collect()}
    assert got == expected


def test_connected_components_on_a_long_chain_and_odd_edges(spark):
    # A path 1-2-...-40 (long diameter), a separate triangle, a self loop and a repeated edge.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (2, 1)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.label for r in connected_components(df).collect()}
    expected = {n: c for n, (c, _) in _components_by_brute_force([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


@pytest.mark.parametrize("path", [[1, *range(150, 1, -1)], random.Random(3).sample(range(1, 1001), 1000)],
                         ids=["descending", "shuffled"])
def test_connected_components_follow_a_path_in_any_order(spark, path):
    df = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    assert {(r.node, r.label) for r in connected_components(df).collect()} == {(n, 1) for n in path}


def test_approx_buyers_within_five_percent(spark, medium):
    con = duck_connection(medium)
    from basketlake.plans.tables_sql import with_tables
    exact = dict(con.execute(with_tables(
        "SELECT category, count(DISTINCT user_id) FROM et WHERE category IS NOT NULL GROUP BY 1")).fetchall())
    got = {r.category: r.approx_buyers for r in analytics.approx_buyers_per_category_job(spark, medium).collect()}
    assert set(got) == set(exact)
    for category, n in exact.items():
        assert abs(got[category] - n) <= 0.05 * n, (category, got[category], n)


def test_approx_quantiles_within_rank_error(spark, medium):
    con = duck_connection(medium)
    from basketlake.plans.reports_sql import FIRST_CARTS
    from basketlake.plans.tables_sql import with_tables
    totals = sorted(t for (t,) in con.execute(with_tables(
        f"SELECT total FROM {FIRST_CARTS} WHERE total IS NOT NULL")).fetchall())
    n = len(totals)
    got = {r.q: r.total for r in analytics.approx_cart_total_quantiles_job(spark, medium).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        ranks = [i + 1 for i, t in enumerate(totals) if t == value]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks), (q, value)


def test_approx_top_products_bounds(spark, medium):
    lines = tables.ShopTables(spark, medium).lines
    units = {r.product_id: r.u for r in lines.filter(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(u for u in units.values() if u is not None)
    got = {r.product_id: r.approx_units for r in analytics.approx_top_products_job(spark, medium).collect()}
    for p, u in units.items():
        if u is not None and u >= 0.01 * total:
            assert p in got
        if p in got:
            assert u >= (0.01 - 0.001) * total
            assert u - 0.001 * total <= got[p] <= u


def test_category_from_title_accuracy_and_case_invariance(spark, medium):
    result = analytics.category_from_title_job(spark, medium)
    rows = result.collect()
    assert rows and all(r.product_id % 5 == 0 for r in rows)
    accuracy = sum(r.category == r.predicted for r in rows) / len(rows)
    assert accuracy >= 0.9, accuracy
    same = spark.range(1).select(
        analytics.normalized_title(F.lit("\t Slim HEADPHONES X32\u3000")).alias("a"),
        analytics.normalized_title(F.lit("slim headphones x32")).alias("b")).first()
    assert same.a == same.b


def test_customer_segments_cover_every_buyer_once(spark, small):
    t = tables.ShopTables(spark, small)
    segments = analytics.customer_segments(t.users, t.lines, t.products, k=4)
    rows = segments.collect()
    ids = [r.user_id for r in rows]
    assert len(ids) == len(set(ids))
    buyers = t.lines.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert len(ids) == buyers
    assert {r.segment for r in rows} <= set(range(4))
