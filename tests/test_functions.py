"""Scalar functions and nested-data operators on small hand-built rows, odd ones included."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from basketlake.functions.money import mean_round_half_up, mean_round_twice
from basketlake.functions.text import strip_whitespace, thumbnail_category, thumbnail_malformed
from basketlake.operators.nested import flatten_structs, unwrap_envelope


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    rows = [("\t Phone X\u3000\n",), ("\u2028inner  space\u2009",), ("",), (None,), ("\u200bzero",)]
    got = [r.s for r in spark.createDataFrame(rows, "t string").select(strip_whitespace("t").alias("s")).collect()]
    # U+200B (zero width space) is not white space and stays.
    assert got == ["Phone X", "inner  space", "", None, "\u200bzero"]


def test_thumbnail_category_and_malformed(spark):
    rows = [("https://img.example/products/images/ kitchen /t.png",), ("a/b",), (None,),
            ("https://img.example/products/images/ /t.png",), ("https://img.example/products/images/x",)]
    got = spark.createDataFrame(rows, "t string").select(
        thumbnail_category("t").alias("c"), thumbnail_malformed("t").alias("bad")).collect()
    assert [(r.c, r.bad) for r in got] == [("kitchen", False), (None, True), (None, True), ("", True),
                                           ("x", False)]


def test_exact_means_round_half_away_from_zero(spark):
    rows = [(D("3.03"), 2), (D("-3.03"), 2), (D("11.05"), 11), (D("0.00"), 0), (D("-1.005"), 1)]
    df = spark.createDataFrame([(s, n) for s, n in rows[:4]], "s decimal(28,2), n long")
    got = df.select(mean_round_half_up(F.col("s"), F.col("n")).alias("once"),
                    mean_round_twice(F.col("s"), F.col("n")).alias("twice")).collect()
    # 3.03 / 2 = 1.515 -> 1.52 (once), 1.515 -> 1.52 (twice); negatives mirror; 11.05 / 11 = 1.004545...
    assert [(r.once, r.twice) for r in got] == [
        (D("1.52"), D("1.52")), (D("-1.52"), D("-1.52")), (D("1.00"), D("1.01")), (None, None)]


def test_unwrap_envelope_keeps_document_order(spark):
    # Made-up envelopes: an empty array, a NULL array and a repeated record.
    rows = [(0, [(1, "a"), (2, "b"), (1, "a")]), (1, []), (2, None)]
    df = spark.createDataFrame(rows, "page long, carts array<struct<id:long, name:string>>")
    got = [tuple(r) for r in unwrap_envelope(df, "carts").collect()]
    assert got == [(0, 0, 1, "a"), (0, 1, 2, "b"), (0, 2, 1, "a")]


def test_flatten_structs(spark):
    rows = [(1, ("x", ("y", 2)), [1, 2]), (2, None, None)]
    df = spark.createDataFrame(rows, "id long, a struct<s:string, b:struct<t:string, n:int>>, l array<int>")
    flat = flatten_structs(df)
    assert flat.columns == ["id", "a.s", "a.b.t", "a.b.n", "l"]
    assert [tuple(r) for r in flat.collect()] == [(1, "x", "y", 2, [1, 2]), (2, None, None, None, None)]

