"""Ordered deduplication: keep the first row per key in an explicit order.

"First" has no meaning in an unordered table, so callers name the order
(for feeds: source rank, page, position, line position). The choice is made
by a ``min_by`` aggregate, which combines map-side: a key that holds a third
of all rows is reduced to one candidate per map task before the shuffle,
instead of sending every row of that key to one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key (NULL is a key): the whole row that sorts first by ``order``.

    The kept row is taken whole; its NULLs are never filled from later rows.
    Output columns are ``keys`` followed by ``values`` (default: every other
    column except the order columns).
    """
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    chosen = F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    return (df.groupBy(*keys).agg(chosen)
            .select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values]))


def later_listings(narrow: DataFrame, key: str, order: Sequence[str] = ("page", "pos")) -> DataFrame:
    """Order values of every listing of a repeated key except its first.

    ``narrow`` holds ``key`` and the ``order`` columns, which identify a row.
    A narrow aggregate finds the repeated keys (nearly all keys are listed
    once); only their listings are joined back.
    """
    order = list(order)
    repeated = (narrow.groupBy(key).agg(F.count("*").alias("_n"), F.min(F.struct(*order)).alias("_first"))
                .filter(F.col("_n") > 1).select(F.col(key).alias("_key"), "_first"))
    return (narrow.join(repeated, F.col(key).eqNullSafe(F.col("_key")))
            .filter(F.struct(*order) != F.col("_first"))
            .select(*order))


def first_listing(df: DataFrame, key: str, order: Sequence[str] = ("page", "pos")) -> DataFrame:
    """First row per key in document order, keeping every column (order columns included).

    ``order`` must identify a row (as (page, pos) does for counted feed rows).
    Keys listed once -- nearly all of them -- pass straight through: the later
    listings of repeated keys are found on the key and order columns alone and
    removed by an anti-join (broadcast when adaptive execution measures the
    list small), so whole rows are never shuffled.
    """
    order = list(order)
    later = later_listings(df.select(key, *order), key, order)
    return df.join(later, order, "left_anti").select(*df.columns)
