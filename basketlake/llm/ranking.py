"""Order a large table without gathering it in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit_hash(seed: int, *columns: str | Column) -> Column:
    """A value in [0, 1) drawn from the columns by hashing: the same for the same row in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2 ** 53))


def running_total(rows: DataFrame, group: str, unit: str, ties: list[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the group's rows up to and including this one.

    Rows are taken in ascending order of ``unit`` (a double in [0, 1)), then of ``ties``. ``group`` must
    not be null. The range [0, 1) is cut into about as many slices as the square root of the row count, so
    both a slice of a group that holds most rows and the list of a group's slices stay small: each slice is
    summed first, slices before it give its start, and only a slice's own rows are ordered in one task.
    ``rows`` is read twice, so it should be stored and not recomputed.
    """
    slices = math.isqrt(rows.count()) + 1
    sliced = rows.withColumn("_slice", F.floor(F.col(unit) * slices))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
              .select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_slice").orderBy(unit, *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sliced.join(starts, [group, "_slice"])
            .withColumn(name, F.col("_start") + F.sum(value).over(within))
            .drop("_slice", "_start"))
