"""Which rows differ between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows only one version has, counted as ``removed`` and ``added`` for each value of ``keys`` that has any.

    Equal rows are matched one to one, and NULL equals NULL. Rows are compared by 128 bits of hashes, so whole
    rows are never sent. Without ``keys`` there is one row, or none when the versions are equal.
    """
    def hashed(rows: DataFrame, count: int) -> DataFrame:
        values = [F.col(field.name).cast(field.dataType) for field in before.schema]
        # A hash passes over NULLs, so where they stand is hashed too.
        nulls = F.concat(*[F.when(value.isNull(), "1").otherwise("0") for value in values])
        return rows.select(*keys, F.xxhash64(F.lit(1), nulls, *values).alias("_one"), F.xxhash64(F.lit(2), nulls, *values).alias("_two"),
                           F.lit(count).alias("_count"))

    found = (hashed(before, -1).unionByName(hashed(after, 1)).groupBy(*keys, "_one", "_two").agg(F.sum("_count").alias("_count"))
             .filter("_count != 0"))
    return (found.groupBy(*keys).agg(F.coalesce(F.sum(F.greatest(-F.col("_count"), F.lit(0))), F.lit(0)).alias("removed"),
                                     F.coalesce(F.sum(F.greatest("_count", F.lit(0))), F.lit(0)).alias("added"))
            .filter("removed + added > 0"))
