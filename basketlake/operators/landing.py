"""Reduce landed feed rows to the raw zone as it stands.

A feed page may be stored several times: again by a later fetch (a rerun),
or twice by the same fetch (a repeated write, whose rows are exact copies).
The rows that count are those of each page's latest landing -- greatest
``fetched_at``, then greatest ``fetch_id`` -- with exact copies once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.ordering import first_listing


def current_rows(feed: DataFrame, first_by: str | None = None) -> DataFrame:
    """The counted rows of a landed feed: latest landing per page, copies once.

    The feed is scanned once and dealt out once by ``page``. A page holds a
    few dozen records and is landed a few times, so no page is ever a hot key.
    Sorted by landing (latest first) and position, the first row of a page
    names its latest landing, and copies of a row follow it directly. Files,
    streamed micro-batches and rows built in memory take the same plan.

    With ``first_by``, only the first counted row (document order) of each
    value of that column is kept.
    """
    landings = Window.partitionBy("page").orderBy(F.desc("fetched_at"), F.desc("fetch_id"), "pos")
    row = F.struct("fetch_id", "pos")
    counted = (feed.withColumn("_latest", F.first("fetch_id").over(landings))
               .withColumn("_before", F.lag(row).over(landings))
               .filter(F.col("fetch_id").eqNullSafe(F.col("_latest")) & ~row.eqNullSafe(F.col("_before")))
               .select(*feed.columns))
    return first_listing(counted, first_by) if first_by else counted
