"""Differences between two versions of a table, against counting rows by hand."""

import random
from collections import Counter

from basketlake.operators.changes import row_changes


def test_changes_match_one_to_one_with_nulls(spark):
    rng = random.Random(5)
    before, after = ([(rng.choice([None, 1, 2]), rng.choice([None, "a", "b"]), rng.choice([None, "a", "b"])) for _ in range(n)]
                     for n in (40, 60))
    ddl = "id long, a string, b string"
    old, new = spark.createDataFrame(before, ddl), spark.createDataFrame(after, ddl)
    removed, added = Counter(before) - Counter(after), Counter(after) - Counter(before)
    expected = {i: (sum(n for row, n in removed.items() if row[0] == i), sum(n for row, n in added.items() if row[0] == i))
                for i in {row[0] for row in (removed + added)}}
    assert {row.id: (row.removed, row.added) for row in row_changes(old, new, ["id"]).collect()} == expected
    assert tuple(row_changes(old, new).first()) == (removed.total(), added.total())
    assert row_changes(old, old.orderBy("a")).isEmpty() and row_changes(old.limit(0), old.limit(0)).isEmpty()


def test_whole_rows_are_not_sent(spark):
    rows = spark.createDataFrame([(i, "some long text " * 50) for i in range(3)], "id long, story string")
    row_changes(rows, rows.filter("id > 0")).collect()
    sent = [line for line in row_changes(rows, rows)._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate" in line]
    assert sent and not any("story" in line for line in sent)
