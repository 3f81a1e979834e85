"""Mixing and sharding: laws that must hold for any rows, checked on small and odd tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketlake.llm.mixing import draw, mix_documents, plan_mix
from basketlake.llm.sharding import interleave_shards


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_mix_meets_targets_and_repeats_no_document_too_often(spark):
    rows = [(i, "abc"[min(i % 7, 2)] if i % 11 else None, 5 + i % 13) for i in range(1500)] + [(None, "a", 0), (3, "b", 9)]
    docs = documents(spark, rows)
    taken = (draw(docs, "size", 7).join(plan_mix(docs), ["_source", "_draw"])
             .select("source", "size", "source_size", "target", F.size("finish_times").alias("times")).collect())
    assert len(taken) == len(rows)
    words, targets = Counter(), {}
    for row in taken:
        assert row.times <= 3
        words[row.source] += row.size * row.times
        targets[row.source] = row.target
        assert row.target <= 3 * row.source_size + 1e-6
    total = sum(row[2] for row in rows)
    assert sum(targets.values()) == pytest.approx(total)
    assert sum(words.values()) <= total
    for source, target in targets.items():
        assert abs(words[source] - target) <= 60


def test_mix_keeps_columns_and_leaves_out_blank_texts(spark):
    rows = [(i, "one two three" if i % 3 else None, "x", i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {row.doc_id for row in mixed.collect()} == {i for i in range(60) if i % 3}
    assert mix_documents(docs.limit(0)).count() == 0


def test_shards_are_equal_and_match_the_mixture(spark):
    rows = [(i, "ab"[i % 4 == 0], i % 9) for i in range(1000)] + [(None, None, 1), (5, "a", 5), (5, "a", 5)]
    found = interleave_shards(documents(spark, rows), 8).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(rows)
    shards = defaultdict(list)
    for row in found:
        shards[row.shard].append(row)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for members in shards.values():
        assert sorted(row.slot for row in members) == list(range(len(members)))
        assert abs(sum(row.source == "b" for row in members) - 250 / 8) <= 2
    assert interleave_shards(documents(spark, [])).count() == 0
