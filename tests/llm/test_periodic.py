"""Periodic runs of texts against a search that compares every pair of places."""

import random

import numpy as np

from basketlake.llm.periodic import collapse_runs, runs_of


def runs_by_brute_force(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period and j - i + period >= shortest:
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def some_words(rng, most=200):
    size, kinds = rng.choice([0, 1, 11, 12, 13, 40, most]), rng.choice([1, 2, 3, 8, 50])
    words = [rng.randrange(kinds) for _ in range(size)]
    if size > 12 and rng.random() < 0.5:
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.randint(2, 9)
        for i in range(start, size):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_brute_force():
    rng = random.Random(3)
    texts = [some_words(rng) for _ in range(1500)]
    of, start, length, period = runs_of([np.array(words, np.int64) for words in texts])
    found = [[] for _ in texts]
    for row in zip(of.tolist(), start.tolist(), length.tolist(), period.tolist(), strict=True):
        found[row[0]].append(row[1:])
    assert found == [runs_by_brute_force(words) for words in texts]


def test_a_very_long_text():
    words = np.random.default_rng(1).integers(0, 3000, 250_000)
    words[50_000:] = words[50_000 + np.arange(200_000) % 4001]
    assert [x.tolist() for x in runs_of([words])] == [[0], [50_000], [200_000], [4001]]


def test_texts_are_collapsed(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "go  " * 12, "x"), (4, "go  " * 12, "x"),
            (5, "so it is " + "la li lu " * 4 + "done", "x"), (None, "a b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert found == [("1", 0, [], ""), ("2", 0, [], ""), ("3", 0, [], ""), ("4", 12, [(0, 12, 1)], "go"),
                     ("4", 12, [(0, 12, 1)], "go"), ("5", 15, [(2, 12, 3)], "so it is la li lu done"), ("None", 3, [], "a b c")]
    assert collapse_runs(docs.limit(0)).count() == 0
