"""Reject documents that repeat themselves, by a suffix array over their words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.words import flat_lists, slices_of, word_hashes

WINDOW = 8
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
SLICE_WORDS = 400_000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]


def paired(first: np.ndarray, step: int) -> np.ndarray:
    """Hashes of twice as many words, from hashes of ``step`` words (past the end: of nothing)."""
    second = np.zeros_like(first)
    second[:max(len(first) - step, 0)] = first[step:]
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(0x7F4A7C15F39CC060))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def repeats(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of 8 or more words start that occur twice or more in their document, and how long they are.

    ``words`` holds the word hashes of many documents end to end, ``owner`` the number of each word's
    document. Suffixes whose first 8 words occur once can't start a repeat, so the suffix array is built
    of the others only: they are sorted by ever twice as many words until no two agree. The longest
    common prefixes of neighbours in it bound the intervals of suffixes that share a maximal repeated
    string; the deepest interval around a suffix is the longest repeat that starts there.
    """
    size = len(words)
    single = words.view(np.uint64) ^ (owner.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    short = [single, paired(single, 1)]
    short.append(paired(short[1], 2))
    window = paired(short[2], 4)
    room = np.searchsorted(owner, np.arange(owner[-1] + 1), side="right")[owner] - np.arange(size)
    full = np.flatnonzero(room >= WINDOW)
    ordered = np.sort(window[full])
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(again, window[full]), len(again) - 1)
    starts = full[again[place] == window[full]]
    # What follows a repeated string decides the order too, so the positions 8 words on are ranked as well.
    members = np.union1d(starts, starts + WINDOW)
    members = members[members < size]
    columns = [np.where(room[members] > k, single[np.minimum(members + k, size - 1)], np.uint64(0))
               for k in range(WINDOW)]
    order = np.lexsort(columns[::-1])
    differs = np.zeros(len(members), bool)
    for column in columns:
        differs[1:] |= column[order][1:] != column[order][:-1]
    ranks = np.zeros(size, np.int64)
    ranks[members[order]] = np.cumsum(differs) + 1
    levels, step, agreeing = [ranks], WINDOW, starts
    while True:
        counts = np.bincount(ranks[members])
        agreeing = agreeing[counts[ranks[agreeing]] > 1]
        if not len(agreeing):
            break
        behind = np.zeros(size, np.int64)
        inside = agreeing[agreeing + step < size]
        behind[inside] = ranks[inside + step]
        _, doubled = np.unique(ranks[members] * (size + 1) + behind[members], return_inverse=True)
        ranks = np.zeros(size, np.int64)
        ranks[members] = doubled + 1
        levels.append(ranks)
        step *= 2
    order = starts[np.argsort(ranks[starts])]
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level, length in [(levels[i], WINDOW << i) for i in reversed(range(len(levels)))] + [
            (short[2], 4), (short[1], 2), (short[0], 1)]:
        inside = np.flatnonzero((room[np.minimum(left, size - 1)] >= length) & (left < size)
                                & (room[np.minimum(right, size - 1)] >= length) & (right < size))
        same = inside[level[left[inside]] == level[right[inside]]]
        for x in (common, left, right):
            x[same] += length
    longest = np.zeros(size, np.int64)
    np.maximum.at(longest, order[:-1], common)
    np.maximum.at(longest, order[1:], common)
    return starts, longest[starts]


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the spans."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def repetition(column: pa.Array, shortest: int) -> pa.StructArray:
    """Per row of word hashes: words in recurring windows, words in repeated strings, longest repeat."""
    words, starts = flat_lists(column)
    found = np.zeros((3, len(column)), np.int64)
    for first, last in slices_of(starts, SLICE_WORDS):
        at = starts[first:last + 1] - starts[first]
        part = words[starts[first]:starts[last]]
        if not len(part):
            continue
        owner = np.repeat(np.arange(last - first), np.diff(at))
        where, length = repeats(part, owner)
        in_windows = covered(where, np.full(len(where), WINDOW), len(part))
        long = length >= shortest
        in_repeats = covered(where[long], length[long], len(part))
        found[0, first:last] = np.bincount(owner[in_windows], minlength=last - first)
        found[1, first:last] = np.bincount(owner[in_repeats], minlength=last - first)
        np.maximum.at(found[2], first + owner[where[long]], length[long])
    return pa.StructArray.from_arrays([pa.array(x) for x in found],
                                      ["n_repeat_words", "repeated_words", "longest_repeat"])


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.size(lines) - F.size(F.array_distinct(lines))


def measure_quality(docs: DataFrame, shortest: int = 12, max_covered: float = 0.25,
                    max_repeat: int = 150) -> DataFrame:
    """Add the quality measures of each text and the verdict ``kept`` to the documents.

    The base rule fails texts of fewer than 20 words and those with over 30% of their words in 8-word
    windows that occur more than once. Of the rest, a text is kept if strings of at least ``shortest``
    words that it repeats cover at most ``max_covered`` of its words, counting overlaps once, and the
    longest of them has at most ``max_repeat`` words. A null or empty text has no words and fails. Rows
    are judged one by one, so repeated rows and null ids need no care; all other columns stay.
    """
    found = F.arrow_udf(lambda hashes: repetition(hashes, shortest),
                        "n_repeat_words long, repeated_words long, longest_repeat long")
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "_hashes": word_hashes(text)}).withColumn("n_words", F.size("_hashes").cast("long"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    clean = (F.col("repeated_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return (rows.withColumn("_found", found("_hashes")).select(*docs.columns, *MEASURES, "_found.*")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & clean))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with the columns they came with.

    The measures are made on a renamed copy, so a column of the input may bear the name of a measure.
    """
    names = docs.columns
    plain = docs.toDF(*[f"_{i}" for i in range(len(names))]).withColumnRenamed(f"_{names.index('text')}", "text")
    kept = measure_quality(plain).filter("kept").select(*plain.columns)
    return kept.toDF(*names)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return measure_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "repeated_words", "longest_repeat")
