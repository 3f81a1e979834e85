"""Find license notices: known phrases, and text blocks that hold nearly all words of a notice."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.session import materialize

# Phrases that name a license by themselves, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary notices of common licenses, by label.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "gpl-3.0": [
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
    ],
}

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends after a sentence or at an empty line; a single line break can stand within a notice.
BETWEEN_BLOCKS = r"(?<=[.!?])\s+|\n\s*\n"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MARK = "\x01"


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case with one space between them; only A-Z are lower-cased."""
    return F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), BETWEEN_WORDS, " "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def notice_words(spark: SparkSession, notices: Mapping[str, Sequence[str]]) -> list[tuple[str, list[str]]]:
    """(label, distinct words) of each notice, cut into words as texts are."""
    rows = [(label, notice) for label, texts in notices.items() for notice in texts]
    split = spark.createDataFrame(rows, "label string, notice string").select(
        "label", F.array_distinct(F.split(spaced_words(F.col("notice")), " ")).alias("words"))
    return [(r["label"], r["words"]) for r in split.collect()]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES,
                  threshold: float = 0.9) -> DataFrame:
    """The licenses that each text names or quotes, one row per row of ``docs`` (``doc_id``, ``text``).

    ``n_words`` counts the text's words, ``n_base`` the places where a phrase stands, ``first_word`` and
    ``last_word`` are the first and last of these places (in words, from 0; null without any), and
    ``base_labels`` the phrases' labels. ``labels`` adds those of every notice of whose distinct words a block
    (a sentence) holds at least the share ``threshold``; ``score`` is the greatest such share, 0 without any.

    The notices are found by an exact set-similarity join. All their words are counted over the whole corpus
    and ordered, rarest first. A block that reaches the threshold must hold one of a notice's rarest words
    within its own rarest ones, so blocks meet notices on those words only; pairs whose remaining words can't
    reach the threshold drop out by length and position, and the rest are compared word by word.

    Null and empty texts have no words and no labels. Repeated rows each get their own result, an empty table
    gives an empty one, and other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    known = notice_words(spark, notices)
    vocabulary = sorted({word for _, words in known for word in words})
    counts = dict(docs.select(F.explode(F.split(spaced_words(text), " ")).alias("word")).filter(F.col("word").isin(vocabulary))
                  .groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    heads = []
    for notice, (label, words) in enumerate(known):
        ranked = sorted(words, key=order.index)
        needed = math.ceil(threshold * len(words) - 1e-9)
        heads += [(word, notice, label, place, needed, ranked) for place, word in enumerate(ranked[:len(words) - needed + 1])]
    fewest = min((head[4] for head in heads), default=1)
    in_order = F.array(*[F.lit(word) for word in order]).cast("array<string>")
    openers = F.array(*[F.lit(word) for word in sorted({head[0] for head in heads})]).cast("array<string>")

    words = spaced_words(text)
    padded = F.concat(F.lit(" "), F.col("_words"), F.lit(" "))
    starts = f"(?<= )(?=(?:{'|'.join(phrases)}) )"
    parts = F.split(F.regexp_replace("_padded", starts, MARK), MARK)
    # Intersecting in this order leaves a block's words sorted, rarest first.
    blocks = F.filter(F.transform(F.split(text, BETWEEN_BLOCKS), lambda block: F.array_intersect(
        in_order, F.split(spaced_words(block), " "))), lambda block: F.size(block) >= fewest)
    rows = materialize(
        docs.select("doc_id", "text", words.alias("_words")).withColumn("_padded", padded).withColumn("_parts", parts)
        .withColumn("n_words", F.when(F.col("_words") == "", 0).otherwise(spaces(F.col("_words")) + 1).cast("long"))
        .select("doc_id", "n_words", (F.size("_parts") - 1).cast("long").alias("n_base"),
                F.when(F.size("_parts") > 1, spaces(F.col("_parts")[0]) - 1).cast("long").alias("first_word"),
                F.when(F.size("_parts") > 1, F.col("n_words") - spaces(F.element_at("_parts", -1))).cast("long").alias("last_word"),
                F.array_compact(F.array(*[F.when(F.contains(F.col("_padded"), F.lit(f" {phrase} ")), F.lit(label))
                                          for phrase, label in phrases.items()])).alias("_base"),
                F.when(F.arrays_overlap(F.split("_words", " "), openers), blocks).alias("_blocks"),
                F.monotonically_increasing_id().alias("_row")), "license-blocks")

    heads = spark.createDataFrame(heads, "word string, notice int, label string, place int, needed int, ranked array<string>")
    held, wanted = F.size("_block"), F.size("ranked")
    found = (rows.select("_row", F.explode("_blocks").alias("_block"))
             .select("_row", "_block", F.posexplode("_block").alias("_at", "word"))
             .join(heads, "word")
             .filter((held >= F.col("needed")) & (F.col("_at") <= held - F.col("needed"))
                     & (F.least(wanted - F.col("place"), held - F.col("_at")) >= F.col("needed")))
             .withColumn("share", F.size(F.array_intersect("_block", "ranked")) / wanted)
             .filter(F.col("share") * wanted >= F.col("needed"))
             .groupBy("_row").agg(F.collect_set("label").alias("_found"), F.max("share").alias("score")))
    none = F.array().cast("array<string>")
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return rows.join(found, "_row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", listed(F.col("_base")).alias("base_labels"),
        listed(F.concat("_base", F.coalesce("_found", none))).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return scan_licenses(spark.read.parquet(f"{location}/documents.parquet"))
