"""Quality rules, near-duplicates, surrogates and sketches against brute force on small texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlake.llm import dedup
from basketlake.llm.dedup import (SAMPLES, alike_pairs, band_hashes, keep_one_of_each, near_duplicate_classes, shingle_weights,
                                  similarity)
from basketlake.llm.fingerprints import count_differences, edited_fingerprints, fingerprint, paragraph_digests, with_next_text
from basketlake.llm.privacy import replace_private
from basketlake.llm.quality import keep_good_documents, repetition
from basketlake.llm.words import word_hashes


def repeats_by_brute_force(words, shortest):
    windows, spans, longest = set(), set(), 0
    for i in range(len(words)):
        most = 0
        for j in range(len(words)):
            same = 0
            while i != j and max(i, j) + same < len(words) and words[i + same] == words[j + same]:
                same += 1
            most = max(most, same)
        if most >= 8:
            windows.update(range(i, i + 8))
        if most >= shortest:
            spans.update(range(i, i + most))
            longest = max(longest, most)
    return len(windows), len(spans), longest


def test_repeats_match_brute_force():
    rng = random.Random(4)
    rows = []
    for _ in range(150):
        words = [rng.randint(0, rng.choice([1, 3, 30])) for _ in range(rng.choice([0, 1, 8, 20, 60]))]
        rows.append(words + words[rng.randint(0, len(words)):] + words[:10])
    found = repetition(pa.array(rows, pa.list_(pa.int64())), 12).to_pylist()
    assert [tuple(row.values()) for row in found] == [repeats_by_brute_force(row, 12) for row in rows]


def text_of(rng, size):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(size))


def test_quality_rules_drop_short_and_repeating_texts(spark):
    rng = random.Random(1)
    clean, part = text_of(rng, 100), text_of(rng, 40)
    texts = [clean, f"{part} {part}", "too short", None, "", clean + " " + " ".join(clean.split()[:9])]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, n_words int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {0, 5}


def test_samples_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(5)
    left = rng.integers(-2**60, 2**60, (300, 200))
    right = left.copy()
    right[:, ::40] = 7
    rarity = np.ones(1 << 16, np.float32)
    arrays = [pa.array(side.tolist(), pa.list_(pa.int64())) for side in (left, right)]
    alike = np.array(similarity(*arrays, rarity))
    bands = [np.array(band_hashes(side, rarity).to_pylist()) for side in arrays]
    agreeing = (bands[0] == bands[1])[:, :SAMPLES // 3].mean()
    assert abs(agreeing - (alike ** 3).mean()) < 0.04


def test_near_duplicates_share_a_class_and_one_stays(spark):
    rng = random.Random(2)
    base, other = text_of(rng, 200).split(), text_of(rng, 200)
    rows = [(10, " ".join(base)), (11, " ".join(base)), (12, " ".join([*base[:90], "changed", *base[91:]])),
            (13, " ".join(base[:100]) + " " + text_of(rng, 100)), (14, other), (15, None), (16, ""), (17, " \n"),
            (18, "two words"), (19, "two words"), (14, other), (None, text_of(rng, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {row.doc_id: row.class_id for row in near_duplicate_classes(docs).collect()}
    assert classes == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 16, 17: 17, 18: 18, 19: 18, None: None}
    kept = sorted(row.doc_id or 0 for row in keep_one_of_each(docs).collect())
    assert kept == [0, 10, 13, 14, 15, 16, 17, 18]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("edits", [4, 8])
def test_links_within_a_template_group_match_brute_force(spark, monkeypatch, edits):
    # Texts of one template are 0.5 to 0.65 alike; each has one close copy. Few pairs should be compared to find them.
    rng = random.Random(edits)
    template, rows = text_of(rng, 240).split(), []
    for i in range(0, 300, 2):
        words = list(template)
        for place in rng.sample(range(5, 230), edits):
            words[place] = text_of(rng, 1)
        copy = list(words)
        for place in rng.sample(range(5, 230), rng.randint(1, 4)):
            copy[place] = text_of(rng, 1)
        rows += [(i, " ".join(words)), (i + 1, " ".join(copy))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    compared = []

    def counting(pairs, *args):
        compared.append(pairs.count())
        return alike_pairs(pairs, *args)

    monkeypatch.setattr(dedup, "alike_pairs", counting)
    classes = {row.doc_id: row.class_id for row in near_duplicate_classes(docs).collect()}
    hashes = dict(docs.select("doc_id", word_hashes(F.col("text"))).collect())
    pairs = [(i, j) for i in range(300) for j in range(i)]
    sides = [pa.array([hashes[pair[side]] for pair in pairs], pa.list_(pa.int64())) for side in (0, 1)]
    alike = np.array(similarity(*sides, shingle_weights(docs))) >= 0.8
    links = [pair for pair, linked in zip(pairs, alike, strict=True) if linked]
    assert len(links) > 100
    assert sum(classes[i] == classes[j] for i, j in links) >= 0.95 * len(links)
    least = list(range(300))
    for i, j in links:
        low, high = sorted((least[i], least[j]))
        least = [low if x == high else x for x in least]
    assert all(least[i] == least[classes[i]] for i in range(300))  # no class joins texts without links
    assert sum(compared) < 30 * 300


def test_columns_with_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, 6, 7, 8), (2, "a b c", 5, 6, 7, 8)],
                                 "doc_id long, text string, _id int, _text int, _key int, _row int")
    assert [tuple(row) for row in keep_one_of_each(docs).collect()] == [(1, "a b c", 5, 6, 7, 8)]


def test_surrogates_are_consistent_distinct_and_keep_the_format(spark):
    # Addresses, numbers and names are made up for the test.
    texts = ["from ann.34@mail7.example.com or ANN.34@MAIL7.EXAMPLE.COM", "call +1 (017) 555-7713, +10175557713",
             "card 4111 1111 1111 1111 at 129.38.82.176", "Mrs. Anna Smith met Mr. Smith", "in 2024 nothing", None, ""]
    texts += [f"{a}@{b}.example" for a in "abcdef" for b in "klmn"]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = [row.text for row in replace_private(docs).orderBy("doc_id").collect()]
    first, second = found[0].removeprefix("from ").split(" or ")
    assert first != "ann.34@mail7.example.com" and first.upper() == second
    spaced, plain = found[1].removeprefix("call ").split(", ")
    assert "".join(c for c in spaced if c.isdigit()) == plain[1:] and "555-7713" not in found[1]
    assert "4111" not in found[2] and "129.38.82.176" not in found[2] and len(found[2].split()) == 7
    assert "Smith" not in found[3] and found[3].split()[2] == found[3].split()[5] and found[3].startswith("Mrs. ")
    assert found[4:7] == texts[4:7]
    assert len(set(found[7:])) == 24 and not set(found[7:]) & set(texts)


def test_people_of_one_surname_keep_it_and_names_do_not_run_out(spark):
    # Names are made up for the test.
    people = [f"Mr. {a}{b} Smith" for a in "ABCDEFGH" for b in ("al", "en", "ir", "os", "um")]
    texts = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(["Mr. Smith", "Mrs. Smith", *people])],
                                  "doc_id long, text string")
    letters = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "qwxyzjkcvu")
    many = spark.range(70_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Herr Q"), letters).alias("text"))
    found = {row.doc_id: row.text for row in replace_private(texts.unionByName(many)).collect()}
    smiths = [found[-1 - i] for i in range(len(people) + 2)]
    assert len({text.split()[-1] for text in smiths}) == 1 and "Smith" not in smiths[0]
    assert len(set(smiths)) == len(smiths)
    assert len({found[i] for i in range(70_000)}) == 70_000


def test_sketches_count_the_paragraphs_that_differ(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        left = [str(rng.randint(0, 60)) for _ in range(rng.choice([1, 3, 30, 200]))]
        right = [x for x in left if rng.random() < 0.7] + [str(rng.randint(0, 90)) for _ in range(i % 5)]
        rows.append((i, "\n".join(left), "\n".join(right)))
    docs = spark.createDataFrame(rows, "id long, a string, b string")
    pairs = docs.select("id", paragraph_digests(F.col("a")).alias("left"), paragraph_digests(F.col("b")).alias("right"))
    found = {row.id: row.differing for row in count_differences(pairs, ["id"]).collect()}
    for i, left, right in rows:
        assert found.get(i, 0) == len(set(left.split("\n")) ^ set(right.split("\n")))
    same = docs.limit(1).select(*[fingerprint(paragraph_digests(F.lit(text))) for text in ("x\ny", "x\ny", "x\nz")]).first()
    assert same[0] == same[1] != same[2]


def test_lines_are_cut_into_short_pieces(spark):
    rng = random.Random(6)
    sentences = [f"{text_of(rng, 20)}." for _ in range(30)]
    texts = [" ".join(sentences), " ".join(sentences[:15] + sentences[:10]), "a" * 300_000, "\n\n", "", None]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id long, text string")
    found = {row.id: row.digests for row in docs.select("id", paragraph_digests(F.col("text")).alias("digests")).collect()}
    assert len(found[0]) > 150 and len(set(found[0]) & set(found[1])) >= 75
    assert [len(found[i]) for i in range(2, 6)] == [1, 1, 1, 1] and found[3] == found[4] == found[5]


def test_short_texts_share_pieces_with_their_edited_version(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(200):
        half = text_of(rng, 12)
        rows.append((f"{half} {text_of(rng, 12)}", f"{half} {text_of(rng, 12)}"))
    docs = spark.createDataFrame(rows, "a string, b string")
    shared = docs.select(F.size(F.array_intersect(paragraph_digests(F.col("a")), paragraph_digests(F.col("b")))).alias("n"))
    assert min(row.n for row in shared.collect()) > 0


def test_next_text_goes_down_the_ids_and_around(spark):
    ids = [3, 900, 17, 18, 19, 250, 5000, -4]
    docs = spark.createDataFrame([(i, f"t{i}" if i != 18 else None) for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    texts = {row.doc_id: row.next_text for row in with_next_text(docs).collect()}
    assert texts == {i: f"t{after}" if after != 18 else None for i, after in zip(order, order[1:] + order[:1])}


def test_sketches_are_compared_within_their_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "a c")], "id long, a string, b string")
    pairs = docs.select("id", paragraph_digests(F.col("a")).alias("left"), paragraph_digests(F.col("b")).alias("right"))
    assert "Exchange" not in count_differences(pairs, ["id"])._jdf.queryExecution().executedPlan().toString()


def test_edited_texts_match_brute_force(spark, scratch_dir):
    rng = random.Random(9)
    texts = {i: text_of(rng, rng.choice([1, 12, 90])) for i in range(1, 30)} | {30: None, 31: "", 32: "same text", 33: "same text"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    order = sorted(texts, reverse=True)
    versions = []
    for i, after in zip(order, order[1:] + order[:1]):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        versions.append((i, own, own[:len(own) - half] + following[:half], following))
    digests = spark.createDataFrame(versions, "doc_id long, own string, edited string, next string").select(
        "doc_id", "edited", *[paragraph_digests(F.col(c)).alias(f"{c}_digests") for c in ("own", "edited", "next")]).collect()
    found = {row.doc_id: row for row in edited_fingerprints(spark, scratch_dir).collect()}
    assert len(found) == len(texts) and found[32].fingerprint == found[33].fingerprint
    for row in digests:
        own, edited, after = set(row.own_digests), set(row.edited_digests), set(row.next_digests)
        assert found[row.doc_id].edited_sha256 == hashlib.sha256(row.edited.encode()).hexdigest()
        assert found[row.doc_id].near_edited == len(own & edited) / len(own | edited)
        assert found[row.doc_id].near_next == len(own & after) / len(own | after)
