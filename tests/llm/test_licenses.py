"""License notices against a comparison of every block with every notice."""

import random
import re

from basketlake.llm.licenses import NOTICES, PHRASES, scan_licenses


def words_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def licenses_by_brute_force(text, threshold=0.9):
    words, places, labels = words_of(text or ""), [], set()
    for phrase, label in PHRASES.items():
        part = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(part)] == part]
        places, labels = places + at, labels | ({label} if at else set())
    found, best = set(labels), 0.0
    for block in re.split(r"(?<=[.!?])\s+|\n\s*\n", text or ""):
        held = set(words_of(block))
        for label, notices in NOTICES.items():
            for notice in notices:
                share = len(held & set(words_of(notice))) / len(set(words_of(notice)))
                if share >= threshold:
                    found, best = found | {label}, max(best, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
            ",".join(sorted(found)), round(best, 9))


def test_licenses_match_brute_force(spark):
    rng = random.Random(8)
    notices = [notice for texts in NOTICES.values() for notice in texts]
    texts = [None, "", "...", "Cc by cc-by CC BY", "mit license mit license", "É MIT LICENSE "]
    for _ in range(300):
        words = rng.choice(notices).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["the", "license", "cc by", "software\n", "word.", "x\n\ny"])
        rng.shuffle(words) if rng.random() < 0.3 else None
        texts.append("Some words before. " * rng.randint(0, 2) + " ".join(words) + rng.choice(["", ". And after.", "\nafter"]))
    texts.append("one very long text " * 40_000 + "released under the mit license")
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(4, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    found = sorted((r[0], (*r[1:7], round(r[7], 9))) for r in scan_licenses(docs).collect())
    expected = sorted((i, licenses_by_brute_force(text)) for i, text, _ in rows)
    assert [row for row in found if row not in expected] == [] and found == expected


def test_an_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
