"""Identify a document's language by error-correcting output codes over character n-grams."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.bpe import strings

CELLS = 1 << 14
LETTERS = np.frompyfunc(str.isalpha, 1, 1)(np.array([chr(i) for i in range(0x3000)])).astype(bool)


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters as code points; each run of anything else as one 0, with a 0 at either end."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = np.where(points < len(LETTERS), LETTERS[np.minimum(points, len(LETTERS) - 1)], True)
    if (points >= len(LETTERS)).any():
        far = np.flatnonzero(points >= len(LETTERS))
        kinds, which = np.unique(points[far], return_inverse=True)
        letter[far] = np.array([chr(point).isalpha() for point in kinds], bool)[which]
    padded = np.concatenate(([0], np.where(letter, points, 0), [0]))
    return padded[np.append(True, (padded[1:] != 0) | (padded[:-1] != 0))]


def ngrams(text: str) -> np.ndarray:
    """Cells of all runs of one, two and three characters that hold a letter, in a table of fixed size."""
    points = letters_of(text).astype(np.uint32)
    found, joined = [], np.zeros(len(points), np.uint32)
    for length in range(3):
        if len(points) <= length:
            break
        joined = joined[:len(points) - length] * np.uint32(0x01000193) + points[length:] + np.uint32(1)
        mixed = (joined ^ (joined >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found.append(((mixed >> np.uint32(12)) & np.uint32(CELLS - 1))[points[length:] != 0])
    return np.concatenate(found)


def codewords(languages: int, most: int = 24, seed: int = 3) -> np.ndarray:
    """A row of bits (+1, -1) per language: every way to split a few languages in two, or well-spread splits of many."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = [(0, *rest) for size in range(languages - 1) for rest in combinations(range(1, languages), size)]
        return np.array([[1 if row in split else -1 for split in splits] for row in range(languages)])
    rng = np.random.default_rng(seed)
    drawn = [rng.choice([-1, 1], (languages, max(most, 4 * languages.bit_length()))) for _ in range(50)]

    def closest(code: np.ndarray) -> int:
        return int(min((code[i] != code[i + 1:]).sum(1).min() for i in range(languages - 1)))

    return max(drawn, key=closest)


class LanguageModel:
    """Binary n-gram classifiers, one per bit of the codewords, made from n-gram counts by language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        if not languages:
            return
        self.code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        weights, centres, reaches = [], [], []
        for bit in self.code.T:
            ones, zeros = shares[bit > 0].mean(0), shares[bit < 0].mean(0) if (bit < 0).any() else shares.mean(0)
            weight = np.log(ones / zeros)
            weights.append(weight)
            typical = shares @ weight
            high, low = typical[bit > 0].min(), typical[bit < 0].max() if (bit < 0).any() else typical.min() - 1
            centres.append((high + low) / 2)
            reaches.append(max((high - low) / 2, 1e-6))
        self.weights, self.centres, self.reaches = np.array(weights, np.float32), np.array(centres), np.array(reaches)
        # A bit whose two sides differ more in a typical text is the more reliable one.
        self.trust = self.reaches / self.reaches.sum()

    def predict(self, text: str) -> tuple[str, float, bool]:
        """The language whose codeword is nearest, its share of belief, and whether another one is about as near."""
        found = np.bincount(ngrams(text), minlength=CELLS)
        total = found.sum()
        if not self.languages or not total:
            return "und", 0.0, True
        margins = (self.weights @ found / total - self.centres) / self.reaches
        losses = np.log1p(np.exp(-np.clip(2 * self.code * margins, -50, 50))) @ self.trust
        belief = np.exp(-4 * (losses - losses.min()))
        belief /= belief.sum()
        return self.languages[int(losses.argmin())], float(belief.max()), bool((belief > 0.5 * belief.max()).sum() > 1)


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows with a language, by their whole texts.

    Tasks count n-grams by language in tables of fixed size; only the sums, one table per language, reach
    the driver. Languages are weighed alike however many documents each has.
    """
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
                found = np.bincount(ngrams(text), minlength=CELLS)
                total[lang] = total[lang] + found if lang in total else found
        for lang, found in total.items():
            held = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held)), pa.array(held), pa.array(found[held])],
                                             ["lang", "cell", "times"])

    cells = (docs.filter("lang is not null").select("lang", "text").mapInArrow(count, "lang string, cell long, times long")
             .groupBy("lang", "cell").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(cells["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, cells["lang"]) if languages else [], cells["cell"]] = cells["times"]
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to the documents, from their text alone.

    Texts without a letter, null ones too, are ``und`` with score 0. So is everything if the model has
    seen no language.
    """
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(text) for text in strings(texts)]
        lang, score, ambiguous = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_())],
            ["lang_pred", "score", "ambiguous"])

    guess = F.arrow_udf(predict, "lang_pred string, score double, ambiguous boolean")
    return docs.withColumn("_guess", guess("text")).select(*docs.columns, "_guess.*")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, predicted by a model that never saw the third marked ``held_out``."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "lang", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = train_languages(docs.filter("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
