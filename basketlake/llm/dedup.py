"""Find near-duplicate documents by consistent weighted sampling of their shingles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.words import flat_lists, slices_of, word_hashes
from basketlake.operators.graph import connected_components
from basketlake.session import materialize, remove_scratch, scratch_location

SHINGLE = 5
# Samples are compared in bands: two texts meet if all samples of a band agree. Short bands find the
# pairs; long ones gather closer texts again within a large group, under a leader of their own.
BANDS = [range(i, i + 3) for i in range(0, 30, 3)] + [range(i, i + 6) for i in range(0, 30, 6)]
SAMPLES = 30
# Texts in groups that one leader doesn't settle draw more samples. They are grouped by so many of them at first and
# as many more in each step, in several orders, until a group has few texts.
MORE_SAMPLES, ORDERS, STEP, STEPS, FEW = 192, 24, 6, 5, 16
# One byte of each sample is kept, eight to a number, to pass over pairs that are far from alike.
SKETCH = MORE_SAMPLES // 8
# Documents that hold a shingle are counted in this many cells; the table has this size for any corpus.
CELLS = 1 << 16
SLICE, BATCH_BYTES = 40_000, 8 << 20
# Lists of documents up to this many rows of 16 bytes are sent to every task, longer ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_PLACES = np.random.default_rng(20).integers(1, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 5-word shingles of many documents: owning row, 40-bit hash, and how often it occurs there.

    A text of one to four words is a single shingle. At most 2**24 rows.
    """
    counts = np.diff(starts)
    words = words.view(np.uint64)
    total = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        total += words[k:k + len(total)] * _PLACES[k]
    whole = np.ones(len(words), bool)
    for k in range(1, SHINGLE):
        whole[starts[1:][counts >= k] - k] = False
    first = np.flatnonzero(whole[:len(total)])
    value = mix(total[first])
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE + 1, 0))
    for k in range(1, SHINGLE):
        short = np.flatnonzero(counts == k)
        if len(short):
            total = sum(words[starts[short] + i] * _PLACES[i] for i in range(k)) + np.uint64(k)
            owner, value = np.append(owner, short), np.append(value, mix(total))
    packed = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (value >> np.uint64(24)))
    new = np.ones(len(packed), bool)
    new[1:] = packed[1:] != packed[:-1]
    at = np.flatnonzero(new)
    packed = packed[at]
    times = np.diff(np.append(at, len(new)))
    return (packed >> np.uint64(40)).astype(np.int64), packed & np.uint64((1 << 40) - 1), times


def shingle_weights(docs: DataFrame, strength: float = 0.25) -> np.ndarray:
    """What a shingle weighs for its rarity, by cell of its hash: from 1 (in every document) to 1 + ``strength``.

    The number of documents that hold a shingle is counted in a hashed table of fixed size over the whole
    corpus. The median cell shows what chance puts into every cell and is taken off, so shingles found in
    more than a small share of documents stand out, at any corpus size. The range is narrow on purpose:
    with a plain logarithm, the few words by which copies differ would outweigh what a large group shares.
    """
    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            words, starts = flat_lists(batch.column(0))
            for first, last in slices_of(starts, SLICE):
                _, value, _ = shingles(words[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
                total += np.bincount((value & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS)), pa.array(total)], ["cell", "documents"])

    cells = (docs.select(word_hashes(F.col("text")).alias("words")).mapInArrow(count, "cell long, documents long")
             .groupBy("cell").agg(F.sum("documents").alias("documents")).collect())
    found = np.zeros(CELLS)
    for row in cells:
        found[row["cell"]] = row["documents"]
    held = np.maximum(found - np.median(found), 0) + 1
    most = max(docs.count(), 2)
    return (1 + strength * np.clip(1 - np.log(held) / math.log(most), 0, 1)).astype(np.float32)


def weighted(value: np.ndarray, times: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return times.astype(np.float32) * rarity[(value & np.uint64(CELLS - 1)).astype(np.int64)]


class Sampler:
    """Improved consistent weighted sampling.

    For each sample number a shingle of weight w draws a rate r and a scale c, both gamma distributed, and an
    offset b. It takes the step t = floor(ln w / r + b) and the score ln c - r (t - b) - r. The shingle of
    least score and its step are the sample; two documents draw the same with a probability equal to their
    weighted Jaccard similarity.
    """

    def __init__(self, count: int, seed: int, rarity: np.ndarray):
        draws = np.random.default_rng(seed)
        self.count, self.rarity = count, rarity
        self.rates = draws.gamma(2.0, 1.0, (count, 4096)).astype(np.float32)
        self.offsets = draws.random((count, 4096), np.float32)
        self.logs = np.log1p(-draws.random((count, 4096), np.float32))
        self.keys = draws.integers(1, 1 << 32, (count, 2), np.uint32) | np.uint32(1)

    def draw(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that have words, and their samples (sample number by row)."""
        owner, value, times = shingles(words, starts)
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
        samples = np.empty((self.count, len(heads)), np.uint64)
        if not len(heads):
            return owner, samples
        lengths = np.diff(np.append(heads, len(owner)))
        log_weight = np.log(weighted(value, times, self.rarity))
        low, high = value.astype(np.uint32), (value >> np.uint64(8)).astype(np.uint32)
        for k in range(self.count):
            drawn = low * self.keys[k, 0] + high * self.keys[k, 1]
            drawn = (drawn ^ (drawn >> np.uint32(15))) * np.uint32(0x846CA68B)
            drawn ^= drawn >> np.uint32(16)
            pick = (drawn & np.uint32(4095)).astype(np.intp)
            rate, offset = self.rates[k][pick], self.offsets[k][pick]
            even = drawn.view(np.int32).astype(np.float32) * np.float32(2 ** -32) + np.float32(0.5 + 1e-7)
            step = np.floor(log_weight / rate + offset)
            score = np.log(np.float32(1e-6) - np.log(even) - self.logs[k][pick]) - rate * (step - offset + 1)
            least = np.flatnonzero(score == np.repeat(np.minimum.reduceat(score, heads), lengths))
            of = np.searchsorted(heads, least, side="right") - 1
            least = least[np.append(True, of[1:] != of[:-1])]
            samples[k] = mix(value[least] * np.uint64(2 * k + 3) + step[least].astype(np.int64).view(np.uint64))
        return owner[heads], samples

    def table(self, column: pa.Array, width: int, fill) -> pa.Array:
        """A list of ``width`` numbers per text that ``fill`` makes from its samples (no words: an empty list)."""
        words, starts = flat_lists(column)
        result = np.zeros((len(column), width), np.uint64)
        for begin, end in slices_of(starts, SLICE):
            rows, samples = self.draw(words[starts[begin]:starts[end]], starts[begin:end + 1] - starts[begin])
            if len(rows):
                result[begin + rows] = fill(samples)
        filled = np.diff(starts) > 0
        offsets = np.append(0, np.cumsum(filled * width)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(result[filled].ravel().view(np.int64)))


def joined(samples: np.ndarray, seed: int) -> np.ndarray:
    """One hash for several samples of each row."""
    result = np.full(samples.shape[1], seed + 1, np.uint64)
    for sample in samples:
        result = mix(result + sample) * np.uint64(0x9E3779B97F4A7C15)
    return result


def band_hashes(column: pa.Array, rarity: np.ndarray) -> pa.Array:
    """Per text one hash for each band of samples."""
    return Sampler(SAMPLES, 20, rarity).table(column, len(BANDS), lambda samples: np.stack(
        [joined(samples[band], number) for number, band in enumerate(BANDS)], axis=1))


def finer_hashes(column: pa.Array, rarity: np.ndarray) -> pa.Array:
    """Per text one hash for each order and number of steps, then the sketch of all further samples."""
    orders = [np.random.default_rng(k).permutation(MORE_SAMPLES)[:STEP * STEPS] for k in range(ORDERS)]

    def fill(samples: np.ndarray) -> np.ndarray:
        hashes = [joined(samples[order[:STEP * steps]], number * STEPS + steps)
                  for number, order in enumerate(orders) for steps in range(1, STEPS + 1)]
        bytes_of = samples >> np.uint64(56)
        return np.stack(hashes + [np.bitwise_or.reduce([bytes_of[8 * k + i] << np.uint64(8 * i) for i in range(8)])
                                  for k in range(SKETCH)], axis=1)

    return Sampler(MORE_SAMPLES, 21, rarity).table(column, ORDERS * STEPS + SKETCH, fill)


def similarity(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> pa.Array:
    """Weighted Jaccard similarity of two texts per row: shared over joint weight of their shingles."""
    (words_a, starts_a), (words_b, starts_b) = flat_lists(left), flat_lists(right)
    result = np.zeros(len(left))
    for begin, end in slices_of(starts_a + starts_b, 2 * SLICE):
        sides = []
        for words, starts in ((words_a, starts_a), (words_b, starts_b)):
            owner, value, times = shingles(words[starts[begin]:starts[end]], starts[begin:end + 1] - starts[begin])
            sides.append(((owner.astype(np.uint64) << np.uint64(40)) | value, owner, weighted(value, times, rarity)))
        (a, owner_a, weight_a), (b, owner_b, weight_b) = sides
        _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        size = end - begin
        shared = np.bincount(owner_a[at_a], np.minimum(weight_a[at_a], weight_b[at_b]), size)
        joint = np.bincount(owner_a, weight_a, size) + np.bincount(owner_b, weight_b, size) - shared
        result[begin:end] = shared / np.maximum(joint, 1e-9)
    return pa.array(result)


def most_differing(threshold: float) -> int:
    """In how many samples two texts of this similarity differ at most, but for one pair in 1,000."""
    beyond, most = 1.0, -1
    while beyond > 1e-3 and most < MORE_SAMPLES:
        most += 1
        beyond -= math.comb(MORE_SAMPLES, most) * (1 - threshold) ** most * threshold ** (MORE_SAMPLES - most)
    return most


def differing_samples(left: Column, right: Column) -> Column:
    """The number of samples in which two sketches differ: bytes that are not zero after an exclusive or."""
    # Array functions keep the expression short: written out for each place it would fill the driver's plans.
    bits = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
    for shift in (4, 2, 1):
        bits = F.transform(bits, lambda x: x.bitwiseOR(F.shiftrightunsigned(x, shift)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101))))


def alike_pairs(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose texts reach the similarity."""
    spark = pairs.sparkSession
    wanted = materialize(pairs.select(F.col("a").alias("text_id")).unionByName(pairs.select(F.col("b").alias("text_id")))
                         .distinct(), "dedup-candidates")
    small = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    path = scratch_location(spark, "dedup-texts")
    texts.join(small, "text_id", "left_semi").dropDuplicates(["text_id"]).write.parquet(path)
    compared = spark.read.parquet(path)
    score = F.arrow_udf(lambda left, right: similarity(left, right, rarity), "double")
    left = compared.select(F.col("text_id").alias("a"), F.col("text").alias("_left"))
    right = compared.select(F.col("text_id").alias("b"), F.col("text").alias("_right"))
    links = materialize(pairs.join(left, "a").join(right, "b")
                        .select("a", "b", score(word_hashes(F.col("_left")), word_hashes(F.col("_right"))).alias("similarity"))
                        .filter(F.col("similarity") >= threshold).select("a", "b"), "dedup-links")
    remove_scratch(spark, path)
    return links


def ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("text_id", "leader").alias("a"), F.greatest("text_id", "leader").alias("b")).distinct()


def classes_of(links: DataFrame) -> DataFrame:
    return connected_components(links, "a", "b").select(F.col("node").alias("text_id"), "label")


def several_classes(members: DataFrame, value: str) -> DataFrame:
    """Values whose members are not all in one class, with their number and a leader that differs by value."""
    return (members.groupBy(value).agg(F.count("*").alias("held"), F.min("label").alias("_low"), F.max("label").alias("_high"),
                                       F.min_by(F.struct("text_id", "label"), F.xxhash64("text_id", value)).alias("first"))
            .filter("_low != _high").select(value, "held", "first"))


def finer_pairs(hard: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs of different classes among texts with ``finer`` hashes, about in proportion to their number.

    In each of several orders, texts that agree in the first samples form a group. A small group gives all its
    pairs; of a large one each text meets only the leader, and further samples split it in the next step. Pairs
    whose sketches show that they are not alike are left out at once.
    """
    most = most_differing(threshold)
    sketch = F.slice("finer", ORDERS * STEPS + 1, SKETCH)
    sketches = hard.select("text_id", sketch.alias("sketch"))
    orders = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda k: F.slice("finer", k * STEPS + 1, STEPS))
    rows = materialize(hard.select("text_id", "label", F.explode(orders).alias("hashes")), "dedup-orders")
    found = []
    for step in range(STEPS):
        rows = rows.withColumn("value", F.col("hashes")[step])
        grouped = materialize(rows.join(several_classes(rows, "value"), "value"), "dedup-groups")
        led = (grouped.filter((F.col("held") > FEW) & (F.col("label") != F.col("first.label")))
               .select("text_id", F.col("first.text_id").alias("leader")).distinct()
               .join(sketches, "text_id")
               .join(sketches.select(F.col("text_id").alias("leader"), F.col("sketch").alias("_sketch")), "leader")
               .filter(differing_samples(F.col("sketch"), F.col("_sketch")) <= most).select("text_id", "leader"))
        others = lambda x: F.transform(F.filter("group", lambda y: (y["text_id"] > x["text_id"]) & (y["label"] != x["label"]) & (
            differing_samples(x["sketch"], y["sketch"]) <= most)), lambda y: F.struct(x["text_id"].alias("text_id"), y["text_id"].alias("leader")))
        few = (grouped.filter(F.col("held") <= FEW).join(sketches, "text_id")
               .groupBy("value").agg(F.collect_list(F.struct("text_id", "label", "sketch")).alias("group"))
               .select(F.explode(F.flatten(F.transform("group", others))).alias("pair")).select("pair.*"))
        found.append(materialize(ordered(led.unionByName(few)), "dedup-pairs"))
        rows = grouped.filter(F.col("held") > FEW).select("text_id", "label", "hashes")
        if rows.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct()


def linked_texts(signed: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The classes of texts connected by pairs that share samples and reach the similarity: ``text_id``, ``label``.

    ``signed`` has one row per different text: ``text_id`` and ``bands``; ``texts`` the texts by the
    same id. First each band value's texts are compared with one leader, chosen by another hash for every
    value. That joins most groups. Texts of values that still hold several classes, such as many texts from one
    template, draw more samples, which split them into small groups. No pair is compared twice.
    """
    members = signed.select("text_id", F.explode("bands").alias("band")).withColumn("turn", F.xxhash64("text_id", "band"))
    leaders = (members.groupBy("band").agg(F.min_by("text_id", "turn").alias("leader"), F.count("*").alias("held"))
               .filter("held > 1"))
    members = materialize(members.join(leaders, "band").select("band", "text_id", "leader"), "dedup-members")
    pairs = materialize(ordered(members.filter("text_id != leader")), "dedup-pairs")
    links = alike_pairs(pairs, texts, rarity, threshold)
    labels = classes_of(links)
    classed = materialize(members.select("band", "text_id").join(labels, "text_id", "left")
                          .withColumn("label", F.coalesce("label", "text_id")), "dedup-classed")
    hard = materialize(classed.join(several_classes(classed, "band"), "band", "left_semi").select("text_id", "label").distinct(), "dedup-hard")
    if hard.isEmpty():
        return labels
    finer = F.arrow_udf(lambda words: finer_hashes(words, rarity), "array<long>")
    small = F.broadcast(hard) if hard.count() <= BROADCAST_ROWS else hard
    drawn = materialize(texts.join(small, "text_id").dropDuplicates(["text_id"])
                        .select("text_id", "label", finer(word_hashes(F.col("text"))).alias("finer")), "dedup-finer")
    more = materialize(finer_pairs(drawn, threshold).join(pairs, ["a", "b"], "left_anti"), "dedup-pairs")
    return classes_of(links.unionByName(alike_pairs(more, texts, rarity, threshold)))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose texts are equal or nearly so: ``doc_id``, ``text_id``, ``class_id``.

    Texts are alike from a weighted Jaccard similarity of ``threshold`` over their 5-word shingles, and a
    class is what such links connect. Equal texts are one node of the graph however many there are. The
    ``class_id`` is the least doc_id in the class; a class without any has null. Documents without a word
    (null, empty or blank text) are copies of nothing: each keeps its own doc_id as class and has no
    ``text_id``. Repeated rows come back as often as they are there.
    """
    # Batches of few megabytes keep Python tasks small when texts are long.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    text_id = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text"))
    rarity = shingle_weights(docs)
    bands = F.arrow_udf(lambda words: band_hashes(words, rarity), "array<long>")
    named = docs.select("doc_id", "text", text_id.alias("text_id"))
    rows = materialize(named.select("doc_id", "text_id", bands(word_hashes(F.col("text"))).alias("bands")), "dedup-bands")
    signed = rows.filter("text_id is not null").groupBy("text_id").agg(F.first("bands").alias("bands"))
    labels = linked_texts(signed, named.select("text_id", "text"), rarity, threshold)
    grouped = materialize(rows.select("doc_id", "text_id").join(labels, "text_id", "left")
                          .withColumn("_class", F.coalesce("label", "text_id")), "dedup-classes")
    least = (grouped.filter("_class is not null").groupBy("_class").agg(F.min("doc_id").alias("_least")))
    return grouped.join(least, "_class", "left").select(
        "doc_id", "text_id", F.when(F.col("_class").isNull(), F.col("doc_id")).otherwise(F.col("_least")).alias("class_id"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The class of near-duplicate documents each document belongs to, named by its least doc_id."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class of near-duplicates, that with the least doc_id; columns stay as they are.

    Of rows that are equal in doc_id and text, one stays. Documents without a word all stay.
    """
    classes = near_duplicate_classes(docs.select("doc_id", "text"), threshold)
    extra = materialize(classes.filter("text_id is not null and not doc_id <=> class_id")
                        .select(F.struct("doc_id", "text_id").alias("_key")).distinct(), "dedup-dropped")
    twice = not (classes.filter("text_id is not null and doc_id <=> class_id").groupBy("class_id").count()
                 .filter("count > 1").isEmpty())
    small = F.broadcast(extra) if extra.count() <= BROADCAST_ROWS else extra
    # Whole rows are kept in one column, so that no other column can clash with those made here.
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_id")).alias("_key"), "text", F.struct("*").alias("_row"))
    kept = rows.join(small, rows["_key"].eqNullSafe(small["_key"]), "left_anti")
    if twice:
        blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        kept = kept.filter(blank).unionByName(kept.filter(~blank).dropDuplicates(["_key"]))
    return kept.select("_row.*")
