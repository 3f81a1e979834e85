"""Find stretches of a text that repeat the same few words over and over, and collapse them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.words import slices_of

# Any two places of a text meet this set after fewer than COVER steps: differences of its members, modulo
# COVER, take every value.
COVER, MEMBERS = 13, (0, 1, 3, 9)
SHORTEST = 12
# So many words, and pairs of places, are worked on at once.
SLICE, PAIRS = 100_000, 1_000_000

_member = np.isin(np.arange(2 * COVER) % COVER, MEMBERS)
# Steps after which two places, given modulo COVER, are both in the set.
_STEPS = np.array([[next(d for d in range(COVER) if _member[a + d] and _member[b + d]) for b in range(COVER)]
                   for a in range(COVER)])


def dense(*keys: np.ndarray) -> np.ndarray:
    """Rank rows of keys (not negative) in order, equal rows alike."""
    packed, most = keys[0].astype(np.int64), int(keys[0].max(initial=0)) + 1
    for key in keys[1:]:
        span = int(key.max(initial=0)) + 1
        if most * span >= 1 << 63:
            packed = np.unique(packed, return_inverse=True)[1]
            most = int(packed.max(initial=0)) + 1
        packed, most = packed * span + key, most * span
    return np.unique(packed, return_inverse=True)[1]


class CommonExtensions:
    """How many words two places of a text have in common from there on.

    Only suffixes at the places of a difference cover are sorted, by blocks of COVER words and then by
    doubling. Two places are compared word by word until both are in the cover; the rest is the least
    common prefix between neighbours in sorted order, read from a table of minima over powers of two.

    ``words`` holds a number for each word, ``texts`` that of its text. Only places of one text are compared, and a
    word that occurs once must follow each text.
    """

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        size = len(words)
        self.words = np.append(words, np.zeros(3 * COVER, np.int64))
        places = [np.arange(m, size, COVER) for m in MEMBERS]
        self.first = np.zeros(COVER, np.int64)
        self.first[list(MEMBERS)] = np.cumsum([0] + [len(x) for x in places[:-1]])
        at = np.concatenate(places)
        rank = dense(texts[at], self.words[at])
        for k in range(1, COVER, 2):
            rank = dense(rank, self.words[at + k], self.words[at + k + 1])
        levels, step = [rank], 1
        while len(at) and rank.max() + 1 < len(at):
            later = np.zeros(len(at), np.int64)
            inside = np.flatnonzero(at + step * COVER < size)
            later[inside] = rank[inside + step] + 1
            rank = dense(rank, later)
            levels.append(rank)
            step *= 2
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(max(len(at) - 1, 0), np.int64)
        for k in range(len(levels) - 2, -1, -1):
            same = np.flatnonzero(levels[k][a] == levels[k][b])
            common[same] += 1 << k
            for x in (a, b):
                x[same] = np.minimum(x[same] + (1 << k), len(at) - 1)
        self.least = [common]
        while (width := 1 << len(self.least)) <= len(common):
            self.least.append(np.minimum(self.least[-1][:-(width // 2)], self.least[-1][width // 2:]))

    def _count(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words are equal from the places on, up to ``most``."""
        found = np.zeros(len(a), np.int64)
        left = np.arange(len(a))
        for k in range(COVER):
            left = left[most[left] > k]
            left = left[self.words[a[left] + k] == self.words[b[left] + k]]
            found[left] += 1
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = _STEPS[a % COVER, b % COVER]
        found = self._count(a, b, steps)
        on = np.flatnonzero(found == steps)
        x, y = a[on] + steps[on], b[on] + steps[on]
        ranks = [self.rank[self.first[z % COVER] + z // COVER] for z in (x, y)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            blocks[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
        rest = self._count(x + blocks * COVER, y + blocks * COVER, np.full(len(on), COVER))
        found[on] += blocks * COVER + rest
        return found


def runs_of(texts: list[np.ndarray], shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of many texts, given as word numbers: text, start, length and period, by text, start and period.

    A run is a stretch that repeats with its smallest period at least twice, has ``shortest`` words or more, and
    can't be made longer. A run of period p holds a place that is a multiple of p, and the place p further
    on; so for every p only these places are tried, which are n/1 + n/2 + n/3 ... in all.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(np.append(1, lengths + 1))
    size = int(starts[-1])
    words = np.empty(size, np.int64)
    mark = max((int(text.max()) for text in texts if len(text)), default=0) + 1
    words[0] = mark
    owner = np.zeros(size, np.int64)
    for k, text in enumerate(texts):
        words[starts[k]:starts[k] + len(text)] = text
        words[starts[k] + len(text)] = mark + 1 + k
        owner[starts[k]:starts[k + 1]] = k + 1
    words = dense(words)
    ahead, back = CommonExtensions(words, owner), CommonExtensions(words[::-1], owner[::-1])

    half = lengths // 2
    text = np.repeat(np.arange(len(texts)), half)
    period = np.arange(len(text)) - np.repeat(np.cumsum(half) - half, half) + 1
    tries = (lengths[text] - 1) // period
    ends = np.append(0, np.cumsum(tries))
    found = []
    for first, last in slices_of(ends, PAIRS):
        of = np.repeat(np.arange(first, last), tries[first:last])
        p = period[of]
        at = starts[text[of]] + (np.arange(ends[first], ends[last]) - ends[of]) * p
        same = np.flatnonzero(words[at] == words[at + p])
        at, p, of = at[same], p[same], text[of[same]]
        after = ahead(at, at + p)
        before = back(size - at, size - at - p)
        long = np.flatnonzero((after + before >= p) & (after + before + p >= shortest))
        found.append(np.stack([of[long], (at - before)[long] - starts[of[long]], (after + before + p)[long], p[long]]))
    if not found:
        return tuple(np.zeros((4, 0), np.int64))
    of, start, length, p = np.concatenate(found, axis=1)
    order = np.lexsort((p, length, start, of))
    of, start, length, p = (x[order] for x in (of, start, length, p))
    new = np.ones(len(of), bool)  # a run is also found under multiples of its period
    new[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    of, start, length, p = (x[new] for x in (of, start, length, p))
    order = np.lexsort((p, start, of))
    return tuple(x[order] for x in (of, start, length, p))


def collapse(texts: pa.Array, shortest: int = SHORTEST) -> pa.Array:
    """Per text its number of words, its runs and the text with each run cut to its first period."""
    split = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
    ends = np.append(0, np.cumsum([len(words) for words in split]))
    runs, shorter = [], []
    for first, last in slices_of(ends, SLICE):
        part = split[first:last]
        flat = pa.array([word for words in part for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
        of, start, length, period = runs_of(np.split(flat, ends[first + 1:last] - ends[first]), shortest)
        bounds = np.searchsorted(of, np.arange(len(part) + 1))
        for k, words in enumerate(part):
            own = slice(bounds[k], bounds[k + 1])
            listed = list(zip(start[own].tolist(), length[own].tolist(), period[own].tolist(), strict=True))
            if listed:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start[own] + period[own], 1)
                np.add.at(change, start[own] + length[own], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in listed])
            shorter.append(b" ".join(words))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(np.diff(ends)), pa.array(runs, kind), pa.array(shorter, pa.binary()).cast(pa.string())],
                                      ["n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find every text's periodic runs: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of ``shortest`` words or more that repeats the same words at least twice, with its
    smallest period, and that no neighbouring word extends; ``runs`` lists start, length and period by start. ``collapsed`` is
    the text without the words that repeat a run's first period, joined by single spaces.

    Null, empty and blank texts have no words, no runs and an empty result. Each row is worked on alone, so
    repeated rows come back as they are there; other columns are ignored.
    """
    found = F.arrow_udf(lambda texts: collapse(texts, shortest),
                        "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return docs.select("doc_id", found("text").alias("_found")).select("doc_id", "_found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    return (collapse_runs(docs).withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
                    F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
                    F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
                    F.sha2(F.concat(listed, F.when(F.size("runs") > 0, F.lit("\n")).otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
