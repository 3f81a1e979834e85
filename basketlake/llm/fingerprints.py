"""Fingerprint texts by invertible Bloom lookup sketches of their paragraphs, and tell how two versions differ."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlake.session import materialize

# A sketch has three tables; every paragraph is entered once in each.
TABLES = 3
BASE_WIDTH = 8
MOST_TURNS = 64
CHECK_BITS = 16


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def pieces(text: Column) -> Column:
    """The lines of a text, cut further after every word whose hash is less than those of both words beside it.

    A piece has three words on average. Where a line is cut depends on the words around the cut alone, so
    texts that share some ten words in a row nearly always share a piece, wherever these stand.
    """
    words = F.split(text, r"[ \t]+")

    def joined(hashes: Column) -> Column:
        def least(place: Column) -> Column:
            own = F.get(hashes, place)
            return (own < F.coalesce(F.get(hashes, place - 1), F.lit(2**63 - 1))) & (
                own < F.coalesce(F.get(hashes, place + 1), F.lit(2**63 - 1)))

        return F.array_join(F.transform(words, lambda word, place: F.concat(
            word, F.when(least(place), F.lit("\n")).otherwise(F.lit(" ")))), "")

    # The array of one element holds the hashes, so that they are computed once for each text.
    cut = F.transform(F.array(F.transform(words, lambda word: F.xxhash64(word))), joined)[0]
    return F.filter(F.transform(F.split(cut, "\n"), lambda piece: F.trim(piece)), lambda piece: piece != "")


def paragraph_digests(text: Column) -> Column:
    """A 64-bit digest for each different paragraph; its low bits check the others.

    Paragraphs are short pieces of lines, so that short texts and texts of one line can be partly alike. Blank
    lines don't count; a text without any other (null and empty ones too) is one empty paragraph.
    """
    def digest(paragraph: Column) -> Column:
        value = F.shiftleft(F.shiftrightunsigned(F.xxhash64(paragraph), CHECK_BITS), CHECK_BITS)
        return value.bitwiseOR(check(value))

    # An empty paragraph stands in for none at all.
    found = F.transform(F.array(pieces(F.coalesce(text, F.lit("")))), lambda found: F.when(
        F.size(found) > 0, found).otherwise(F.array(F.lit(""))))[0]
    return F.array_distinct(F.transform(found, digest))


def check(value: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(value, CHECK_BITS), CHECK_BITS)
    return F.shiftrightunsigned(F.xxhash64(high, F.lit(1)), 64 - CHECK_BITS)


def cell(digest: Column, table: Column | int, width: Column | int) -> Column:
    """The cell of a digest in one of the tables, numbered through all of them."""
    width, table = (F.lit(x) if isinstance(x, int) else x for x in (width, table))
    return (table * width + F.pmod(F.xxhash64(digest, table), width)).cast("int")


def exclusive_or(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(0).cast("long"), lambda held, digest: held.bitwiseXOR(digest))


def fingerprint(digests: Column) -> Column:
    """The sketch of fixed width as text: for each cell its number of paragraphs and their combined digest."""
    def cells(table: int) -> Column:
        entries = F.transform(digests, lambda d: F.struct(cell(d, table, BASE_WIDTH).alias("cell"), d.alias("digest")))
        numbers = F.sequence(F.lit(table * BASE_WIDTH), F.lit((table + 1) * BASE_WIDTH - 1))
        return once(entries, lambda entries: F.transform(numbers, lambda at: once(
            F.filter(entries, lambda entry: entry["cell"] == at), lambda held: F.concat_ws(
                ":", F.size(held).cast("string"), F.lower(F.hex(exclusive_or(held["digest"])))))))
    return F.concat_ws(" ", *[cells(table) for table in range(TABLES)])


def turned(value: Column, bits: Column) -> Column:
    """The 64 bits of a value turned round to the left."""
    return F.call_function("shiftleft", value, bits).bitwiseOR(F.call_function("shiftrightunsigned", value, -bits))


def cells_in_use(digests: Column, width: Column) -> Column:
    """What the cells of a sketch hold: digests with the same first bits (all but ``width``), combined by exclusive or.

    Digests are sorted and each run of the same cell is combined, so the time taken grows with their number only.
    """
    def cut(digests: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(digests)), lambda at: (at == 1) | (F.call_function(
            "shiftrightunsigned", F.get(digests, at - 2).bitwiseXOR(F.get(digests, at - 1)), width) != 0))
        return once(starts, lambda starts: F.zip_with(
            starts, F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(digests) + 1)), lambda at, end: F.when(
                end - at == 1, F.get(digests, at - 1)).otherwise(exclusive_or(F.slice(digests, at, end - at)))))
    return once(F.sort_array(digests), cut)


def differing(left: Column, right: Column) -> Column:
    """How many digests only one of two arrays has, from the difference of their sketches.

    A sketch has some four cells to a digest. In the difference, digests that both sides have cancel out, and
    a cell with a single other one gives that digest. What is found is taken out of both sides, and the next
    table, in which other bits of a digest choose its cell, shows what is left, until nothing is.
    """
    def turn(state: Column, number: Column, width: Column) -> Column:
        def take(by: Column) -> Column:
            cells = cells_in_use(F.transform(F.concat(state["left"], state["right"]), lambda digest: turned(digest, by)), width)
            found = F.filter(F.transform(cells, lambda held: turned(held, -by)), lambda digest: (digest != 0) & (
                check(digest) == digest.bitwiseAND(F.lit((1 << CHECK_BITS) - 1))))
            return once(found, lambda found: F.struct(F.array_except(state["left"], found).alias("left"),
                                                      F.array_except(state["right"], found).alias("right")))
        return once((number * 11).cast("int"), take)

    total = F.size(left) + F.size(right)
    same = lambda state: exclusive_or(state["left"]) == exclusive_or(state["right"])
    width = F.greatest(62 - F.ceil(F.log2(total)), F.lit(24)).cast("int")
    rest = once(width, lambda width: F.aggregate(
        F.sequence(F.lit(0), F.lit(MOST_TURNS - 1)), F.struct(left.alias("left"), right.alias("right")),
        lambda state, number: F.when(same(state), state).otherwise(turn(state, number, width))))
    return once(rest, lambda rest: F.when(same(rest), total - F.size(rest["left"]) - F.size(rest["right"])).otherwise(
        F.raise_error(F.lit("sketches can't be resolved"))))


def count_differences(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """How many paragraphs differ between ``left`` and ``right``, arrays of digests: ``keys`` and ``differing``."""
    return pairs.select(*keys, differing(F.col("left"), F.col("right")).alias("differing"))


def with_next_text(docs: DataFrame, **made: Column) -> DataFrame:
    """Add ``next_text``: the text of the document with the next lower doc_id; after the last comes the first.

    Columns ``made`` from a document are added too, each with the next document's (``next_<name>``) beside it.

    Ids are cut into ranges, as many as the square root of their number, and ordered within each, so texts are
    dealt out once. The document after a range's last is the first of the next range that has any; those few are
    looked up by their ids.
    """
    ids = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max((ids[1] - ids[0] + 1) // (math.isqrt(ids[2]) + 1), 1) if ids[0] is not None else 1
    ranged = docs.withColumn("_range", F.coalesce(F.expr(f"(doc_id - ({ids[0] or 0})) div {width}"), F.lit(-1)))
    heads = ranged.groupBy("_range").agg(F.max("doc_id").alias("_head"))
    order = Window.orderBy(F.desc("_range"))
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = materialize(heads.select("_range", F.coalesce(F.lead("_head").over(order), F.first("_head").over(every)).alias("doc_id")),
                        "fingerprint-heads")
    kept = F.struct("text", *made)
    first = materialize(docs.join(F.broadcast(after), "doc_id").withColumns(made).groupBy("_range").agg(F.first(kept).alias("_first")),
                        "fingerprint-heads")
    within = Window.partitionBy("_range").orderBy(F.desc("doc_id"))
    # Made after texts are dealt out, so that they are not sent along.
    rows = (ranged.repartition("_range").withColumns(made).withColumn("_following", F.lead(kept).over(within))
            .join(first, "_range", "left").withColumn("_next", F.coalesce("_following", "_first")))
    return rows.select(*docs.columns, *made, *[F.col(f"_next.{name}").alias(f"next_{name}") for name in ("text", *made)])


def likeness(left: Column, right: Column) -> Column:
    """Shared over all different paragraphs of two texts, from the number that only one of them has."""
    total = F.size(left) + F.size(right)
    return once(differing(left, right), lambda alone: (total - alone) / (total + alone))


def edited_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike fingerprints are.

    In the edited version the last half of a text gives way to the start of the next document.
    """
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    size = F.length("text")
    edited = F.concat(F.substr("text", F.lit(1), size - half), F.substr("next_text", F.lit(1), half))
    rows = (with_next_text(docs, own=paragraph_digests(F.col("text"))).withColumn("_edited", edited)
            .withColumn("edited", paragraph_digests(F.col("_edited"))))
    return rows.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
