"""Replace personal data and secrets in texts by made-up values of the same kind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.columns import set_names_aside
from basketlake.session import materialize

# What is looked for, in this order where several could match at one place.
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Господин"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
HEXTET = "[0-9A-Fa-f]{1,4}"
IBAN = r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,6} ?[0-9A-Z]{1,4}"
PATTERNS = [
    r"(?<![0-9A-Za-z])(?:(?=[a-f]*[0-9])[0-9a-f]{32,128}|(?=[A-F]*[0-9])[0-9A-F]{32,128})(?![0-9A-Za-z])",
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    # Network addresses of eight groups, or with groups left out; the latter need a digit, as words can be hex.
    rf"(?<![0-9A-Za-z:])(?:(?:{HEXTET}:){{7}}{HEXTET}|(?=[A-Fa-f:]*\d)(?:{HEXTET}:){{1,6}}(?::{HEXTET}){{1,6}})(?![0-9A-Za-z:])",
    rf"(?<![0-9A-Za-z]){IBAN}(?![0-9A-Za-z])",
    # Access keys: a short prefix and a long run that has both letters and digits.
    r"(?<![0-9A-Za-z_-])(?:[A-Za-z]{2,8}[_-]){1,3}(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[0-9A-Za-z]{16,128}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",
    # National numbers; neither the area code nor the exchange starts with 0 or 1.
    r"(?<!\d)\([2-9]\d\d\) ?[2-9]\d\d[ -]\d{4}(?!\d)|(?<![\d-])[2-9]\d\d-[2-9]\d\d-\d{4}(?![\d-])",
    r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
]
ENTITY = "|".join(PATTERNS)
# A text without any of these holds nothing to replace; most texts are passed over by this quick look.
HINT = rf"[0-9@]|(?=[MHFSГ])(?:{FEMALE}|{MALE})\.? \p{{Lu}}"

# Made-up names: given names by gender and script, surnames put together from syllables.
GIVEN = {
    ("female", "latin"): "Anna Clara Diana Elena Greta Irene Julia Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera",
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Oscar Paul Simon Thomas Victor",
    ("female", "cyrillic"): "Анна Вера Дарья Елена Жанна Зоя Инна Ирина Клара Лидия Мария Нина Ольга Раиса София Юлия",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Игорь Кирилл Лев Максим Олег Павел Роман Семён Юрий",
}
SYLLABLES = {"latin": "ba de fi go ha ke li mo na pe ri so ta ve wi zo",
             "cyrillic": "ба де фи го ха ке ли мо на пе ри со та ве ми зо"}
HEX = "0123456789abcdef"
# Up to so many mentions, of about 100 bytes each, are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 300_000


def words_of(text: str) -> Column:
    return F.array(*[F.lit(word) for word in text.split()])


def drawn(key: str, value: Column, attempt: Column) -> Column:
    """64 hex digits drawn for a value with the secret key."""
    return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), value), 256)


def choice(digits: Column, place: int, options: Column) -> Column:
    return F.element_at(options, F.conv(F.substring(digits, 2 * place + 1, 2), 16, 10).cast("int") % 16 + 1)


def syllables(digits: Column, count: Column, script: str) -> Column:
    """So many syllables (at most 30) drawn by the digits after the first two."""
    places = F.slice(F.sequence(F.lit(1), F.lit(30)), F.lit(1), F.least(count, F.lit(30)))
    return F.array_join(F.transform(places, lambda place: F.element_at(
        words_of(SYLLABLES[script]), F.conv(F.substr(digits, 2 * place + 1, F.lit(2)), 16, 10).cast("int") % 16 + 1)), "")


def refilled(shape: Column, digits: Column) -> Column:
    """The same string with every digit and letter replaced by one of its kind; other characters stay."""
    def fill(character: Column, place: Column) -> Column:
        digit = F.substr(digits, place % 64 + 1, F.lit(1))
        return (F.when(character.rlike(r"\d"), F.translate(digit, "abcdef", "036925"))
                .when(character.rlike(r"\p{IsCyrillic}"), F.translate(digit, HEX, "абвгдежзиклмнопр"))
                .when(character.rlike(r"\p{L}"), F.translate(digit, HEX, "abcdefghiklmnopr"))
                .otherwise(character))

    return F.array_join(F.transform(F.filter(F.split(shape, ""), lambda c: c != ""), fill), "")


def put_back(digits: Column, shape: Column) -> Column:
    """Write a string of digits into the places where ``shape`` has digits."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(
        F.split(shape, ""), start,
        lambda done, c: F.when(c.rlike(r"\d"), F.struct(
            F.concat(done["text"], F.substr(digits, done["at"], F.lit(1))).alias("text"), (done["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at"))),
        lambda done: done["text"])


def is_name(value: Column) -> Column:
    return value.rlike(rf"^(?:{FEMALE}|{MALE})\.? ")


def is_female(value: Column) -> Column:
    return value.rlike(rf"^(?:{FEMALE})\.? ")


def identity(value: Column) -> Column:
    """What two mentions of the same thing share: no case, and no separators between digits."""
    plain = F.lower(value)
    gender = F.when(is_female(value), F.lit("@female ")).otherwise(F.lit("@male "))
    return (F.when(is_name(value), F.concat(gender, F.lower(F.regexp_replace(value, r"^\S+ ", ""))))
            .when(value.rlike(rf"^{IBAN}$"), F.lower(F.replace(value, F.lit(" "))))
            .when(value.rlike(r"^[+(\d][\d ().-]*$") & ~value.rlike(r"^[\d.]+\.[\d.]+$"),
                  F.regexp_replace(value, r"[ ().-]", "")).otherwise(plain))


def surname(key: str, family: Column, attempt: Column) -> Column:
    """A made-up surname in the script of a real one. Each further attempt adds a syllable, so they can't run out."""
    digits = drawn(key, family, attempt)
    return F.initcap(F.when(family.rlike(r"\p{IsCyrillic}"), syllables(digits, attempt + 4, "cyrillic"))
                     .otherwise(syllables(digits, attempt + 4, "latin")))


def person(female: Column) -> Column:
    """A person's name from the columns ``surname`` and ``given``, of drawn digits. The title stays as it is."""
    def first(script: str) -> Column:
        chosen = F.when(female, choice(F.col("given"), 0, words_of(GIVEN["female", script]))).otherwise(
            choice(F.col("given"), 0, words_of(GIVEN["male", script])))
        return F.concat(chosen, syllables(F.col("given"), F.col("attempt"), script))

    given = F.when(F.col("surname").rlike(r"\p{IsCyrillic}"), first("cyrillic")).otherwise(first("latin"))
    return F.concat_ws(" ", F.regexp_extract("value", r"^(\S+)", 1),
                       F.when(F.col("value").rlike(r"^\S+ \S+ \S+$"), given), F.col("surname"))


def add_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Add ``made`` to rows of ``value``, ``name`` (its identity), ``surname`` (made up, for names) and ``attempt``.

    It has the kind, format, script and gender of the value, and its upper case. Surnames are given, so
    shorter mentions of a person agree with longer ones whatever the attempt.
    """
    value, name, size = F.col("value"), F.col("name"), F.length("name")
    drawn_ = values.withColumns({
        "digits": drawn(key, name, F.col("attempt")),
        "given": drawn(key, F.lower(F.regexp_extract("value", r" (\S+) \S+$", 1)), F.col("attempt")),
    }).withColumn("numbers", F.translate("digits", "abcdef", "036925"))
    digits, numbers = F.col("digits"), F.col("numbers")
    start = F.substr(numbers, F.lit(1), size - 1)
    valid = F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(start, d.cast("string"))),
                                  lambda number: F.call_function("luhn_check", number)), 1)
    card = F.when(F.call_function("luhn_check", name), valid).otherwise(F.substr(numbers, F.lit(1), size))
    country = F.regexp_extract("value", r"^\+(\d{1,3}?)(?=\D|\d{10,})", 1)
    address = F.concat_ws(".", *[(F.conv(F.substr(digits, F.lit(8 * i + 1), F.lit(4)), 16, 10).cast("int") % 254 + 1)
                                 .cast("string") for i in range(4)])
    # An address that lost its first choice gets a longer one, so that short ones don't run out.
    longer = F.when(F.col("attempt") > 0, F.translate(F.substr(digits, F.lit(40), F.lit(4)), HEX, "abcdefghiklmnopr"))
    mail = F.concat(F.coalesce(longer, F.lit("")), refilled(F.regexp_extract("name", r"^([^@]+@[^.]+)\.", 1), digits),
                    F.lit(".example.com"))
    groups = F.array_join(F.transform(F.split(name, ""), lambda c, place: F.when(
        c.rlike("[0-9a-f]"), F.substr(digits, place % 64 + 1, F.lit(1))).otherwise(c)), "")
    prefix = F.regexp_extract("value", r"^((?:[A-Za-z]{2,8}[_-])+|AKIA)", 1)
    rest = lambda start: refilled(F.substr(value, F.length(start) + 1, F.length(value)), digits)
    made = (F.when(value.contains("@"), mail)
            .when(value.startswith("+"), put_back(F.concat(country, numbers), value))
            .when(value.startswith("("), put_back(numbers, value))
            .when(value.contains(":"), groups)
            .when(value.rlike(rf"^{IBAN}$"), F.upper(F.concat(F.substr(value, F.lit(1), F.lit(2)), rest(F.lit("DE")))))
            .when(value.rlike(r"^(?:[A-Za-z]{2,8}[_-]|AKIA)") & ~is_name(value), F.concat(prefix, rest(prefix)))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), address)
            .when(value.rlike(r"^[\d -]+$") & (size < 20), put_back(card, value))
            .when(is_name(value), person(is_female(value)))
            .otherwise(F.substr(F.concat(digits, F.sha2(digits, 256)), F.lit(1), size)))
    return (drawn_.withColumn("made", made)
            .withColumn("made", F.when((value == F.upper(value)) & value.rlike(r"\p{Lu}"), F.upper("made")).otherwise(F.col("made")))
            .select(*values.columns, "made"))


def settle_attempts(names: DataFrame, draw: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Which draw gives each value a surrogate of its own: ``name``, ``attempt``.

    ``names`` has each different ``name`` once, with what ``draw`` needs to add the name of its surrogate for an
    ``attempt``, as ``held``. A surrogate is taken if
    it is a real value of the corpus or another value got it before, in order of name. Values turned down
    draw again, until none is left; only they are looked at again.
    """
    left, attempt, settled = names, 0, None
    taken = names.select(F.col("name").alias("held"))
    while True:
        tried = materialize(draw(left.withColumn("attempt", F.lit(attempt))), "privacy-tried")
        won = (tried.groupBy("held").agg(F.min("name").alias("name")).join(taken, "held", "left_anti")
               .withColumn("attempt", F.lit(attempt)))
        won = materialize(won, "privacy-won")
        settled = won if settled is None else settled.unionByName(won)
        left = tried.join(won, "name", "left_anti").select(*names.columns)
        if left.isEmpty():
            return settled.select("name", "attempt")
        taken, attempt = taken.unionByName(won.select("held")), attempt + 1


def with_surnames(values: DataFrame, key: str) -> DataFrame:
    """Add the made-up ``surname`` to rows of ``value``: one for each real surname, null for what is not a name."""
    family = F.lower(F.regexp_extract("value", r"(\S+)$", 1))
    real = values.filter(is_name(F.col("value"))).select(family.alias("name")).distinct()
    settled = settle_attempts(real, lambda rows: rows.withColumn("held", F.lower(surname(key, F.col("name"), F.col("attempt")))))
    made = settled.select(F.col("name").alias("_family"), surname(key, F.col("name"), F.col("attempt")).alias("surname"))
    return values.withColumn("_family", family).join(made, "_family", "left").drop("_family")


def without_titles(text: Column, made: Column) -> Column:
    """Replace mentions of a person without the title, where the same text has the full name with it."""
    full = F.filter(F.map_entries(made), lambda pair: is_name(pair["key"]) & pair["key"].rlike(r"^\S+ \S+ \S+$"))
    bare = lambda name: F.regexp_replace(name, r"^\S+ ", "")
    return F.aggregate(full, text, lambda done, pair: F.regexp_replace(
        done, F.concat(F.lit(r"(?<![\p{L}'-])"), bare(pair["key"]), F.lit(r"(?![\p{L}'-])")), bare(pair["value"])))


def replace_private(docs: DataFrame, key: str = "surrogates") -> DataFrame:
    """Replace e-mail and network addresses, phone, card and bank account numbers, names, and secrets.

    Names are found after a title, and then also without it in the same text. Secrets are long hex numbers and
    access keys with a prefix.

    The same value gets the same surrogate everywhere, different values get different ones, and no
    surrogate is a value that the corpus holds. Whoever has ``key`` can make the same surrogates again; keep
    it secret. Texts without such data stay as they are, null stays null, and ``n_chars`` follows the new text.
    Other columns and repeated rows are untouched.
    """
    names, docs = docs.columns, set_names_aside(docs, "text", "n_chars")
    matches = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    mentions = materialize(
        docs.filter(F.col("text").rlike(HINT))
        .select(F.xxhash64("text").alias("_text_id"), F.explode(matches).alias("value")).distinct()
        .withColumn("name", identity(F.col("value"))), "privacy-mentions")
    # Surnames are settled first, then given names among those who share one.
    found = materialize(with_surnames(mentions.select("value", "name").distinct(), key), "privacy-values")
    attempts = settle_attempts(
        found.groupBy("name").agg(F.min("value").alias("value"), F.first("surname").alias("surname")),
        lambda rows: add_surrogates(rows, key).withColumn("held", identity(F.col("made"))))
    values = add_surrogates(found.join(attempts, "name"), key)
    made = (mentions.join(values.select("value", "made"), "value").groupBy("_text_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("value", "made"))).alias("_made")))
    made = materialize(made, "privacy-surrogates")
    small = F.broadcast(made) if mentions.count() <= BROADCAST_ROWS else made
    parts = F.arrays_zip(F.split("text", ENTITY).alias("rest"), matches.alias("value"))
    text = F.array_join(F.transform(parts, lambda part: F.concat(
        part["rest"], F.coalesce(F.element_at("_made", part["value"]), F.lit("")))), "")
    changed = (docs.withColumn("_text_id", F.xxhash64("text")).join(small, "_text_id", "left")
               .withColumn("text", F.when(F.col("_made").isNull(), F.col("text")).otherwise(without_titles(text, F.col("_made")))))
    if "n_chars" in names:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns).toDF(*names)


def documents_without_private_data(spark: SparkSession, location: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return replace_private(spark.read.parquet(f"{location}/documents.parquet"))
