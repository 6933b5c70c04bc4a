"""Personal data: every detected entity gets a surrogate of the same type and format.

Surrogates derive from a secret key, so one entity has the same surrogate in every document
and run, and two entities never share one. All of it is DataFrame functions.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import WorkTables

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}.-]+\.\p{L}{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)"
NUMBER = r"(?<![\p{L}\d])(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}|\d{3}-\d{2}-\d{4})(?![\p{L}\d])"

#: Given names by gender and script; a surrogate comes from the list that has the name.
GIVEN_NAMES = {
    "female latin": "Alice Anna Barbara Carmen Claire Elena Emily Emma Hannah Isabel Julia Laura Lucia Marie Mary Olivia Sarah Sofia Susan Ursula".split(),
    "male latin": "Antonio Carlos David Friedrich Georg Hans James Jean John Juan Karl Louis Michael Miguel Paul Peter Pierre Robert Thomas William".split(),
    "female cyrillic": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "male cyrillic": "Александр Владимир Дмитрий Иван Михаил Николай Пётр Сергей".split(),
}
SYLLABLES = {
    "latin": "ba den fi gor hal jen ka lin mar no pe ros sen tam vel wi".split(),
    "cyrillic": "ба ве гор да жи зен ка лин ма но пет ро са тов фе ха".split(),
}
#: Endings of surnames that show a gender.
SURNAME_ENDS = {"female cyrillic": "ова", "male cyrillic": "ов"}
_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names)
NAME = rf"(?<!\p{{L}})(?:{_GIVEN}) \p{{Lu}}\p{{Ll}}++(?:-\p{{Lu}}\p{{Ll}}++)?(?!\p{{L}})"

ENTITY = "|".join([EMAIL, ADDRESS, PHONE, NUMBER, NAME])
#: Also the words that can be a part of a name found elsewhere in the text.
MENTION = ENTITY + r"|(?<!\p{L})\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?(?!\p{L})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def entity_of(value: Column) -> Column:
    """What a mention stands for, whatever way it is written.

    Addresses are in lower case, numbers are their digits, those without a country code being
    of +1. A name stands for its surname, after one given name for all that share its endings.
    """
    out = F.when(value.contains("@"), F.lower(value)).when(value.rlike(rf"^{ADDRESS}$"), value)
    out = out.when(value.startswith("+"), F.concat(F.lit("+"), _digits(value)))
    out = out.when(value.rlike(r"^(\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$"), F.concat(F.lit("+1"), _digits(value)))
    first = {}
    for kind, names in GIVEN_NAMES.items():
        given = first.setdefault(SURNAME_ENDS.get(kind, ""), names[0])
        out = out.when(F.substring_index(value, " ", 1).isin(names), F.concat(F.lit(f"{given} "), F.substring_index(value, " ", -1)))
    return out.otherwise(_digits(value))


def new_given_names(key: str) -> dict[str, str]:
    """Another given name of the same list for each; no two get the same."""
    out = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda n: sha256(f"{key}\x1f{n}".encode()).digest())
        out |= dict(zip(order, [*order[1:], order[0]], strict=True))
    return out


def written_as(value: Column, entity: Column, surrogate: Column, key: str) -> Column:
    """The pairs ``(value, new)`` for a mention: itself as its entity's surrogate and, for a name, each of its parts."""

    def pair(value: Column, new: Column) -> Column:
        return F.struct(value.alias("value"), new.alias("new"))

    given, surname = F.substring_index(value, " ", 1), F.substring_index(value, " ", -1)
    names = F.create_map(*[F.lit(x) for both in new_given_names(key).items() for x in both])
    new_given, new_surname = F.try_element_at(names, given), F.substring_index(surrogate, " ", -1)
    name = F.array(pair(value, F.concat_ws(" ", new_given, new_surname)), pair(given, new_given), pair(surname, new_surname))
    # A number without its country code has the last digits of the whole one; those that a surrogate has more come last.
    size, digits = F.length(_digits(entity)), _digits(surrogate)
    skipped = size - F.length(_digits(value))

    def one(c: Column, i: Column) -> Column:
        at = skipped + F.length(_digits(F.substring(value, F.lit(1), i + 1)))
        return F.when(c.rlike(r"^\d$"), F.substring(digits, at, F.lit(1))).otherwise(c)

    number = F.concat(F.array_join(F.transform(F.split(value, ""), one), ""), F.substring(digits, size + 1, F.length(digits)))
    whole = value.contains("@") | value.rlike(rf"^{ADDRESS}$")
    return F.when(whole, F.array(pair(value, surrogate))).when(new_given.isNotNull(), name).otherwise(F.array(pair(value, number)))


def _fill(value: Column, digest: Column) -> Column:
    """Digits for digits, letters for letters in their case, everything else as it is."""
    digits = F.translate(digest, "abcdef", "012345")
    letters = F.translate(digest, "0123456789abcdef", "etaoinshrdlucmfw")

    def one(c: Column, i: Column) -> Column:
        at = i % 64 + 1
        digit, letter = F.substring(digits, at, F.lit(1)), F.substring(letters, at, F.lit(1))
        return (
            F.when(c.rlike(r"^\d$"), digit).when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter).otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _pick(options: list[str], digest: Column, place: int) -> Column:
    """One of the options, by four hexadecimal digits of the digest."""
    number = F.conv(F.substring(digest, place, 4), 16, 10).cast("int")
    return F.get(F.array(*map(F.lit, options)), number % len(options))


def surrogate(value: Column, key: str, attempt: int) -> Column:
    """The replacement of one entity: same type, format, gender and script.

    It grows with the attempts, so that there is always a free one: an e-mail address by a
    letter each, a surname by a syllable, a number by a digit after eight attempts.

    An e-mail address keeps its top-level domain, an IP address stays valid, a phone number
    keeps its country code's first digit, a name its given name.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), value, F.lit(str(attempt))), 256)
    octets = [F.conv(F.substring(digest, 1 + 2 * k, 2), 16, 10).cast("int") for k in range(4)]
    address = F.concat_ws(".", 1 + octets[0] % 223, *octets[1:])
    ending = F.regexp_extract(value, r"\.\p{L}+$", 0)
    more = F.translate(F.substring(digest, 30, min(attempt, 35)), "0123456789", "ghijklmnop")
    email = F.concat(more, _fill(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), digest), ending)
    more_digits = F.translate(F.substring(digest, 30, min(max(attempt - 8, 0), 35)), "abcdef", "012345")
    phone = F.concat(F.substring(value, 1, 2), _fill(F.substring(value, F.lit(3), F.length(value)), digest), more_digits)
    out = F.when(value.contains("@"), email).when(value.rlike(rf"^{ADDRESS}$"), address).when(value.startswith("+"), phone)
    for kind, names in GIVEN_NAMES.items():
        syllables = SYLLABLES[kind.split()[1]]
        surname = F.concat(*[_pick(syllables, digest, 5 + 4 * k) for k in range(4 + min(attempt, 11))], F.lit(SURNAME_ENDS.get(kind, "")))
        own = F.substring_index(value, " ", 1).isin(names)
        out = out.when(own, F.concat(F.substring_index(value, " ", 1), F.lit(" "), F.initcap(surname)))
    return out.otherwise(F.concat(_fill(value, digest), more_digits))


def assign_surrogates(spark: SparkSession, values: DataFrame, key: str) -> DataFrame:
    """``(value, surrogate)`` for the distinct entities in ``values(value)``.

    A surrogate that another entity has too, or that is itself an entity of the corpus, is
    drawn again with the next attempt number until none is left, so distinct entities stay
    distinct. Of those that share one, the first entity in string order keeps it.
    """
    work = WorkTables(spark, "surrogates")
    values = work.save(values.where(F.col("value").isNotNull()).distinct(), "values")
    settled, attempt = None, 0
    open_ = values
    while True:
        drawn = open_.select("value", surrogate(F.col("value"), key, attempt).alias("surrogate"))
        drawn = work.save(drawn, f"drawn-{attempt}")
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("value"))
        good = first.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if settled is not None:
            good = good.join(settled.select("surrogate"), "surrogate", "left_anti")
        good = work.save(good.select("value", "surrogate"), f"settled-{attempt}")
        settled = good if settled is None else settled.unionByName(good)
        open_ = work.save(drawn.join(good, "value", "left_anti").select("value"), f"open-{attempt}")
        if open_.isEmpty():
            return settled
        attempt += 1


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replacements as ``n_entities``.

    Found are e-mail and IP addresses, phone, card and social-security numbers, and known
    given names followed by a surname; the given name or surname alone is then replaced in the
    same text too. An entity has one surrogate however it is written. Texts without any come back unchanged; a null text
    stays null with 0 entities. Rows are matched by their text, so repeated rows and ids
    without a value are treated alike. Other columns are kept.
    """
    work = WorkTables(spark, "personal-data")
    found = docs.select("text", F.regexp_extract_all("text", F.lit(ENTITY), 0).alias("found")).where(F.size("found") > 0)
    found = work.save(found.select(F.sha2("text", 256).alias("_text"), F.array_distinct("found").alias("found")).distinct(), "found")
    single = found.select("_text", F.explode("found").alias("mention")).withColumn("value", entity_of(F.col("mention")))
    names = work.save(assign_surrogates(spark, single.select("value"), key), "names")
    new = written_as(F.col("mention"), F.col("value"), F.col("surrogate"), key)
    pairs = single.join(names, "value").groupBy("_text").agg(F.sort_array(F.flatten(F.collect_list(new))).alias("pairs"))
    first = F.filter("pairs", lambda x, i: (i == 0) | (F.get("pairs", i - 1)["value"] != x["value"]))
    maps = work.save(pairs.select("_text", F.map_from_entries(first).alias("_names")), "maps")

    matches = F.regexp_extract_all("text", F.lit(MENTION), 0)
    gaps = F.split("text", MENTION, -1)
    new = F.concat(
        F.array_join(F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, v: F.concat(gap, F.coalesce(F.col("_names")[v], v))), ""),
        F.element_at(gaps, -1),
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", F.sha2("text", 256).alias("_text"))
    joined = rows.join(maps, "_text", "left")
    text = F.when(F.col("_names").isNull(), F.col("text")).otherwise(new)
    count = F.when(F.col("_names").isNull(), 0).otherwise(F.size(F.filter(matches, lambda v: F.col("_names")[v].isNotNull()))).cast("long")
    kept = [c for c in docs.columns if c != "n_entities"]
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in kept], count.alias("n_entities"))
