"""Quality rules: counts over the whole text, and divergence from the language's usual text.

All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import WorkTables

#: So many of a language's most common words are compared.
COMMON = 10
#: Entries of the sketch that finds them: a word with a thousandth of a language's words isn't missed.
TRACKED = 4096
#: Character classes; what is left over is a class of its own.
CLASSES = {"upper": r"\p{Lu}", "letter": r"[\p{L}\p{M}&&\P{Lu}]", "digit": r"\p{N}", "space": r"\s"}
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in the text, the first included."""

    def runs(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= window, F.sequence(F.lit(1), F.size(hashes) - window + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda s: _let(F.sort_array(F.transform(F.filter(s, lambda x, j: _twin(s, x, j)), lambda x: x["i"])), spread))

    def _twin(s: Column, x: Column, j: Column) -> Column:
        before, after = F.get(s, j - 1)["h"] == x["h"], F.get(s, j + 1)["h"] == x["h"]
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    def spread(starts: Column) -> Column:
        new = F.transform(starts, lambda p, k: F.least(F.lit(window), p - F.coalesce(F.get(starts, k - 1), p - window)))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(
        runs(hashes), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))
    )).cast("long")


def frequent_words(docs: DataFrame, most: int = 2 * COMMON) -> dict[str, list[str]]:
    """The most frequent words of each language in ``docs(text, lang)``, counted over all texts; words without a letter are left out.

    The counts come from a sketch, so words of nearly equal counts may change places; take more
    than are needed and count those.
    """
    words = F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")
    rows = docs.where(F.col("lang").isNotNull()).select("lang", words)
    top = rows.groupBy("lang").agg(F.expr(f"approx_top_k(word, {3 * most}, {TRACKED})").alias("top")).collect()
    return {r.lang: sorted([x[0] for x in r.top if any(map(str.isalpha, x[0]))][:most]) for r in top}


def by_language(values: dict[str, list], kind: str) -> Column:
    """The array that belongs to the row's language, null if there is none."""
    entries = [x for name, own in sorted(values.items()) for x in (F.lit(name), F.array(*map(F.lit, own)).cast(kind))]
    return F.try_element_at(F.create_map(*entries), F.col("lang")) if entries else F.lit(None).cast(kind)


def measure(docs: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """Counts over each whole text of ``docs(doc_id, text, lang)``; a null text has no words.

    ``word_counts`` has those of the words that ``common`` names for the text's language.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select("doc_id", "lang", text.alias("text"), words.alias("words"), lines.alias("lines"))
    # The common words alone, each between two blanks, so that they can be counted one by one.
    hits = F.filter(F.transform("words", F.lower), lambda w: w.isin(sorted({w for own in common.values() for w in own})))
    hits = F.concat(F.lit(" "), F.array_join(hits, "  "), F.lit(" "))

    def count(hits: Column, word: Column) -> Column:
        left = F.replace(hits, F.concat(F.lit(" "), word, F.lit(" ")), F.lit(""))
        return ((F.octet_length(hits) - F.octet_length(left)) / (F.octet_length(word) + 2)).cast("long")

    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length("text").cast("long").alias("n_chars"),
        F.array(*[F.regexp_count("text", F.lit(c)).cast("long") for c in CLASSES.values()]).alias("class_counts"),
        _let(hits, lambda h: F.transform(by_language(common, "array<string>"), lambda w: count(h, w))).alias("word_counts"),
    )


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda a, b: a + b)
    return F.when(total.isNotNull(), F.sqrt(F.least(F.greatest(total, F.lit(0.0)), F.lit(2.0)) / 2))


def _shares(counts: Column, total: str) -> Column:
    """The counts and what they leave of the total, as shares of it."""
    rest = F.col(total) - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(F.col(total), F.lit(1)))


def judge_quality(
    spark: SparkSession,
    docs: DataFrame,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_class_distance: float = 0.22,
    max_word_distance: float = 0.28,
    class_guard: int = 100,
    word_guard: int = 200,
    min_references: int = 10,
) -> DataFrame:
    """The counts of ``measure`` for each row, with ``base_failed``, both distances and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those that repeat
    themselves. The others are compared with the usual text of the languages in ``lang``: the
    mean histograms of a language's documents of ``word_guard`` words or more, over all of them.
    A language with fewer than ``min_references`` of these has no usual text.

    ``class_distance`` is that of the character classes to the nearest language.
    ``word_distance`` is that of the most common words of the document's own language to their
    usual shares, and null if the language isn't given or has no usual text. A text is dropped
    if one of them is too large; the guards spare texts of too few words to tell. If no language
    has a usual text, both distances are null.
    """
    common = frequent_words(docs)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    rows = measure(docs, common).withColumn("base_failed", failed)
    rows = WorkTables(spark, "text-quality").save(rows, "measures")
    rows = rows.withColumn("classes", _shares(F.col("class_counts"), "n_chars"))

    usual = rows.where(~F.col("base_failed") & (F.col("n_words") >= word_guard) & F.col("lang").isNotNull())
    classes = F.array(*[F.avg(F.col("classes")[k]) for k in range(len(CLASSES) + 1)]).alias("classes")
    means = usual.groupBy("lang").agg(F.count("*").alias("n"), classes)
    references = sorted(means.where(F.col("n") >= min_references).collect())  # at most one row for each language
    # Texts with none of the frequent words are no prose and would water down the usual shares.
    prose = usual.where(F.exists("word_counts", lambda n: n > 0))
    share = prose.select("lang", F.posexplode(F.transform("word_counts", lambda n: n / F.col("n_words"))).alias("place", "share"))
    share = share.groupBy("lang", "place").agg(F.avg("share").alias("mean"), F.stddev_pop("share").alias("spread"))
    # The subject of a few documents may be frequent too, but the others hardly name it.
    steady = {(r.lang, r.place): r.mean for r in share.collect() if r.mean > r.spread}
    places, words = {}, {}
    for r in references:
        own = sorted((-mean, place) for (lang, place), mean in steady.items() if lang == r.lang)[:COMMON]
        places[r.lang] = [place for _, place in own]
        own = [-mean for mean, _ in own]
        words[r.lang] = [*own, 1 - sum(own)]

    known = F.array(*[F.array(*map(F.lit, r.classes)) for r in references]).cast("array<array<double>>")
    rows = rows.withColumn("class_distance", F.array_min(F.transform(known, lambda r: divergence(F.col("classes"), r))))
    counts = F.transform(by_language(places, "array<int>"), lambda k: F.get("word_counts", k))
    rows = rows.withColumn("word_distance", divergence(_shares(counts, "n_words"), by_language(words, "array<double>")))
    odd = ((F.col("n_words") >= class_guard) & (F.col("class_distance") > max_class_distance)) | (
        (F.col("n_words") >= word_guard) & (F.col("word_distance") > max_word_distance)
    )
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).drop(
        "class_counts", "word_counts", "classes", "n_chars"
    )
