"""Quality rules from the distribution of characters and common words.

Prose of a language has typical shares of capitals, digits, marks and function
words. A document's histograms are compared with those of its language by the
Jensen-Shannon distance; lists of symbols, shouting and word salad lie far off.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import staged

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[^#*$%&|<>]+"

#: The most common function words per language. Languages listed here are judged.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich",
    "en": "the of and to in a is that it for",
    "es": "de la que el en y a los se del",
    "fr": "de la le et les des en un une que",
}
WORD_BINS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

#: Documents with fewer words fail; histograms of so few words say nothing.
LEAST_WORDS = 50
#: Common words are compared from this many words on.
LEAST_WORDS_FOR_HISTOGRAM = 150
#: A document fails if more than this percentage of its words stands in repeated windows.
MOST_REPEATED = 50
#: Largest Jensen-Shannon distances (0 to 1) from the language's usual histogram.
MOST_CHARACTER_DISTANCE = 0.20
#: The same for texts under LEAST_WORDS_FOR_HISTOGRAM, where a few numbers weigh much.
MOST_CHARACTER_DISTANCE_SHORT = 0.30
#: A text fails if its common words are as far from the usual as with this share of their usual number.
LEAST_COMMON_WORDS = 0.1
#: Common words are compared where at least so many are usual in a text of that length; fewer vary too much.
LEAST_USUAL_COMMON_WORDS = 20


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """function(value) with the value computed once, also where a lambda uses it for each element."""
    return F.element_at(F.transform(F.array(value), function), 1)


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur more than once.

    Each window's hash and its place share one 64-bit number, so sorting the
    numbers puts equal windows side by side without leaving the row.
    """
    size = F.size(words)
    bits = F.greatest(F.ceil(F.log2(size + F.lit(1))), F.lit(1)).cast("int")

    def count(of: Column) -> Column:
        words, bits = of["words"], of["bits"]
        place = lambda i: F.call_function("get", words, i)
        packed = F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(place(i), place(i + 1), place(i + 2)), bits).bitwiseOR(i.cast("long")),
        )

        def places(windows: Column) -> Column:
            same = lambda a, b: F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
            other = lambda i: F.call_function("get", windows, i)
            twice = F.filter(windows, lambda w, i: F.coalesce(same(w, other(i - 1)), F.lit(False)) | F.coalesce(same(w, other(i + 1)), F.lit(False)))
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            return F.transform(twice, lambda w: w.bitwiseAND(mask))

        covered = lambda at: F.size(F.array_distinct(F.concat(at, F.transform(at, lambda p: p + 1), F.transform(at, lambda p: p + 2))))
        return bound(bound(F.sort_array(packed), places), covered)

    return F.when(size >= 3, bound(F.struct(words.alias("words"), bits.alias("bits")), count)).otherwise(0).cast("long")


def measures(documents: DataFrame, text_column: str, key_column: str, lang_column: str) -> DataFrame:
    """Counts per document: words, lines, repetition and both histograms."""
    texts = documents.select(
        F.col(key_column).alias("key"), F.col(lang_column).alias("lang"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    split = texts.select(
        "*",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    left = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    common = F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(WORD_BINS)), "  "), F.lit(" "))
    counted = split.select(
        "key", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").alias("n_chars"),
        left(SYMBOLS).cast("long").alias("n_symbols"),
        left(r"[^\p{Lu}]+").alias("n_capitals"),
        left("[^0-9]+").alias("n_digits"),
        left(r"[^!-/:-@\[-`{-~]+").alias("n_marks"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        common.alias("common"),
    )
    occurrences = lambda word: ((F.length("common") - F.length(F.replace("common", F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)).cast("int")
    histogram = lambda *parts: F.array(*[part.cast("int") for part in parts])
    by_word = counted.withColumn("by_word", histogram(*[occurrences(word) for word in WORD_BINS]))
    known = F.aggregate("by_word", F.lit(0), lambda a, b: a + b)
    rest = F.col("word_chars") - F.col("n_capitals") - F.col("n_digits") - F.col("n_marks")
    return by_word.select(
        "key", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        histogram(rest, F.col("n_capitals"), F.col("n_digits"), F.col("n_marks") - F.col("n_symbols"), F.col("n_symbols")).alias("by_character"),
        F.array_append("by_word", F.col("n_words").cast("int") - known).alias("by_word"),
    )


def shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)
    return bound(total, lambda t: F.transform(histogram, lambda n: F.when(t > 0, n / t).otherwise(0.0)))


def references(measured: DataFrame) -> dict[str, dict[str, list[float]]]:
    """The usual histograms of each language in COMMON_WORDS.

    The median share per bin over all documents of the language that are long
    enough: up to half of them may be junk without moving it much. One short
    row per bin reaches the driver.
    """
    own = measured.where(F.col("lang").isin(list(COMMON_WORDS)) & (F.col("n_words") >= LEAST_WORDS_FOR_HISTOGRAM))
    both = own.select("lang", F.posexplode(F.concat(shares(F.col("by_character")), shares(F.col("by_word")))).alias("bin", "share"))
    found: dict[str, list[float]] = {}
    for row in both.groupBy("lang", "bin").agg(F.percentile_approx("share", 0.5, 1000).alias("share")).orderBy("lang", "bin").collect():
        found.setdefault(row["lang"], []).append(row["share"])
    scaled = lambda values: [v / (sum(values) or 1.0) for v in values]
    characters = len(next(iter(found.values()), [])) - len(WORD_BINS) - 1
    return {lang: {"by_character": scaled(v[:characters]), "by_word": scaled(v[characters:])} for lang, v in found.items()}


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two lists of shares, 0 (equal) to 1 (nothing in common)."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def most_word_distance(usual: list[float]) -> float:
    """Distance from the usual word histogram of a text that has only LEAST_COMMON_WORDS of its common words.

    It lies below that of a text without common words, whatever the language's share of them.
    """
    rare = [LEAST_COMMON_WORDS * share for share in usual[:-1]]
    part = lambda a, b: a * math.log2(2 * a / (a + b)) if a > 0 else 0.0
    return math.sqrt(max(0.0, sum(part(a, b) + part(b, a) for a, b in zip([*rare, 1 - sum(rare)], usual, strict=True)) / 2))


def judge(documents: DataFrame, text_column: str = "text", key_column: str = "doc_id", lang_column: str = "lang") -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    windows. Other documents fail if a histogram is farther from that of their
    language than the limits allow. Documents labelled with a language that has
    no reference are judged by the base rules alone; an unlabelled one may match
    any language. Null and empty texts have no words and fail.
    """
    measured = staged(measures(documents, text_column, key_column, lang_column), "measures")
    usual = references(measured)
    literal = lambda values: F.array(*[F.lit(float(v)) for v in values])

    listed = F.coalesce(F.col("lang").isin(list(usual)), F.lit(False))

    def nearest(name: str, measure: Callable[[Column, Column], Column]) -> Column:
        """The least measure of a histogram and a reference: the own language's, or any if that is not known."""
        every = F.array(*[
            F.struct(
                F.lit(lang).alias("lang"), literal(reference[name]).alias("usual"),
                F.lit(most_word_distance(reference["by_word"])).alias("most"), F.lit(1 - reference["by_word"][-1]).alias("common"),
            )
            for lang, reference in usual.items()
        ])
        own = F.filter(every, lambda r: ~listed | (r["lang"] == F.col("lang")))
        return bound(shares(F.col(name)), lambda p: F.array_min(F.transform(own, lambda r: measure(jensen_shannon(p, r["usual"]), r))))

    def by_words(distance: Column, reference: Column) -> Column:
        telling = F.col("n_words") * reference["common"] >= LEAST_USUAL_COMMON_WORDS
        return bound(distance, lambda d: F.struct((telling & (d > reference["most"])).alias("far"), d.alias("distance")))

    if usual:
        word = nearest("by_word", by_words)
        character = nearest("by_character", lambda distance, reference: distance)
    else:
        word, character = F.struct(F.lit(False).alias("far"), F.lit(0.0).alias("distance")), F.lit(0.0)
    judged = measured.select("*", character.alias("character_distance"), word.alias("word"))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    long_enough = F.col("n_words") >= LEAST_WORDS_FOR_HISTOGRAM
    far = (F.col("character_distance") > MOST_CHARACTER_DISTANCE_SHORT) | (
        long_enough
        & ((F.col("character_distance") > MOST_CHARACTER_DISTANCE) | F.col("word.far"))
    )
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(usual))
    return judged.select(
        F.col("key").alias(key_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~(comparable & far)).alias("kept"),
        "character_distance", F.col("word.distance").alias("word_distance"),
    )
