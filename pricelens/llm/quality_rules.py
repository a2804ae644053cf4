"""Document quality by distribution divergence, in built-in Spark functions only.

A document is compared with the ordinary text of its language in two ways: the
shares of character classes, and the shares of the language's most common
words. Both distances are Jensen-Shannon distances (0: equal, 1: nothing in
common). The language references come from all documents of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import join_small
from pricelens.session import materialize

MIN_WORDS = 50
COMMON_SHARE = 0.003
COMMON_COUNT = 10
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.45

SYMBOLS = r"[^#*$%&|<>]+"
BLANKS = " \t\n\u000b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    parts = F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    ``words`` must be a column of the input, not an expression, which would be
    computed again for every window.
    """
    def windows(w: Column) -> Column:
        first = F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0)))
        return F.transform(first, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"])
                         | (x["h"] == F.get(s, k + 1)["h"]))
        places = F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.size(F.array_distinct(places)).cast("long")

    def count(h: Column) -> Column:
        placed = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(placed), covered))

    return let(windows(words), count)


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def entropy_term(p: Column, q: Column) -> Column:
    """One side's share of the Jensen-Shannon divergence at one histogram cell."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)


def class_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of class counts to the reference shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return let(F.greatest(total, F.lit(1.0)), lambda n: F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(counts, reference, lambda c, q: entropy_term(c / n, q) + entropy_term(q, c / n)),
        F.lit(0.0), lambda a, x: a + x) / 2)))


def word_distance(words: Column, reference: Column, listed: list[str]) -> Column:
    """Jensen-Shannon distance of common-word shares; all other words are one cell.

    ``listed`` holds the common words of every language, for a quick first test.
    """
    def shares(s: Column) -> Column:
        starts = F.filter(F.transform(s, lambda w, i: F.when(
            (i == 0) | (w != F.get(s, i - 1)), i)), lambda i: i.isNotNull())
        return F.filter(let(starts, lambda b: F.transform(b, lambda i, k: F.struct(
            F.element_at(reference, F.get(s, i)).alias("q"),
            (F.coalesce(F.get(b, k + 1), F.size(s)) - i).alias("n")))), lambda x: x["q"].isNotNull())

    def distance(found: Column, n: Column) -> Column:
        def total(f: Callable[[Column], Column]) -> Column:
            return F.aggregate(found, F.lit(0.0), lambda a, x: a + f(x))

        rest_p = 1 - total(lambda x: x["n"] / n)
        listed = F.aggregate(F.map_values(reference), F.lit(0.0), lambda a, x: a + x)
        unseen = listed - total(lambda x: x["q"])
        both = total(lambda x: entropy_term(x["n"] / n, x["q"]) + entropy_term(x["q"], x["n"] / n))
        rest = entropy_term(rest_p, 1 - listed) + entropy_term(1 - listed, rest_p)
        return F.sqrt(F.greatest(F.lit(0.0), (both + rest + unseen) / 2))

    common = F.sort_array(F.filter(words, lambda w: w.isin(listed)))
    return let(let(common, shares), lambda x: distance(x, F.greatest(F.size(words), F.lit(1))))


def class_counts(text: Column, solid: Column) -> Column:
    """Counts of other letters, capitals, digits, markup symbols and other characters.

    White space isn't counted; ``solid`` is the number of the other characters.
    """
    def rest(r: Column) -> Column:
        digits = F.char_length(F.regexp_replace(r, r"\P{Nd}+", ""))
        symbols = F.char_length(F.regexp_replace(r, SYMBOLS, ""))
        capitals = F.char_length(F.regexp_replace(text, r"\P{Lu}+", ""))
        return F.array(*[x.cast("double") for x in (
            solid - F.char_length(r) - capitals, capitals, digits, symbols,
            F.char_length(r) - digits - symbols)])

    return let(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", ""), rest)


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per language: shares of the character classes and of the most common words.

    Every word of every document counts. A word is common when it makes up at
    least 0.3 % of its language's words, ten or more, so a language lists 333
    at most.
    Returns _lang (empty for null), _classes and _common.
    """
    words = (docs.select(F.coalesce(lang_col, F.lit("")).alias("_lang"),
                         F.explode(words_of(F.col(text_col))).alias("w"))
             .groupBy("_lang", "w").agg(F.count("*").alias("n")))
    sums = [F.sum(F.get("c", F.lit(k)) * F.col("n")).alias(f"c{k}") for k in range(5)]
    # Rare words only matter by their characters: one row for all of them.
    listed = materialize(
        words.withColumn("c", class_counts(F.col("w"), F.char_length("w")))
        .groupBy("_lang", F.when(F.col("n") >= COMMON_COUNT, F.col("w")).alias("w"))
        .agg(F.sum("n").alias("n"), *sums))
    totals = listed.groupBy("_lang").agg(
        F.sum("n").alias("total"), F.array(*[F.sum(f"c{k}") for k in range(5)]).alias("sums"))
    common = (join_small(listed.filter("w is not null"), totals.select("_lang", "total"), "_lang")
              .filter(F.col("n") >= COMMON_SHARE * F.col("total")).groupBy("_lang")
              .agg(F.map_from_entries(F.collect_list(F.struct("w", F.col("n") / F.col("total"))))
                   .alias("_common")))
    return totals.join(common, "_lang", "left").select(
        "_lang", F.transform("sums", lambda x: x / F.aggregate("sums", F.lit(0.0), lambda a, y: a + y))
        .alias("_classes"),
        F.coalesce("_common", F.create_map().cast("map<string,double>")).alias("_common"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """Base counts, distances and the verdict for every document.

    Returns id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance and word_distance, one row per input row.
    Fewer than 50 words, or more than half of the words in repeated three-word
    windows, fail. Other documents are dropped when either distance is above
    its limit. Null texts count as empty (zeros, failed); documents without a
    language are compared with each other.
    """
    words = docs.select(F.coalesce(lang_col, F.lit("")).alias("_lang"), F.col(id_col).alias("_id"),
                        F.coalesce(text_col, F.lit("")).alias("_text"),
                        words_of(F.coalesce(text_col, F.lit(""))).alias("_words"))
    references = materialize(language_references(docs, text_col, lang_col))
    listed = [r[0] for r in references.select(F.explode(F.map_keys("_common"))).distinct().collect()]
    rows = join_small(words.withColumn("_solid", F.char_length(F.array_join("_words", ""))),
                      references, "_lang", "left")
    classes = class_counts(F.col("_text"), F.col("_solid"))
    counted = rows.select(
        F.col("_id").alias(id_col), F.size("_words").cast("long").alias("n_words"),
        F.col("_solid").cast("long").alias("word_chars"), classes.alias("_counts"), "_classes",
        repeated_lines(F.col("_text")).alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.when(F.size("_words") >= MIN_WORDS, word_distance(F.col("_words"), F.col("_common"), listed))
        .alias("word_distance"))
    counted = counted.select(
        "*", F.get("_counts", F.lit(3)).cast("long").alias("n_symbols"),
        F.when(F.col("n_words") >= MIN_WORDS, class_distance(F.col("_counts"), F.col("_classes")))
        .alias("class_distance"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(near, F.lit(True)))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "class_distance", "word_distance"))
