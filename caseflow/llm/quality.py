"""Line-first cleaning of documents by quality rules.

Each line is judged by itself: lines that look like navigation, boilerplate, decoration, shouting or
fragments without an end mark are taken out. Documents that lose too much of their text, are too short or
repeat themselves are rejected. Everything is built-in SQL functions, and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.columns import bound, words

#: A character that a word can hold.
_IN_WORD = r"[^\x20\x09-\x0D]"
#: Characters that mark code, markup and decoration rather than prose.
SYMBOLS = r"[#*$%&|<>]"
#: Bars, arrows and bullets that divide the items of menus.
DIVIDERS = r"[|»•]"
#: Up to three words that end without a mark (closing quotes and brackets aside).
FRAGMENT = rf"""^\s*({_IN_WORD}+\s+){{0,2}}{_IN_WORD}*[^\s.!?:;,…。！？"'”’»)\]]\s*$"""
#: At least one capital letter, and no small one or one of a script without capitals.
SHOUTING = r"^[^\p{L}]*\p{Lu}[^\p{Ll}\p{Lo}]*$"
#: Notices that pages repeat whatever their subject.
BOILERPLATE = (r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|(?:we|site) uses? cookies|accept (?:all )?cookies"
               r"|cookie (?:policy|settings|preferences)|enable (?:javascript|cookies)|lorem ipsum")

MIN_WORDS = 50
#: Largest shares: words in repeated runs of three; a line's symbols and dividers per character; text removed.
MAX_REPEATED, MAX_SYMBOLS, MAX_DIVIDERS, MAX_REMOVED = 0.5, 0.05, 0.03, 0.3
#: Share of a line's characters in notices from which the line is a notice itself, not prose that mentions one.
MIN_NOTICE = 0.2


def line_fails(line: Column) -> Column:
    """Whether a line breaks a line rule. Blank lines break none."""
    length = F.char_length(line)
    is_notice = line.rlike(BOILERPLATE) & (length - F.char_length(F.regexp_replace(line, BOILERPLATE, "")) >= length * MIN_NOTICE)
    return (line.rlike(FRAGMENT) | line.rlike(SHOUTING) | (F.regexp_count(line, F.lit(SYMBOLS)) > length * MAX_SYMBOLS)
            | (F.regexp_count(line, F.lit(DIVIDERS)) > length * MAX_DIVIDERS) | is_notice)


def repeated_words(word_list: Column) -> Column:
    """How many words lie in runs of three words that occur at least twice in the list."""
    def repeated_places(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(ordered, lambda s: F.filter(
            s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    runs = bound(word_list, lambda w: F.when(F.size(w) > 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))
    some = bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeated_places(r)))
    return F.coalesce(bound(some, covered), F.lit(0))


def measures(text: Column) -> Column:
    """A struct with the measures of a text and its cleaned form; see :func:`score_quality`."""
    def of_lines(lines: Column) -> Column:
        full = F.filter(lines, lambda x: x.rlike(_IN_WORD))
        return bound(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).cast("long").alias("n_repeat_words"))

    def of_text(body: Column) -> Column:
        lines = F.split(body, "\n")
        return F.struct(
            bound(words(body), of_words).alias("w"), F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bound(lines, of_lines).alias("n_dup_lines"), F.char_length(body).alias("length"),
            F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n").alias("clean_text"))

    return bound(F.coalesce(text, F.lit("")), of_text)


def score_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text, its cleaned form and the verdict.

    Columns added: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in runs of three that occur twice),
    ``base_failed`` (under 50 words, or over half of them repeated), ``clean_text`` (the lines that break no
    line rule) and ``kept``: false after ``base_failed`` or if cleaning removes over 30 % of the text. Null
    texts count as empty, and empty texts fail. Columns of ``docs`` with these names are replaced.
    """
    # A generator keeps the optimizer from computing the struct again for each of its fields.
    docs = docs.drop("_measures").select("*", F.explode(F.array(measures(docs[text]))).alias("_measures"))
    m = F.col("_measures")
    n = m["w"]["n_words"]
    failed = (n < MIN_WORDS) | (m["w"]["n_repeat_words"] > n * MAX_REPEATED)
    removed = m["length"] - F.char_length(m["clean_text"])
    return docs.withColumns({
        "n_words": n, "word_chars": m["w"]["word_chars"], "n_symbols": m["n_symbols"], "n_dup_lines": m["n_dup_lines"],
        "n_repeat_words": m["w"]["n_repeat_words"], "base_failed": failed, "clean_text": m["clean_text"],
        "kept": ~failed & (removed <= m["length"] * MAX_REMOVED),
    }).drop("_measures")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")
