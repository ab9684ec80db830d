"""Line-first cleaning: bad lines go, then documents that lost too much of their text.

Built-in functions only, so the rules run inside the scan's tasks without a
shuffle and without Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Phrases of page furniture: consent banners, menus, legal footers.
BOILERPLATE = (
    "accept cookies", "accept all cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "all rights reserved", "enable javascript", "click here", "read more", "sign up", "log in", "subscribe to",
    "share this", "back to top", "lorem ipsum",
)

#: A document is rejected if more than this share of its characters goes.
MOST_LOST = 0.5
LEAST_WORDS = 50

#: Name of the column that holds a document's counts and verdict.
VERDICT = "_quality"


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed a single time for each row."""
    return F.transform(F.array(value), use)[0]


def has_boilerplate(text: Column) -> Column:
    """True if a text holds a phrase of page furniture as whole words, in either case."""
    whole = rf"\b({'|'.join(BOILERPLATE)})\b"
    return once(F.lower(text), lambda low: reduce(or_, (F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE)) & low.rlike(whole))


def line_fails(line: Column, furnished: Column) -> Column:
    """True for lines that are navigation, decoration or boilerplate.

    - navigation: items between bars or arrows, at most five words to an item;
    - punctuation: more than one symbol or repeated mark to three words;
    - boilerplate: a line of up to 30 words with a phrase of page furniture,
      looked for only in texts that are ``furnished`` with one.
    """
    words = F.size(F.split(line, " "))
    bars = F.regexp_count(line, F.lit("[|»›•→]"))
    marks = F.regexp_count(line, F.lit(r"[#*$%&<>{}\\~^]+|[!?]{2,}"))
    crowded = line.rlike(r"[|»›•→#*$%&<>{}\\~^]|[!?]{2}") & ((bars > 0) & (bars * 5 >= words) | (marks * 3 > words))
    return crowded | furnished & (words <= 30) & has_boilerplate(line)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words found twice or more.

    Windows are compared by 64-bit hashes. Sorting brings equal ones together;
    if many differ, they are sorted with their places, else a scan finds the
    places. Each repeated window adds the words that the one before it did not
    cover.
    """

    def covered(windows: Column) -> Column:
        def places(repeated: Column) -> Column:
            few = F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i)), lambda i: i.isNotNull())
            placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
            many = once(placed, lambda s: F.sort_array(F.transform(
                F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"])))
            return F.when(F.size(repeated) <= 16, few).otherwise(many)

        repeated = once(F.sort_array(windows), lambda s: F.array_distinct(F.filter(s, lambda h, k: h == F.get(s, k + 1))))
        return once(once(repeated, places), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.coalesce(F.least(F.get(p, k + 1) - at, F.lit(3)), F.lit(3))), F.lit(0), lambda total, n: total + n))

    windows = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    return once(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column named by ``VERDICT``.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, clean_text (the lines that pass), lost (share of characters
    removed) and kept. A null or empty text has no words and is not kept.
    Rows are judged one by one, so repeated rows get the same verdict.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n")
    full = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    good = once(has_boilerplate(text), lambda furnished: F.filter(lines, lambda line: ~line_fails(line, furnished)))
    split = docs.withColumn(VERDICT, F.struct(
        F.array_remove(F.split(text, SPACE), "").alias("words"), full.alias("full"),
        good.alias("good")))
    words, full, good = (F.col(f"{VERDICT}.{x}") for x in ("words", "full", "good"))
    clean = F.array_join(good, "\n")
    counted = split.withColumn(VERDICT, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        once(words, repeated_words).cast("long").alias("n_repeat_words"),
        clean.alias("clean_text"),
        (1 - F.length(clean) / F.greatest(F.length(text), F.lit(1))).alias("lost")))
    q = F.col(VERDICT)
    failed = (q["n_words"] < LEAST_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    return counted.withColumn(VERDICT, q.withField("base_failed", failed).withField("kept", ~failed & (q["lost"] <= MOST_LOST)))


def document_quality(spark, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = with_quality(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(F.col(f"{VERDICT}.{x}") for x in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")))
