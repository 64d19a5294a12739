"""Quality rules: repetition inside a text, and lines that many documents of a host share.

A line is boilerplate if it stands in many distinct documents of its host. Copies of one document
share all their lines without being boilerplate, so documents with the same lines count once;
a changed line makes another document. Boilerplate is removed, and a document that is little else
is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.llm.shared import let, spaced_words, table

MIN_WORDS = 20
#: Words of a window, and the share of words in repeated windows that fails a text, in percent.
WINDOW = 8
MAX_REPEATED = 30
#: A line in more distinct documents of its host than this is boilerplate.
LINE_LIMIT = 10
#: A document that keeps less than this share of its characters is rejected.
MIN_LEFT = 0.2


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of words that occur twice or more in the same text."""

    def joined(hashes: Column, distance: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + distance))))

    def count(keys: Column) -> Column:
        """Sorting brings equal windows together; their starts, in order, give the words covered."""
        placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        again = let(placed, lambda p: F.filter(
            p, lambda x, i: F.coalesce(x.key == F.get(p, i - 1).key, F.lit(False)) | F.coalesce(x.key == F.get(p, i + 1).key, F.lit(False))
        ))
        starts = F.array_sort(F.transform(again, lambda x: x["at"]))
        zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        step = lambda s, at: F.struct((s.total + at + window - F.greatest(at, s.end)).alias("total"), (at + window).alias("end"))
        return F.aggregate(starts, zero, step, lambda s: s.total)

    hashes, distance = F.transform(words, lambda w: F.xxhash64(w)), 1
    while distance < window:  # hashes of 2, 4 and 8 words
        hashes, distance = joined(hashes, distance), 2 * distance
    keys = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - window + 1, F.lit(0))))
    return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(count(k)))


def measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    by_word = let(spaced_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    return F.struct(by_word.alias("words"), *(c.cast("long").alias(name) for name, c in counts.items()))


def line_key(host: Column, line: Column) -> Column:
    """One key for a host's lines that differ in nothing but letter case and outer spaces."""
    return F.xxhash64(host, F.lower(F.trim(line)))


def line_keys(host: Column, text: Column) -> Column:
    """Keys of the lines that hold more than spaces."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    return F.transform(lines, lambda line: line_key(host, line))


def boilerplate(docs: DataFrame, host: str, limit: int) -> DataFrame:
    """`key` of each line that stands in more than `limit` documents of a host that differ."""
    keys = docs.select(line_keys(F.col(host), F.col("text")).alias("keys")).where(F.size("keys") > 0)
    lines = keys.select(F.xxhash64("keys").alias("document"), F.explode(F.array_distinct("keys")).alias("key"))
    # Copies are merged first, so no task has to hold all documents of a line.
    return lines.distinct().groupBy("key").agg(F.count("*").alias("documents")).where(F.col("documents") > limit).select("key")


def judged(docs: DataFrame, keep: list[str], host: str = "source", limit: int = LINE_LIMIT) -> DataFrame:
    """The columns to keep, the measures, base_failed, kept, and `cleaned`, the text without boilerplate.

    docs has doc_id, text and the host's column. A null text has no words, so it fails; a null
    host is a host of its own. Rows that repeat a doc_id are judged one by one.
    """
    keys = docs.select("doc_id", F.explode(F.array_distinct(line_keys(F.col(host), F.col("text")))).alias("key"))
    found = keys.join(boilerplate(docs, host, limit), "key").groupBy("doc_id").agg(F.collect_set("key").alias("boilerplate"))

    # Measured before the join, so that only texts that are asked for travel with it.
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    sizes = F.transform(lines, lambda line: F.struct(line_key(F.col(host), line).alias("key"), F.length(line).alias("chars")))
    measured = docs.select("doc_id", *(F.col(c).alias(f"kept_{c}") for c in keep), measures(F.col("text")).alias("m"),
                           F.col("text").alias("whole"), F.col(host).alias("host"), sizes.alias("sizes"))
    rows = measured.join(found, "doc_id", "left")
    left = F.filter("sizes", lambda x: ~F.array_contains("boilerplate", x.key))
    chars = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda n, line: n + line.chars)
    depleted = F.col("boilerplate").isNotNull() & (chars(left) < MIN_LEFT * chars(F.col("sizes")))
    cleaned = F.array_join(F.filter(F.split("whole", "\n"), lambda line: ~F.array_contains("boilerplate", line_key(F.col("host"), line))), "\n")
    failed = (F.col("m.words.n_words") < MIN_WORDS) | (100 * F.col("m.words.n_repeat_words") > MAX_REPEATED * F.col("m.words.n_words"))
    return rows.select(
        *(F.col(f"kept_{c}").alias(c) for c in keep), "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.n_dup_lines",
        "m.words.n_repeat_words", failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
        F.when(F.col("boilerplate").isNull(), F.col("whole")).otherwise(cleaned).alias("cleaned"),
    )


def cleaned(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without boilerplate; n_chars, if there, follows the text."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    kept = judged(docs.select("doc_id", "text", "source", rest), ["row"]).where("kept")
    changed = {"text": F.col("cleaned"), "n_chars": F.when(F.col("cleaned") == F.col("row.text"), F.col("row")["n_chars"]).otherwise(F.length("cleaned"))}
    return kept.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and boilerplate measures of each document, and whether it is fit to keep."""
    return judged(table(spark, folder, "documents"), ["doc_id"]).drop("cleaned")
