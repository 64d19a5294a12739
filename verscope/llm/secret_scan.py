"""Finds secrets in texts: by the forms of known kinds, and by the entropy of unknown strings.

Long strings of letters and digits are candidates. A window slides over each, and its Shannon
entropy is kept up to date from the counts of the character that enters and the one that leaves.
A string is reported if some window is more random than its character class allows, unless it
matches the allow-list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.llm.shared import let, table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, and its smallest length.
KNOWN = (
    ("assign", ASSIGN, 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Class, pattern of its strings, and the entropy in bits that a window must exceed. About 19 of 20
#: random windows over the class's own alphabet do; for upper case that is base32, the smaller one.
#: One letter case with marks is usual in names and paths, so more is asked of it.
CLASSES = (
    ("entropy_hex", r"^[0-9a-fA-F]+$", 3.0),
    ("entropy_lower", r"^[0-9a-z]+$", 3.54),
    ("entropy_upper", r"^[0-9A-Z]+$", 3.48),
    ("entropy_text", r"^([^A-Z]+|[^a-z]+)$", 3.9),
    ("entropy_text", r".", 3.78),
)
#: Strings that look random but are no secrets: placeholders, alphabets, UUIDs.
ALLOWED = (
    r"(?i)example|placeholder|changeme|your[_-]?key|0123456789|abcdefghij"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


FOUND = "array<struct<start:int,rank:int,end:int,kind:string,match:string,size:int>>"


def matches(text: Column, kind: str, rank: int, pattern: str, group: int = 0) -> Column:
    """The pattern's matches, leftmost first and without overlap, as code-point ranges.

    What lies between the matches, put beside them, gives their positions.
    """
    def ranges(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x))
        rows = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"), sizes.alias("size"))

        def step(state: Column, row: Column) -> Column:
            start = state.at + row.gap
            end = start + F.length(row.match)
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                            row.match.alias("match"), row["size"].alias("size"))
            return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

        zero = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("spans"))
        return F.aggregate(rows, zero, step, lambda state: state.spans)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda x: F.when(F.size(x) > 0, ranges(x)).otherwise(F.array().cast(FOUND)))


def top_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any window of a string of ALPHABET's characters."""
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    weight = lambda n: F.get(weights, n)

    def slide(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            enters, leaves = F.get(codes, at), F.coalesce(F.get(codes, at - window), F.lit(0))
            more, fewer = F.get(state.counts, enters), F.get(state.counts, leaves)
            change = weight(more + 1) - weight(more) - F.when(leaves > 0, weight(fewer) - weight(fewer - 1)).otherwise(0.0)
            total = state.total + F.when(enters == leaves, 0.0).otherwise(change)
            counts = F.transform(state.counts, lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"))
            return F.struct(counts.alias("counts"), total.alias("total"),
                            F.when(at >= window - 1, F.least(state.least, total)).otherwise(state.least).alias("least"))

        zero = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"),
                        F.lit(window * math.log2(window)).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), zero, step, lambda s: math.log2(window) - s.least / window)

    characters = F.filter(F.split(string, ""), lambda c: c != "")
    return let(F.transform(characters, lambda c: F.instr(F.lit(ALPHABET), c)), slide)


def secrets(text: Column) -> Column:
    """All secrets of a text, sorted: (start, rank, end, kind), in code points, the end excluded.

    A null or empty text has none. Strings that overlap a known kind are not reported twice.
    """
    text = F.coalesce(text, F.lit(""))

    def known(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        return F.filter(matches(text, kind, rank, pattern, group), lambda x: x["size"] >= least)

    def others(base: Column) -> Column:
        candidates = F.filter(matches(text, "", len(KNOWN), CANDIDATE), lambda x: (
            x.match.rlike("[0-9]") & x.match.rlike("[A-Za-z]") & ~x.match.rlike(ALLOWED)
            & ~F.exists(base, lambda b: (b.start < x.end) & (x.start < b.end))
        ))
        kind = lambda x: F.coalesce(*(
            F.when(x.match.rlike(pattern), F.when(top_entropy(x.match) > bits, name).otherwise("")) for name, pattern, bits in CLASSES
        ))
        named = F.transform(candidates, lambda x: F.struct(x.start.alias("start"), x["rank"].alias("rank"), x.end.alias("end"), kind(x).alias("kind")))
        return F.filter(named, lambda x: x.kind != "")

    bare = lambda spans: F.transform(spans, lambda x: F.struct(x.start.alias("start"), x["rank"].alias("rank"), x.end.alias("end"), x.kind.alias("kind")))
    base = F.concat(*(known(rank, *form) for rank, form in enumerate(KNOWN)))
    return let(base, lambda base: F.array_sort(F.concat(bare(base), others(base))))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by known kind, and all their places."""
    found = table(spark, folder, "documents").select("doc_id", secrets(F.col("text")).alias("found"))

    def count(rank: int) -> Column:
        return F.size(F.filter("found", lambda x: x["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(KNOWN)]
    base = F.filter("found", lambda x: x["rank"] < len(KNOWN))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
