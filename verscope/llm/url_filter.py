"""Allows or blocks web pages by their URL: by rules, and by a classifier where no rule fits.

The classifier is logistic regression on hashed character n-grams of host and path. Its small
labelled URL table is made of pages that a rule decides, so it carries the rules over to addresses
that resemble them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from verscope.llm.shared import table, unit_interval

#: Host, beginning of the path, and verdict. A rule also holds for subdomains; the longest that fits wins.
RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
SIZES = (3, 4, 5)
SLOTS = 1 << 16
#: Labelled URLs that are read for training, about.
SAMPLE_URLS = 5_000
ROUNDS = 40


def address(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is null or has no ://."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def ruled(host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for own, start, says in sorted(RULES, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        rule, verdict = F.when(fits, own + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def slots(text: str) -> np.ndarray:
    """The slots of a text's n-grams."""
    data = text.encode()
    return np.array([crc32(data[i : i + n]) % SLOTS for n in SIZES for i in range(len(data) - n + 1)], np.int64)


def trained(sample: list[tuple[str, int]]) -> np.ndarray:
    """Weights of the slots and, last, the common one; label 1 stands for block."""
    weights, past = np.zeros(SLOTS + 1), np.full(SLOTS + 1, 1e-6)
    rows = [np.append(slots(text), SLOTS) for text, _ in sample]
    if not rows:
        return weights
    owner, slot = np.repeat(np.arange(len(rows)), [len(row) for row in rows]), np.concatenate(rows)
    share = 1 / np.sqrt([len(row) for row in rows])[owner]
    labels = np.array([label for _, label in sample], float)
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-np.bincount(owner, weights[slot] * share)))
        slope = np.bincount(slot, (labels - chance)[owner] * share, SLOTS + 1) - 0.1 * weights
        past += slope * slope
        weights += 0.3 * slope / np.sqrt(past)
    return weights


def judged(pages: DataFrame) -> DataFrame:
    """One row per row of pages (page_id, url): host, path, rule (null if none fits), verdict, block_score.

    Pages without a usable URL have an empty host and path and are left to the classifier.
    """
    host, path = address(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = ruled(F.col("host"), F.col("path"))
    rows = rows.withColumns({"rule": rule, "said": verdict})
    known = rows.where("said is not null").select(F.concat("host", "path").alias("text"), (F.col("said") == "block").cast("int").alias("label"))
    share = SAMPLE_URLS / max(1, known.count())
    sample = known.where(unit_interval(F.col("text")) < share).distinct().collect()
    weights = trained(sorted((row.text, row.label) for row in sample))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                found = np.append(slots(host + path), SLOTS)
                scores.append(1 / (1 + np.exp(-weights[found].sum() / np.sqrt(len(found)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "block_score"])

    scored = rows.mapInArrow(score, StructType([*rows.schema, StructField("block_score", DoubleType())]))
    guess = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("said", guess).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl, judged by their URL."""
    return judged(table(spark, folder, "pages"))
