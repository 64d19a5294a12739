"""Mines phrases whose words stand together more often than chance has it, for each language.

Every run of words gets a fingerprint: polynomials over the words' bytes and then over the words,
whose prefix sums give any run in one subtraction. Fingerprints are counted in three passes, first
of words, then of pairs and then of longer runs. A run can only be frequent if all runs inside it
are, so each pass leaves out most of the text by what the one before it found. What it found goes
to the tasks as bits at the fingerprints' places, in a table of limited size; a fuller table lets
more runs through, but loses none.

A last pass reads the words behind frequent fingerprints and counts them as text. So two phrases
that share a fingerprint are told apart, and only phrases that may be frequent are ever written out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verscope.llm.shared import settled, table, texts, word_ids

#: A phrase occurs so often at least, has so many words at most, and so many are returned for each language.
LEAST = 100
LONGEST = 5
TOP = 2000
#: Bytes of text that are hashed together, about. A task holds some 25 times as much while it does so.
BLOCK = 4 << 20
#: Different phrases whose counts a task holds before it writes them: some 100 MB.
HELD = 500_000
#: The bits of a fingerprint that are counted. More would fill shuffles; the last pass tells apart what shares them.
COUNTED = np.uint64(0xFFFFFFFFFF000000)
#: Bits of the table of frequent fingerprints, as a power of two: 64 MB at the most.
MOST_BITS = 29

#: Lower-cases A-Z, and leaves a line feed where a piece of text ends and a space between words.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x0A if b in b".,;:!?\n\v\f\r" else 0x20 if b == 0x09 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the values in each [start, end): a polynomial, from prefix sums."""
    powers = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(values), base, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values + np.uint64(1)) * powers(BASE)[:-1])])
    return scrambled((sums[ends] - sums[starts]) * powers(INVERSE)[starts])


class Block:
    """Some text of one language, as word ids with the fingerprints of their runs."""

    def __init__(self, text: bytes, language: str) -> None:
        starts, self.ids, self.words = word_ids(text)
        self.piece = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A), starts)
        letters = np.frombuffer(b"".join(self.words), np.uint8).astype(np.uint64)
        ends = np.cumsum([len(word) for word in self.words], dtype=np.int64)
        of_word = run_hashes(letters, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if self.words else np.zeros(0, np.uint64)
        self.hashes = of_word[self.ids] + np.uint64(crc32(language.encode()))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprint of the run of `length` words from each word on, and whether one piece holds it."""
        at = np.arange(max(0, len(self.ids) - length + 1))
        return run_hashes(self.hashes, at, at + length), self.piece[at] == self.piece[at + length - 1]

    def phrase(self, at: int, length: int) -> bytes:
        return b" ".join(self.words[i] for i in self.ids[at:at + length])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    """The texts of each language, joined and cut between pieces of text."""
    for batch in batches:
        of = defaultdict(list)
        for language, text in zip(batch.column("lang").to_pylist(), texts(batch)):
            of[language].append(text.translate(FOLD))
        for language, found in of.items():
            text, start = b"\n".join(found), 0
            while start < len(text):
                end = text.find(b"\n", start + BLOCK)
                end = len(text) if end < 0 else end
                yield language, Block(text[start:end], language)
                start = end


class Frequent:
    """Bits at the places of frequent fingerprints. Others may share a place, so it can only say no for sure."""

    def __init__(self, fingerprints: DataFrame) -> None:
        size = min(MOST_BITS, max(6, (32 * fingerprints.count()).bit_length()))
        place = F.shiftrightunsigned("fingerprint", 64 - size)
        slots = fingerprints.groupBy(F.shiftright(place, 6).alias("slot")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(fingerprint, {64 - size}) & 63))")).alias("bits")).toArrow()
        self.shift = np.uint64(64 - size)
        self.bits = np.zeros(1 << size - 6, np.uint64)
        self.bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)

    def __call__(self, fingerprints: np.ndarray) -> np.ndarray:
        place = fingerprints >> self.shift
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_runs(docs: DataFrame, lengths: range, least: int, inner: int = 0, known: Callable | None = None) -> DataFrame:
    """Fingerprints that occur often enough, of runs whose inner runs of `inner` words all may be frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in blocks(batches):
            fits = known(block.runs(inner)[0]) if known else None
            for length in lengths:
                found, whole = block.runs(length)
                for skip in range(length - inner + 1 if known else 0):
                    whole = whole & fits[skip:skip + len(found)]
                values, counts = np.unique(found[whole] & COUNTED, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["fingerprint", "n"])

    counts = docs.mapInArrow(count, "fingerprint long, n long")
    return settled(counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("fingerprint"))


def phrases_of(block: Block, longest: int, known: Callable) -> Counter:
    """How often each run of words that may be frequent occurs in a block, by its text and length.

    Runs with one fingerprint are compared word by word with the first of them.
    """
    found: Counter = Counter()
    fits = np.ones(len(block.ids) + 1, bool)
    for length in range(1, longest + 1):
        prints, whole = block.runs(length)
        # The table lets some rare runs through, but seldom together with both runs inside them.
        fits = whole & known(prints) & fits[:len(prints)] & fits[1:len(prints) + 1]
        places = np.flatnonzero(fits)
        _, first, which = np.unique(prints[places], return_index=True, return_inverse=True)
        first = places[first]
        same = np.ones(len(places), bool)
        for skip in range(length):
            same &= block.ids[places + skip] == block.ids[first[which] + skip]
        for at, n in zip(first, np.bincount(which[same], minlength=len(first))):
            found[block.phrase(at, length), length] += int(n)
        for at in places[~same]:  # other words under the same fingerprint
            found[block.phrase(at, length), length] += 1
    return found


def task_counts(batches: Iterator[pa.RecordBatch], longest: int, known: Callable) -> Iterator[pa.RecordBatch]:
    """What one task finds of each phrase, added up over all its blocks: a phrase is written once, not once a block.

    Only a task that holds very many different phrases writes what it has before it goes on.
    """
    kinds = {"lang": pa.string(), "phrase": pa.binary(), "size": pa.int32(), "n": pa.int64()}

    def written(found: Counter) -> Iterator[pa.RecordBatch]:
        rows = ((*key, n) for key, n in found.items())
        while part := list(islice(rows, 1 << 16)):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*part), kinds.values())], [*kinds])

    found: Counter = Counter()
    for language, block in blocks(batches):
        for (phrase, length), n in phrases_of(block, longest, known).items():
            found[language, phrase, length] += n
        found[language, b"", 0] += len(block.ids)
        if len(found) >= HELD:
            yield from written(found)
            found = Counter()
    yield from written(found)


def phrase_counts(docs: DataFrame, longest: int, known: Callable) -> DataFrame:
    """lang, phrase, its number of words and n, for runs that may be frequent; an empty phrase counts all words."""
    rows = docs.mapInArrow(partial(task_counts, longest=longest, known=known), "lang string, phrase binary, size int, n long")
    return rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The phrases of docs (lang, text) that stand out most, `top` of each language.

    A phrase has 2 to `longest` words of one piece of text and occurs `least` times or more. Cut in
    two, it scores by how much more often it occurs (a) than its parts (l and r) would meet by chance
    among n words; the lowest-scoring cut counts, and the earliest of equals. A phrase that never
    occurs outside a longer one is left out. Equal scores are ordered by a, then by the phrase.

    Documents without a language count as `und`, those without text have no words. Repeated rows
    count as often as they occur. An empty table has no phrases.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = frequent_runs(docs, range(1, 2), least)
    pairs = frequent_runs(docs, range(2, 3), least, 1, Frequent(words))
    longer = frequent_runs(docs, range(3, longest + 1), least, 2, Frequent(pairs))
    counts = settled(phrase_counts(docs, longest, Frequent(words.union(pairs).union(longer))).where((F.col("n") >= least) | (F.col("size") == 0)))
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    known = counts.where("size > 0").select("lang", "phrase", "n")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(F.broadcast(totals), "lang"))  # one row for each language
    exact = "CAST(1000 * a AS decimal(20, 0)) * CAST(total AS decimal(18, 0)) DIV (CAST(l AS decimal(19, 0)) * CAST(r AS decimal(19, 0)))"
    scored = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("best")).select("lang", "phrase", "best.*")

    inner = found.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inside = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    own = scored.join(inside, ["lang", "phrase"], "left").where("around IS NULL OR around < a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most in all documents."""
    return collocations(table(spark, folder, "documents"))
