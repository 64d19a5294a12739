"""Groups spelling variants: words that one inserted, deleted or replaced letter tells apart.

Words are indexed by grams of variable length. A gram is one letter; while it is one that very many
words hold, it takes in the next letter. The dictionary of such common grams is small, as only
grams of a good share of all words belong to it.

Every word is decomposed twice, from its beginning and from its end. An edit at some place affects
one gram of each decomposition at the most. All grams before it and all behind it stay as they are
in a near word too, because a gram depends on nothing but its own letters. So both words are found
in one list: that of the unaffected beginning, the unaffected end and the length of the longer word.
A word has few such lists, they are short, and what meets in one is verified by its edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2
from re import compile as pattern

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verscope.llm.shared import settled, texts

#: A word has so many letters and occurrences at least.
SHORTEST = 6
LEAST = 5
#: A form occurs so many times as often as its variant, at least.
TIMES = 5
#: A gram that so large a share of the words holds takes in another letter, up to this many.
COMMON = 0.1
LONGEST_GRAM = 3

#: Lower-cases A-Z.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """word and n: the runs of Latin letters in docs (text), A-Z lower-cased, that are long and frequent enough."""
    run = pattern(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in texts(batch):
                found.update(run.findall(text.translate(FOLD).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def common_grams(words: DataFrame, share: float = COMMON) -> set[str]:
    """The grams that more than a share of the words hold.

    A word holds few grams, so fewer than that number divided by `share` can be common, however
    many words there are.
    """
    least = share * words.count()
    grams = [F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - (size - 1)), lambda i: F.substring("word", i, F.lit(size)))))
             for size in range(1, LONGEST_GRAM)]
    held = [words.where(F.length("word") >= size).select(gram.alias("gram")) for size, gram in enumerate(grams, 1)]
    rows = held[0]
    for more in held[1:]:
        rows = rows.union(more)
    return {row.gram for row in rows.groupBy("gram").count().where(F.col("count") > least).collect()}


def gram_starts(word: str, common: set[str]) -> list[int]:
    """Where each gram starts, and where the last whole one ends."""
    found, start, size = [0], 0, 1
    while start + size <= len(word):
        if size < LONGEST_GRAM and word[start:start + size] in common:
            size += 1
        else:
            start, size = start + size, 1
            found.append(start)
    return found


def unaffected(word: str, common: set[str], backwards: set[str]) -> set[tuple[str, str, int, bool]]:
    """The lists of a word: what one edit leaves of its beginning and its end, for every place of the edit.

    An edit takes a letter away or replaces it, or (True) it inserts one. The number is the length
    of the longer of both words.
    """
    size = len(word)
    before, after = [0] * (size + 1), [size] * (size + 1)
    for start in gram_starts(word, common):
        before[start:] = [start] * (size + 1 - start)
    for start in gram_starts(word[::-1], backwards):
        after[:size + 1 - start] = [size - start] * (size + 1 - start)
    own = {(word[:before[at]], word[after[at + 1]:], size, False) for at in range(size)}
    return own | {(word[:before[at]], word[after[at]:], size + 1, True) for at in range(size + 1)}


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other and other_n: each two of the words that differ by one letter, both ways round."""
    common = common_grams(words)
    backwards = {gram[::-1] for gram in common}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(start, end, size, grows, word, n) for word, n in zip(*(batch.column(c).to_pylist() for c in ("word", "n")))
                    for start, end, size, grows in unaffected(word, common, backwards)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("start", pa.string()), ("end", pa.string()), ("size", pa.int32()), ("grows", pa.bool_()), ("word", pa.string()), ("n", pa.int64())])
    lists = settled(words.select("word", "n").mapInArrow(index, "start string, end string, size int, grows boolean, word string, n long"))
    others = lists.where("not grows").select("start", "end", "size", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Of two words of one length, the first finds the second; a shorter word finds the longer one.
    met = lists.join(others, ["start", "end", "size"]).where("grows OR word < other")
    near = met.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    return near.union(near.select("other", "other_n", "word", "n"))


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """The words of docs (text) with their usual spelling: word, form, root, n, n_near and form_n.

    A word's form is the most frequent near word, the smallest of equals, if it occurs `times` as
    often as the word; otherwise null. The root follows forms to the last, and is the word itself
    if there is none. n_near counts near words.

    A null or empty text has no words; repeated rows count as often as they occur; other columns are
    not read. An empty table has no words.
    """
    words = settled(word_counts(docs, shortest, least))
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    rows = settled(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")))

    # Each step raises n by `times`, which bounds the chain; a round of the loop doubles the steps taken.
    most = rows.agg(F.max("n")).first()[0] or 1
    steps = log(max(most, times)) / log(times) if times > 1 else most
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settled(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
