"""Tells the language of texts by prediction by partial matching.

For each language, a tree of contexts counts which byte follows which bytes before it. A byte is
coded in the longest context that is known. If it never followed there, an escape is coded and the
next shorter context has its turn, without the bytes that the longer one has ruled out. The counts
are frozen after training, so every text has an exact code length in each language, and the
shortest one tells the language.

Contexts begin at the space before a word at the earliest. So a word costs the same wherever it
stands, and the different words of many texts are coded once, all together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.llm.shared import held_out, per_batch, table, unit_interval, word_ids

#: Training reads about so many labelled documents of each language, and so many characters of each.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 4_000
#: Bytes of the longest contexts; a context and the byte after it fit into 64 bits.
ORDER = 4
#: Texts that are coded together.
TOGETHER = 2_000
UNKNOWN = "und"

#: Lower-cases A-Z and blanks all other ASCII characters.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and the space behind each, with up to ORDER bytes before it, and its word.

    The byte itself is the lowest one of a number. Where a context would begin before the space in
    front of a word, zeros stand.
    """
    sizes = np.array([len(word) + 2 for word in words], np.int64)
    letters = np.frombuffer(b"".join(b" " + word + b" " for word in words), np.uint8).astype(np.uint64)
    of_word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    runs = letters.copy()
    for back in range(1, ORDER + 1):
        runs[back:] |= np.where(place[back:] >= back, letters[:-back] << np.uint64(8 * back), np.uint64(0))
    return runs[place > 0], of_word[place > 0]


def lowest(runs: np.ndarray, size: int) -> np.ndarray:
    return runs & np.uint64((1 << 8 * size) - 1)


def places(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values stand in a sorted array, and whether they do."""
    at = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
    return at, known[at] == values if len(known) else np.zeros(len(values), bool)


class Contexts:
    """The tree of one language: for each length of contexts, what followed them, and what coding in them costs."""

    def __init__(self, counts: Counter) -> None:
        runs, of_word = contexts(list(counts))
        weights = np.array(list(counts.values()), float)[of_word]
        self.levels = []
        for size in range(ORDER + 1):
            whole = runs >> np.uint64(8 * size) & np.uint64(0xFF) != 0 if size else np.ones(len(runs), bool)
            pairs, which = np.unique(lowest(runs[whole], size + 1), return_inverse=True)
            seen = np.bincount(which, weights[whole], len(pairs))
            nodes, node = np.unique(pairs >> np.uint64(8), return_inverse=True)
            total, different = np.bincount(node, seen, len(nodes)), np.bincount(node, minlength=len(nodes))
            level = {"pairs": pairs, "seen": seen, "nodes": nodes, "total": total, "different": different,
                     "code": np.log2(total + different), "escape": np.log2((total + different) / different)}
            if size:  # what is left of the next shorter context once this one has ruled its bytes out
                shorter = self.levels[-1]
                above, _ = places(shorter["nodes"], lowest(nodes, size - 1))
                same, _ = places(shorter["pairs"], lowest(pairs, size))
                left = shorter["total"][above] - np.bincount(node, shorter["seen"][same], len(nodes))
                others = shorter["different"][above] - different
                level["next_code"] = np.log2(np.maximum(left + others, 1))
                level["next_escape"] = level["next_code"] - np.log2(np.maximum(others, 1))
            self.levels.append(level)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The code length of each run's lowest byte after the others."""
        cost, open_ = np.zeros(len(runs)), np.arange(len(runs))
        before = np.full(len(runs), -1)  # the node of the next longer context, if it was known
        for size in range(ORDER, -1, -1):
            level, run = self.levels[size], runs[open_]
            node, known = places(level["nodes"], lowest(run >> np.uint64(8), size))
            if size:
                known &= run >> np.uint64(8 * size) & np.uint64(0xFF) != 0
            came = before[open_] >= 0
            code, escape = level["code"][node], level["escape"][node]
            if size < ORDER:
                longer = self.levels[size + 1]
                code = np.where(came, longer["next_code"][before[open_]] if len(longer["nodes"]) else 0, code)
                escape = np.where(came, longer["next_escape"][before[open_]] if len(longer["nodes"]) else 0, escape)
            pair, hit = places(level["pairs"], lowest(run, size + 1))
            hit &= known
            cost[open_] += np.where(hit, code - np.log2(level["seen"][pair]), np.where(known, escape, 0.0))
            before[open_] = np.where(known, node, -1)
            open_ = open_[~hit]
        cost[open_] += np.log2(256 - self.levels[0]["different"][0])  # a byte never seen is one of the rest
        return cost


def trained(sample: Iterable[tuple[str, str]]) -> dict[str, Contexts]:
    """A tree for each language of (language, text) that has any letters."""
    counts = defaultdict(Counter)
    for language, text in sample:
        counts[language].update(text.encode().translate(FOLD).split())
    return {language: Contexts(counts[language]) for language in sorted(counts) if counts[language]}


def has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or not text.isascii() and any(map(str.isalpha, text.decode()))


def predicted(docs: DataFrame, keep: list[str], trees: dict[str, Contexts]) -> DataFrame:
    """The columns to keep, `lang_pred` and `score` (0 to 1) of docs (text), of any length.

    The score is the language's probability if all were equally likely before. Of equal languages the
    first by name counts. A null text and one without letters are `und`, with score 0, and so are all
    texts if no language was learnt.
    """
    names = list(trees)

    def some(found: tuple[bytes, ...]) -> Iterator[tuple[str, float]]:
        lines = [text.translate(FOLD) for text in found]
        starts, ids, words = word_ids(b"\n".join(lines))
        document = np.searchsorted(np.cumsum([len(line) + 1 for line in lines]), starts, "right")
        lengths = np.zeros((len(names), len(found)))
        if words:
            runs, of_word = contexts(words)
            different, which = np.unique(runs, return_inverse=True)
            for at, tree in enumerate(trees.values()):
                by_word = np.bincount(of_word, tree.bits(different)[which], len(words))
                lengths[at] = np.bincount(document, by_word[ids], len(found))
        for text, length in zip(found, lengths.T):
            if names and has_letter(text):
                best = int(length.argmin())
                yield names[best], float(1 / np.exp2(np.maximum(length[best] - length, -1000)).sum())
            else:
                yield UNKNOWN, 0.0

    return per_batch(docs, keep, "lang_pred string, score double", lambda: lambda found: chain.from_iterable(map(some, batched(found, TOGETHER))))


def language_sample(docs: DataFrame) -> list[tuple[str, str]]:
    """A repeatable sample of docs (doc_id, text, lang): some documents of each language, and of each a part.

    The part may lie anywhere in the text, and both numbers are bounded, whatever the table's size.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").count()
    start = F.floor(unit_interval("doc_id", F.lit("part")) * F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    chosen = known.join(F.broadcast(counts), "lang").where(unit_interval("doc_id", F.lit("language")) * F.col("count") < SAMPLE_DOCS)
    rows = chosen.select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("part")).collect()
    return sorted((row.lang, row.part) for row in rows)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt without a third of the documents."""
    docs = table(spark, folder, "documents")
    found = predicted(docs, ["doc_id"], trained(language_sample(docs.where(~held_out(3, 1)))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
