"""Finds and drops documents that quote benchmark items.

A set join with prefix filtering. An item's windows (13 consecutive words; a shorter item is one
window) are sets of three-word shingles. A document can only hold a window whose rarest shingle
it holds, so that one shingle is the window's whole necessary prefix: documents look up their
shingles in a table of such prefixes, skip windows that would reach over either end of the text,
and compare the rest word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.llm.shared import packed, per_text, settled, table, unpacked

WINDOW = 13
SHINGLE = 3
#: Bytes of benchmark text that are held in memory at once; more text takes more passes.
BLOCK_BYTES = 8_000_000
#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20

#: Lower-cases A-Z, keeps 0-9, a-z and all non-ASCII bytes, and blanks every other byte.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def codes(ids: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of `size` word ids. Few different runs share one; matches are compared word by word."""
    runs = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for at in range(size):
        runs = (runs ^ ids[at : at + len(runs)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs


class Windows:
    """The windows of some items, found by their rarest shingle.

    The items' words lie in one array. Windows that follow each other mostly share their rarest
    shingle, so an entry stands for a run of them: where the shingle is, and from where to where the
    windows begin.
    """

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW) -> None:
        holders: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            holders[text.translate(FOLD)].add(item)
        self.ids: dict[bytes, int] = {}
        self.holders, pieces = [], []
        for text, own in holders.items():
            tokens = text.split()
            if tokens:
                self.holders.append(sorted(own))
                pieces.append(np.fromiter((self.ids.setdefault(w, len(self.ids)) for w in tokens), np.int32, len(tokens)))
        lengths = np.array([len(piece) for piece in pieces], np.int32)
        self.words = np.concatenate([*pieces, np.empty(0, np.int32)])
        self.begins = np.cumsum(lengths) - lengths
        left = np.repeat(self.begins + lengths, lengths) - np.arange(len(self.words))  # words up to the item's end
        letters = np.fromiter((min(len(word), 255) for word in self.ids), np.int32, len(self.ids))[self.words]
        #: By the shingles' size: their codes in order and, beside them, (place, first window, last window, window's length).
        self.entries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        widths = np.minimum(lengths, window)
        for size in np.unique(np.minimum(widths, SHINGLE)).tolist():
            runs = codes(self.words, size)
            _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
            # Among equally rare shingles, the one with the longest word is the rarest in prose.
            rarity = counts[which] * 256 - np.lib.stride_tricks.sliding_window_view(letters, size).max(axis=1)
            found = []
            for width in np.unique(widths[np.minimum(widths, SHINGLE) == size]).tolist():
                start = np.flatnonzero(left >= window) if width == window else self.begins[widths == width]
                rarest = np.lib.stride_tricks.sliding_window_view(rarity, width - size + 1).argmin(axis=1)
                place = rarest[start] + start
                first = np.flatnonzero(np.diff(place, prepend=-1))
                last = np.append(first[1:], len(place)) - 1
                found.append(np.stack([place[first], start[first], start[last], np.full(len(first), width)], axis=1))
            entries = np.concatenate(found)
            entries = entries[np.argsort(runs[entries[:, 0]], kind="stable")]
            self.entries[size] = runs[entries[:, 0]], entries

    def search(self, tokens: list[bytes]) -> tuple[list[dict[str, int]], list[str]]:
        """The word ranges that windows cover, and the items they belong to."""
        ranges, found = set(), set()
        ids = np.fromiter(map(self.ids.get, tokens, repeat(-1)), np.int32, len(tokens))
        for size, (known, entries) in self.entries.items():
            runs = codes(ids, size)
            low = np.searchsorted(known, runs)
            for at in np.flatnonzero(known[np.minimum(low, len(known) - 1)] == runs):
                for place, first, last, width in entries[low[at] : np.searchsorted(known, runs[at], "right")].tolist():
                    shift = int(at) - place  # from the item's words to the document's
                    first, end = max(first, -shift), min(last + width, len(ids) - shift)
                    apart = np.flatnonzero(self.words[first:end] != ids[first + shift : end + shift]) + first
                    before, after = apart[apart < place], apart[apart >= place]
                    first, end = before[-1] + 1 if len(before) else first, after[0] if len(after) else end
                    if end - first >= width:
                        ranges.add((int(first) + shift, int(end) + shift))
                        found.add(int(np.searchsorted(self.begins, place, "right")) - 1)
        return [{"start": start, "end": end} for start, end in sorted(ranges)], sorted({i for k in found for i in self.holders[k]})


@lru_cache(maxsize=1)
def indexed(block: tuple[tuple[str, bytes], ...], window: int) -> Windows:
    """The index of a block, built once in each Python worker."""
    return Windows(block, window)


def covered(ranges: Column) -> Column:
    """How many positions lie in at least one of the ranges."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    step = lambda s, r: F.struct(
        (s.total + F.greatest(F.lit(0), r.end - F.greatest(r.start, s.reach))).alias("total"),
        F.greatest(s.reach, r.end).alias("reach"),
    )
    return F.aggregate(F.array_sort(ranges), start, step, lambda s: s.total).cast("long")


def contamination(
    docs: DataFrame, keep: list[str], items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The columns of docs to keep, with how each row's text quotes the items (item_id, text).

    n_words; n_hit, the words inside any occurrence of a window; items, the sorted ids of the
    items that occur; contaminated, whether at least a twentieth of the words is hit. A null or
    empty text has no words and is clean. Items without an id, a text or a word match nothing;
    repeated ones count once. Items beyond block_bytes are searched for in several passes.
    """
    items = items.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text")).dropna()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes
    rows = docs.withColumns({
        "ranges": F.array().cast("array<struct<start:int,end:int>>"), "items": F.array().cast("array<string>"),
    })
    for k in range(passes):
        rows_of_pass = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        block = tuple(sorted((r.id, bytes(r.text)) for r in rows_of_pass))

        def search(block=block):
            index = indexed(block, window)
            return lambda text: (len(tokens := words(text)), *index.search(tokens))

        last = k == passes - 1
        own = keep if last or "text" in keep else [*keep, "text"]
        rows = per_text(
            rows, [*own, "ranges", "items"],
            "n_words long, new_ranges array<struct<start:int,end:int>>, new_items array<string>", search,
        ).select(
            *own, "n_words", F.concat("ranges", "new_ranges").alias("ranges"),
            F.array_sort(F.array_union("items", "new_items")).alias("items"),
        )
        if not last:
            rows = settled(rows)
    rows = rows.select(*keep, "n_words", covered(F.col("ranges")).alias("n_hit"), "items")
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """docs without the contaminated rows; all columns stay as they are."""
    judged = contamination(packed(docs), ["row", "text"], items)
    return unpacked(judged.where(~F.col("contaminated")), docs.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the benchmark's items cover, with a digest of the item ids."""
    found = contamination(table(spark, folder, "documents"), ["doc_id"], table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
