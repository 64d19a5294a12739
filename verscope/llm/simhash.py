"""Groups documents whose SimHash fingerprints differ in few bits.

Fingerprints are indexed by the rank that reflected Gray code gives them, which puts values that
share leading bits side by side. Runs of neighbours form the leaves of a tree; each node keeps the
bits that all fingerprints below it share. A search compares those shared bits level by level and
drops a whole group as soon as its differences add up to more than the limit.

To spread the index, the 64 bits are cut into one block more than may differ: two linked
fingerprints are equal in at least one block, so each fingerprint is indexed once for each block,
beside those that are equal in it. Blocks that too many fingerprints share are matched in another
exact way, through the fingerprints one bit away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verscope.llm.shared import per_text, settled, table

SHINGLE = 3
MAX_BITS = 2
#: Blocks that more fingerprints share than this are matched through neighbouring fingerprints.
CROWDED = 200_000
FANOUT = 8
#: Fingerprints that search the tree together.
SEARCHERS = 8_192

#: Lower-cases A-Z and turns every ASCII white-space byte into a space.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if 0x09 <= b <= 0x0D else b for b in range(256))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The bits that more than half of the shingles' hashes have set; 0 without words."""
    tokens = text.translate(FOLD).split(b" ")
    if b"" in tokens:
        tokens = [t for t in tokens if t]
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist())], np.uint64, len(starts)
    )
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprints(docs: DataFrame, keep: list[str], shingle: int = SHINGLE) -> DataFrame:
    """The columns to keep and `bits`, the fingerprint as a signed long."""
    return per_text(docs, keep, "bits long", lambda: lambda text: (signed(fingerprint(text, shingle)),))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each value in reflected Gray code order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def rotated(values: np.ndarray, left: int) -> np.ndarray:
    return values << np.uint64(left) | values >> np.uint64(64 - left) if left % 64 else values


class GrayTree:
    """Fingerprints in Gray order below nodes that hold the bits common to a run of them."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values[np.argsort(gray_rank(values), kind="stable")]
        everything = np.uint64(0xFFFFFFFFFFFFFFFF)
        self.levels = [(self.values, np.full(len(values), everything))]  # from leaves to the top
        while len(self.levels[-1][0]) > FANOUT:
            pattern, mask = self.levels[-1]
            at = np.arange(0, len(pattern), FANOUT)
            head = np.repeat(pattern[at], FANOUT)[: len(pattern)]
            self.levels.append((pattern[at], np.bitwise_and.reduceat(mask & ~(pattern ^ head), at)))

    def links(self, max_bits: int, equal: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of two fingerprints that differ in few bits, and in none of their first `equal`."""
        leading = np.uint64((1 << 64) - (1 << 64 - equal))
        for first in range(0, len(self.values), SEARCHERS):
            who = np.arange(first, min(first + SEARCHERS, len(self.values)))
            top = len(self.levels[-1][0])
            who, node = np.repeat(who, top), np.tile(np.arange(top), len(who))
            for depth in range(len(self.levels) - 1, -1, -1):
                pattern, mask = self.levels[depth]
                apart = (self.values[who] ^ pattern[node]) & mask[node]
                near = (np.bitwise_count(apart) <= max_bits) & (apart & leading == 0)
                who, node = who[near], node[near]
                if depth:
                    who = np.repeat(who, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    inside = node < len(self.levels[depth - 1][0])
                    who, node = who[inside], node[inside]
            yield who[who < node], node[who < node]


def roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each position the smallest one that the pairs lead to."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a) and (root[a] != root[b]).any():
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    return root


def blocks(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of the blocks: one more than may differ."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs that connect linked fingerprints, through the values half of max_bits away from them.

    Two fingerprints link exactly if they share such a value, and few can share one.
    """
    flips = [signed(sum(1 << i for i in bits)) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    near = prints.select("bits", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    groups = near.groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("near")).agg(F.collect_set("bits").alias("all"))
    return groups.where(F.size("all") > 1).select(F.explode("all").alias("a"), F.array_min("all").alias("b"))


def links(prints: DataFrame, max_bits: int, crowded: int) -> DataFrame:
    """Pairs (a, b) that connect all linked fingerprints of the column `bits`, about one for each."""
    cuts = blocks(max_bits)
    parts = [F.struct(F.lit(i).alias("block"), F.col("bits").bitwiseAND(F.lit(signed((1 << a + n) - (1 << a)))).alias("part"))
             for i, (a, n) in enumerate(cuts)]
    indexed = prints.select("bits", F.inline(F.array(*parts)))
    full = indexed.groupBy("block", "part").count().where(F.col("count") > crowded).drop("count")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [(np.empty(0, np.int32), np.empty(0, np.int64)), *((b.column("block").to_numpy(), b.column("bits").to_numpy()) for b in batches)]
        block, bits = map(np.concatenate, zip(*pieces))
        bits = bits.view(np.uint64)
        for i, (first, size) in enumerate(cuts):
            left = 64 - first - size  # brings the block to the front
            tree = GrayTree(rotated(bits[block == i], left))
            root = roots(len(tree.values), tree.links(max_bits, size))
            member = np.flatnonzero(root != np.arange(len(root)))
            ends = (rotated(tree.values[at], 64 - left).view(np.int64) for at in (member, root[member]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    sparse = indexed.join(full, ["block", "part"], "left_anti").repartition("block", "part")
    near = sparse.select("block", "bits").mapInArrow(search, "a long, b long")
    dense = indexed.join(full, ["block", "part"], "left_semi").select("bits").distinct()
    return near.unionByName(neighbour_links(dense, max_bits))


def components(pairs: DataFrame) -> DataFrame:
    """Each value a of the pairs (a, b), except the smallest of its component, with that one as b.

    Every round hangs the neighbours of a value on the smallest of them, first the larger and then
    the smaller ones, until nothing changes. Values are aggregated before they are joined, so a
    value with very many neighbours is no task of its own.
    """
    edges = settled(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while state != (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) and state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settled(smaller.unionByName(low.withColumnRenamed("low", "b")).distinct())
    return edges


def with_roots(prints: DataFrame, max_bits: int, crowded: int) -> DataFrame:
    """Different fingerprints, `bits`, with the one that stands for their component as `root`."""
    hung = components(links(prints.select("bits"), max_bits, crowded)).toDF("bits", "root")
    return prints.join(hung, "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, crowded: int = CROWDED
) -> DataFrame:
    """doc_id, bits (the fingerprint) and component_id, the smallest doc_id that links lead to.

    One row per row of docs. Texts without words, null ones too, have fingerprint 0 and link like
    any other. max_bits must be even. Rows that repeat a doc_id keep their own fingerprints.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    prints = settled(fingerprints(docs, ["doc_id"], shingle))
    rooted = with_roots(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), max_bits, crowded)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one row of each component: one with the smallest doc_id, where a null counts as 0.

    Rows are told apart by doc_id and text, so different texts that share an id, or have none, are
    judged each by itself. Texts are shuffled once, to meet the list of rows that stay.
    """
    key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text", F.isnull("doc_id")).alias("mark")]
    prints = settled(fingerprints(docs.select(*key, "text"), ["id", "mark"]))
    first = prints.groupBy("bits").agg(F.min(F.struct("id", "mark")).alias("first"))
    stay = with_roots(first, MAX_BITS, CROWDED).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    rows = docs.select(*key, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).join(stay, ["id", "mark"], "left_semi")
    repeats = F.row_number().over(Window.partitionBy("id", "mark").orderBy("id"))
    return rows.withColumn("repeat", repeats).where("repeat = 1").select("row.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the component of near-duplicates that it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
