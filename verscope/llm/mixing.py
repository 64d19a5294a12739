"""Mixes sources to target weights by Pareto order sampling.

A source's target, in words, is a number of whole copies of it and a rest. Every document is taken
as often as there are whole copies. For the rest, documents are ranked by random odds divided by
inclusion odds, and taken in that order until their words reach it: a sample of fixed size in which
a document's chance follows its inclusion probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verscope.llm.shared import settled, table, unit_interval

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words of the mix by words of the corpus, and the most copies of a source.
SHARE = 1.5
MOST = 2.0
#: Parts that a source's ranking is cut into; only the one where the sample ends is sorted.
PARTS = 4096
#: Up to so many sources, their table is broadcast.
FEW = 100_000


def few(sources: DataFrame) -> DataFrame:
    """A table of one row per source, computed once, and broadcast if there are few sources."""
    kept = settled(sources)
    return F.broadcast(kept) if kept.count() <= FEW else kept


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds `target` to sizes (source, source_size): words for each source.

    Sources share the mix by weight, but none gives more than `most` times its size. What those
    leave is shared by weight among the others. So a target is the smaller of the source's limit
    and its weight times a level common to all, and the level follows from the sources in the
    order in which a rising one would fill them. One row per source, so one task can order them.
    """
    everything = Window.partitionBy()
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    limit = most * F.col("source_size")
    filling = everything.orderBy(F.col("limit") / F.col("weight"), "weight", "limit")
    until = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("words") - F.coalesce(F.sum("limit").over(until), F.lit(0.0))) / F.sum("weight").over(
        filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = sizes.withColumns({"weight": weight, "limit": limit, "words": share * F.sum("source_size").over(everything)})
    # The level among a source and those after it; the first source that it does not fill has the final one.
    rows = rows.withColumn("level", level).withColumn("open", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
    final = F.first("open", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("limit", F.coalesce(final * F.col("weight"), F.col("limit")))
    return rows.select(*sizes.columns, target.alias("target"))


def ranked(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """rows (doc_id, source, size) with their source's figures and `place`, the Pareto rank within (0, 1).

    The inclusion probability is the part of the source that is still needed, and a little more for
    long documents: it follows the fourth root of their size.
    """
    joined = rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    chance = F.col("rest") / F.col("source_size") * F.pow("size", F.lit(0.25)) / F.col("typical")
    chance = F.least(F.greatest(chance, F.lit(0.001)), F.lit(0.999))
    luck = unit_interval(F.col("doc_id"), F.lit("mix"))
    odds = luck / (1 - luck) / (chance / (1 - chance))
    return joined.withColumn("place", odds / (1 + odds))


def cuts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """`cut` for each source that needs a rest: documents up to this place hold its words.

    The places of a source are summed up in parts, and only the part in which the words are
    reached is put in order.
    """
    rows = ranked(sizes, sources).where("rest > 0").withColumn("part", F.floor(F.col("place") * PARTS))
    parts = rows.groupBy("source", "part", "rest").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    last = parts.withColumn("before", before).where("before < rest and before + words >= rest").select(
        F.col("source").alias("of"), F.col("part").alias("last"), "before")
    ending = rows.join(few(last), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("last")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place", "doc_id"))
    # The document on which the words are reached is taken if that comes nearer than leaving it.
    taken = F.when(reached - F.col("size") / 2 <= F.col("rest"), F.col("place"))
    return ending.withColumn("taken", taken).groupBy("source").agg(F.coalesce(F.max("taken"), F.min("last") / PARTS).alias("cut"))


def word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mixed(docs: DataFrame) -> DataFrame:
    """docs (doc_id, source, size and any more) with source_size, target, and `copies`: how often to take the row.

    `size` is the number of words. The random numbers depend on doc_id alone, so reruns agree, and
    rows that repeat a doc_id are taken together. A null source is a source. Sources without any
    word have target 0 and are not taken. No row is taken more often than MOST, rounded up.
    """
    sizes = docs.select("doc_id", "source", "size")
    typical = F.sum(F.pow("size", F.lit(1.25))) / F.nullif(F.sum("size"), F.lit(0))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), typical.alias("typical"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = targets(totals).withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = few(goals)
    cut = cuts(sizes, sources).withColumnRenamed("source", "of")
    full = few(sources.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))
    copies = F.col("whole") + F.coalesce((F.col("place") <= F.col("cut")).cast("int"), F.lit(0))
    return ranked(docs, full).select(*docs.columns, "source_size", "target", copies.cast("int").alias("copies"))


def mix(docs: DataFrame) -> DataFrame:
    """The rows of docs, each as often as the mix takes it; all columns stay as they are."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    copies = mixed(docs.select("doc_id", "source", word_count().alias("size"), row))
    return copies.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    sizes = table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed(settled(sizes)).select("doc_id", "size", "source_size", "target", taken)
