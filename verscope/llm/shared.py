"""Helpers that several corpus operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: ASCII white space, which separates words in most operators.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Only a session without `spark.checkpoint.dir` gets a temporary one, which suits a single machine.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that does not exist yet, beside the checkpoints."""
    return f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4()}"


def settled(df: DataFrame) -> DataFrame:
    """df, computed once and kept as a checkpoint: a lost executor costs a read, not the whole lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def unit_interval(*key: Column) -> Column:
    """A repeatable pseudo-random number in (0, 1) for each key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often, or inside whatever loop, it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spaced_words(text: Column) -> Column:
    """The words between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch, one at a time; a null text is empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def word_ids(text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Where the words between spaces and line feeds start, their ids, and the different words by id."""
    chars = np.frombuffer(text, np.uint8)
    inside = (chars != 0x20) & (chars != 0x0A)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(chars[inside])]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    return starts, words.indices.to_numpy(), words.dictionary.to_pylist()


def packed(docs: DataFrame) -> DataFrame:
    """docs as (row, text): all other columns go into one struct, so no new column can clash."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select(F.struct(*rest).alias("row"), "text")


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of what `packed` made."""
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns))


def per_batch(
    docs: DataFrame, keep: list[str], schema: str, report: Callable[[], Callable[[Iterator[bytes]], Iterable[tuple]]]
) -> DataFrame:
    """The columns to keep, and what report()(texts) returns, in order, for the rows of a batch.

    `report` is called once per task, so it may load a model. Nothing is shuffled, and only the
    kept columns and the text are read.
    """
    rows = docs.select(*keep) if "text" in keep else docs.select(*keep, "text")
    added = StructType.fromDDL(schema)
    types = [to_arrow_type(field.dataType) for field in added]
    names = [*keep, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = report()
        for batch in batches:
            found = list(zip(*judge(texts(batch)))) or [()] * len(types)
            columns = [batch.column(name) for name in keep]
            columns += [pa.array(values, kind) for values, kind in zip(found, types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, StructType([*rows.select(*keep).schema, *added]))


def per_text(docs: DataFrame, keep: list[str], schema: str, report: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """As per_batch, with a report()(text) for one text at a time."""
    return per_batch(docs, keep, schema, lambda: partial(map, report()))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from all training: one part of `parts`, by the crc32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[bytes, int]]:
    """Texts with their 0 or 1, in a repeatable order: about `most` of each label at the most."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    counts = dict(known.groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, most / counts.get(1, 1)).otherwise(most / counts.get(0, 1))
    chosen = known.where(unit_interval(F.col("doc_id"), F.lit("fit")) < share)
    # `most` bounds the chosen ids, so they can be broadcast.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("text").cast("binary"), "label").collect()
    return [(bytes(row.text or b""), row.label) for row in sorted(rows, key=lambda row: (row.doc_id, row.text or b"", row.label))]


class Remembered(dict):
    """compute(key) for keys that come again and again, in bounded memory.

    Once `most` new keys have come, those not asked for since are forgotten at the next such point.
    """

    def __init__(self, compute: Callable, most: int) -> None:
        self.compute, self.most, self.earlier = compute, most, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.earlier = dict(self)
            self.clear()
        self[key] = value
        return value
