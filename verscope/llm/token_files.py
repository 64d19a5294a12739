"""Writes documents as token ids in files that give short documents quick access.

A file set is a folder of Parquet files. A row of `blocks` holds consecutive documents: their ids
and offsets, the shared zstandard dictionary's hash, and a payload in which every document's id
array is compressed on its own. One document is read by decompressing its slice of the payload.
The dictionary, trained on the id arrays of a sample, makes up for what short arrays lack in
context; it lies beside the blocks under its hash.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verscope.llm.shared import Remembered, new_folder, per_text, table, unit_interval

END_ID = 1
IDS = np.dtype("<u4")
#: Documents whose id arrays train the dictionary, about; each gives one piece of at most
#: SAMPLE_BYTES, that may lie anywhere in it.
SAMPLE_DOCS = 1_000
SAMPLE_BYTES = 8_192
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: Uncompressed bytes of ids in one block, about.
BLOCK_BYTES = 4_000_000
#: Words whose ids a worker remembers.
REMEMBERED = 250_000
BLOCKS = (
    "file int, start long, dictionary string, doc_ids array<long>, counts array<int>, ends array<long>, payload binary"
)

#: Turns ASCII white space into spaces.
SPACED = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256))
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHERS = [b for b in range(256) if b not in PRINTABLE]
BYTE_NAMES = {b: 0x100 + i for i, b in enumerate(OTHERS)}


class Encoder:
    """Token ids of texts as little-endian bytes, remembered by word.

    The tokenizer drops white space and never joins what stands on either side of it, so a text's
    ids are those of its words. It also ignores letter case; only A-Z is folded here.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.words = Remembered(self.word, REMEMBERED)

    def whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return np.array(ids, IDS).tobytes()

    def word(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            return self.words[word[:-1]] + self.words[word[-1:]]  # a single mark after a letter is a piece of its own
        text = word.decode()
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):  # one piece, ready for the model
            return array("I", [t.id for t in self.tokenize(word.decode("latin-1").translate(BYTE_NAMES))]).tobytes()
        return self.whole(word)

    def __call__(self, text: bytes) -> bytes:
        if b"<|" in text:  # may be a special token, which is told by its case
            return self.whole(text)
        return b"".join(map(self.words.__getitem__, text.lower().translate(SPACED).split()))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process; it outlives a task."""
    return Encoder(path)


def document_ids(path: str) -> Callable[[bytes], bytes]:
    """The id array of a text, with the end id."""
    encode = encoder(path)
    return lambda text: encode(text) + np.array([END_ID], IDS).tobytes()


def piece(ids: bytes) -> bytes:
    """Up to SAMPLE_BYTES of an id array, from a repeatable place between two ids."""
    places = max(0, len(ids) - SAMPLE_BYTES) // IDS.itemsize + 1
    start = crc32(ids) % places * IDS.itemsize
    return ids[start : start + SAMPLE_BYTES]


def trained_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the id arrays of about SAMPLE_DOCS documents.

    Too few or too uniform samples cannot train one; their own bytes then serve as the dictionary.
    """
    share = SAMPLE_DOCS / max(1, docs.count())
    sample = docs.where(unit_interval(F.col("doc_id")) < share)
    rows = per_text(sample, [], "ids binary", lambda: lambda text: (piece(document_ids(tokenizer)(text)),)).collect()
    samples = sorted(bytes(row.ids) for row in rows)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def shared_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def write_tokens(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode each text of docs (doc_id, text) and write the ids to the folder by ascending doc_id.

    `tokenizer` is the path of a tokenizers file, readable on every executor. A null or empty text
    is the end id alone. Rows that repeat a doc_id stay, side by side. There are as many files as
    the session has shuffle partitions.
    """
    spark = docs.sparkSession
    content = trained_dictionary(docs, tokenizer)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, content)], "hash string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / files for i in range(1, files)]
    bounds = (docs.agg(F.percentile_approx("doc_id", cuts, 100 * files)).first()[0] or []) if cuts else []

    def compressed():
        ids = document_ids(tokenizer)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared_dictionary(content)).compress
        return lambda text: (len(found := ids(text)) // IDS.itemsize, compress(found))

    file = F.coalesce(F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b < F.col("doc_id"))), F.lit(0))
    frames = per_text(docs, ["doc_id"], "count int, frame binary", compressed).withColumn("file", file)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, rows, ids = 0, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                ids += row[1]
                if ids * IDS.itemsize >= BLOCK_BYTES:
                    yield block(rows, start, digest)
                    start, rows, ids = start + ids, [], 0
        if rows:
            yield block(rows, start, digest)

    ordered = frames.repartitionById(files, "file").sortWithinPartitions("doc_id", "frame")
    ordered.mapInArrow(packed, BLOCKS).write.parquet(f"{folder}/blocks")


def block(rows: list[tuple], start: int, digest: str) -> pa.RecordBatch:
    doc_ids, counts, frames, files = zip(*rows)
    ends = np.cumsum([len(frame) for frame in frames], dtype=np.int64)
    values = [files[0]], [start], [digest], [doc_ids], [counts], [ends], [b"".join(frames)]
    kinds = pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], [c.split()[0] for c in BLOCKS.split(", ")])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it), n_tokens, ids."""
    dictionaries = {row.hash: bytes(row.content) for row in spark.read.parquet(f"{folder}/dictionary").collect()}
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    total = F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))
    # One row per file, and there are as many files as shuffle partitions: small enough to broadcast.
    sizes = blocks.groupBy("file").agg(total.alias("ids"))
    before = sizes.select("file", (F.sum("ids").over(Window.orderBy("file")) - F.col("ids")).alias("before"))
    placed = blocks.join(F.broadcast(before), "file").withColumn("start", F.col("start") + F.col("before"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            key: zstandard.ZstdDecompressor(dict_data=shared_dictionary(content)).decompress for key, content in dictionaries.items()
        }
        for batch in batches:
            for at in range(batch.num_rows):
                start, digest, doc_ids, counts, ends, payload = (column[at].as_py() for column in batch.columns)
                ids = [readers[digest](payload[a:b]) for a, b in zip([0, *ends], ends)]
                starts = start + np.cumsum([0, *counts[:-1]], dtype=np.int64)
                columns = (doc_ids, pa.int64()), (starts, pa.int64()), (counts, pa.int64()), (ids, pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in columns], ["doc_id", "start", "n_tokens", "ids"])

    columns = "start", "dictionary", "doc_ids", "counts", "ends", "payload"
    return placed.select(*columns).mapInArrow(unpacked, "doc_id long, start long, n_tokens long, ids binary")


def token_index(docs: DataFrame) -> DataFrame:
    """Write docs as tokens to a new folder beside the checkpoints, and describe what it then holds."""
    spark = docs.sparkSession
    folder = new_folder(spark, "tokens")
    write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the token files of the whole corpus."""
    return token_index(table(spark, folder, "documents"))
