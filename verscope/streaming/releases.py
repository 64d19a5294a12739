"""Keep the converted releases current while dump version records arrive as a stream.

Each micro-batch is cleaned like the batch convert stage and upserted into a keyed
table: one row per `(ecosystem, package, major, minor, patch)` holding the latest
`(date, version)`. The upsert is a grouped `max`, so the order of arrival does not
matter: a late or back-dated record replaces an earlier one exactly when the batch
job would have chosen it, and nothing is dropped for lateness. Ranks are derived
from the keyed table, so a late release renumbers the rest of its package.

Progress is checkpointed by Structured Streaming. Every batch writes its upserts to its
own epoch folder and only then commits, so a restart replays at most the last batch,
whose folder it overwrites: no loss and no double counting. Readers apply the upserts to
the last whole table. That is written anew whenever the number of batches has grown
fourfold, so all that is written stays in proportion to the records, however many batches
they come in.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.operators import cleaning, versions
from verscope.plans import releases as rp
from verscope.session import ensure_checkpoint_dir
from verscope.sources.dump import VERSIONS, listing

KEY = ["ecosystem", "package", "major", "minor", "patch"]


def upserted(rows: DataFrame) -> DataFrame:
    """The latest `(date, version)` of each key."""
    return (rows.groupBy(*KEY).agg(F.max(F.struct("date", "version")).alias("pick"))
            .select(*KEY, F.col("pick.date").alias("date"), F.col("pick.version").alias("version")))


def stable(records: DataFrame) -> DataFrame:
    """Stable releases of dump version records; a key may repeat."""
    rel = cleaning.extract_releases(records)
    return (versions.split_versions(versions.dated_not_spam(rel))
            .filter(F.col("compliant") & F.col("misc").isNull()).select(*KEY, "date", "version"))


def stable_latest(records: DataFrame) -> DataFrame:
    """Stable releases of dump version records, latest `(date, version)` per key."""
    return upserted(stable(records))


def _epochs(spark: SparkSession, table_dir: str) -> list[int]:
    """Epochs written so far. A stream starts the next one only when the last is complete."""
    return sorted(int(name.split("=", 1)[1]) for name in listing(spark, table_dir) if name.startswith("epoch="))


def holds_all(epoch: int) -> bool:
    """Whether an epoch's folder holds the whole table: the 1st, 4th, 16th and so on."""
    return epoch + 1 in (4 ** k for k in range(32))


def _written(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The last whole table with all upserts since; a key may repeat."""
    epochs = [e for e in _epochs(spark, table_dir) if before is None or e < before]
    if not epochs:
        return None
    whole = max(filter(holds_all, epochs), default=epochs[0])
    return spark.read.parquet(*(os.path.join(table_dir, f"epoch={e}") for e in epochs if e >= whole))


def current_keyed(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The keyed table as of the latest committed epoch (optionally before a given one).

    A package's rows are brought together once, for the upsert and for what ranks them later.
    """
    rows = _written(spark, table_dir, before)
    return None if rows is None else upserted(rows.repartition("ecosystem", "package"))


def upsert_batch(table_dir: str):
    """foreachBatch function writing a micro-batch's upserts, or the table with them applied."""
    def run(batch: DataFrame, epoch: int) -> None:
        rows = stable(batch)
        previous = _written(batch.sparkSession, table_dir, before=epoch) if holds_all(epoch) else None
        merged = upserted(rows if previous is None else previous.select(rows.columns).union(rows))
        merged.write.mode("overwrite").parquet(os.path.join(table_dir, f"epoch={epoch}"))
    return run


def ranked(keyed: DataFrame) -> DataFrame:
    """The releases table (ranks by version and by date) from the keyed table."""
    return versions.rank_releases(keyed).select(
        "ecosystem", "package", "version", "major", "minor", "patch", "rank", "date", "rank_date")


def maintain(spark: SparkSession, records_path: str, work_dir: str,
             max_files: int = 1) -> str:
    """Run the stream over the records available now; returns the keyed table folder."""
    table_dir = os.path.join(work_dir, "keyed")
    stream = (spark.readStream.schema(VERSIONS).option("maxFilesPerTrigger", max_files)
              .parquet(records_path))
    query = (stream.writeStream.foreachBatch(upsert_batch(table_dir))
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table_dir


def _work_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def streaming_release_ranks(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Converted releases maintained over the version records read as a stream."""
    # A glob selects the one table among the files of the dump folder.
    table_dir = maintain(spark, os.path.join(dump_dir, "dump_versions.parque[t]"),
                         _work_dir(spark, "release-ranks"))
    keyed = current_keyed(spark, table_dir)
    if keyed is None:
        keyed = stable_latest(spark.createDataFrame([], VERSIONS))
    return ranked(keyed)


def streaming_monthly_growth(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Monthly new packages and releases maintained over the streamed version records.

    The monthly table is recomputed from the keyed releases after the stream,
    so a late record moves its package's creation month and no month repeats.
    """
    rel = versions.plausible(streaming_release_ranks(spark, dump_dir))
    return rp.monthly_growth_of(rel)
