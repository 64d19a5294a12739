"""Readers for the registry dump and writers for the stage tables.

The dump holds three tables: published versions, declared dependencies and project
records with repository fields, as Parquet or CSV. Columns are selected by name so extra
columns in the files never leak into the jobs, and Parquet prunes everything else at the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

# The four registries studied, in the order reports list them.
ECOSYSTEMS = ["Cargo", "NPM", "Packagist", "Rubygems"]

VERSIONS = """id bigint, platform string, project_name string, project_id bigint, number string,
    published_timestamp timestamp_ntz, created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz"""
DEPENDENCIES = """id bigint, platform string, project_name string, project_id bigint,
    version_number string, version_id bigint, dependency_name string, dependency_platform string,
    dependency_kind string, optional_dependency boolean, dependency_requirements string,
    dependency_project_id bigint"""
PROJECTS = """id bigint, platform string, name string, created_timestamp timestamp_ntz,
    repository_host_type string, repository_url string, repository_created_timestamp timestamp_ntz,
    dependent_projects_count bigint, dependent_repositories_count bigint,
    repository_stars_count bigint, repository_forks_count bigint, repository_watchers_count bigint,
    repository_open_issues_count bigint, repository_contributors_count bigint, repository_size bigint"""


def listing(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line, for its split so far: whether a quote is open `before` it, and the records begun up to it.

    Both are as if no quote were open where the split begins; `begun_1` is for the case that one is.
    A task reads the lines of a split one after the other, so three running numbers are all it keeps.
    """
    split, state = None, (0, 0, 0)
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        files, starts = rows["file"].combine_chunks().dictionary_encode(), rows["start"].to_numpy()
        codes = files.indices.to_numpy()
        edges = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        quotes = pc.count_substring(rows["value"], '"').to_numpy().astype(np.int64)
        before, begun = np.empty_like(quotes), np.empty((2, len(quotes)), np.int64)
        for first, end in zip([0, *edges], [*edges, len(quotes)]):
            if first == end:
                continue
            here = files.dictionary[int(codes[first])].as_py(), int(starts[first])
            split, state = here, state if here == split else (0, 0, 0)
            part = slice(first, end)
            upto = state[0] + np.cumsum(quotes[part])
            before[part] = (upto - quotes[part]) % 2
            for case in (0, 1):
                begun[case, part] = state[1 + case] + np.cumsum(before[part] == case)
            state = int(upto[-1]), int(begun[0, end - 1]), int(begun[1, end - 1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(pa.array, (quotes, before, *begun))], [*batch.schema.names, "quotes", "before", "begun_0", "begun_1"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files: `text` as it stands, its `fields`, and the `header` of its file.

    Quoted fields may hold line breaks, so where a record ends depends on all quotes before it. Files
    are still read in splits, by many tasks: each split counts its quotes and the records that begin in
    it, for both cases of what comes before, and a small table of splits tells which case holds.
    Only records with line breaks are shuffled, to join their lines. An empty field is null.
    """
    split = ["file", "start"]
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"))
    counts = "quotes bigint, before bigint, begun_0 bigint, begun_1 bigint"
    lines = lines.mapInArrow(count_quotes, f"value string, file string, start bigint, line bigint, {counts}")

    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.sum("quotes").alias("quotes"), F.max("begun_0").alias("begun_0"), F.max("begun_1").alias("begun_1"))
    splits = splits.select(*split, (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("open"), "begun_0", "begun_1")
    begun = F.when(F.col("open") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))
    splits = splits.select(*split, "open", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records"))
    # One row for each split of a file: small beside what a split holds.
    placed = lines.join(F.broadcast(splits), split).select(
        "file", "start", "line", "value", (F.col("records") + begun).alias("record"),
        ((F.col("before") == F.col("open")) & (F.col("quotes") % 2 == 0)).alias("whole"))

    parts = F.transform(F.array_sort(F.collect_list(F.struct("start", "line", "value"))), lambda part: part.value)
    joined = placed.where("not whole").groupBy("file", "record").agg(F.array_join(parts, "\n").alias("text"))
    records = placed.where("whole").select("file", "record", F.col("value").alias("text")).union(joined)
    plain = lambda field: F.when(field.startswith('"'), F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)
    fields = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(r'\G,("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), F.lit(1))
    records = records.where("text != ''").select("file", "record", "text", F.transform(fields, lambda field: F.nullif(plain(field), F.lit(""))).alias("fields"))
    headers = records.where("record = 1").select("file", F.transform("fields", lambda name: F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_"))).alias("header"))
    return records.where("record > 1").join(F.broadcast(headers), "file")  # one row for each file


def read_csv(spark: SparkSession, path: str, schema: str, unreadable: bool = False) -> DataFrame:
    """A dump table from CSV files as published, each file's columns found by its own header.

    An empty field is null, as is one that its type cannot hold, and times may end in ' UTC'. All other
    text stays as it is. Records with too few or too many fields are left out; `rejected_records` has them.
    With `unreadable`, only those records come that have a value which its type cannot hold.
    """
    text = lambda field: F.get("fields", F.array_position("header", field.name).cast("int") - 1)

    def value(field: StructField) -> Column:
        plain = F.regexp_replace(text(field), " UTC$", "") if isinstance(field.dataType, TimestampNTZType) else text(field)
        return plain.try_cast(field.dataType)

    columns = StructType.fromDDL(schema)
    records = csv_records(spark, path).where(F.size("fields") == F.size("header"))
    if unreadable:
        records = records.where(F.exists(F.array(*(text(c).isNotNull() & value(c).isNull() for c in columns)), lambda lost: lost))
    return records.select(*(value(c).alias(c.name) for c in columns))


def rejected_records(spark: SparkSession, path: str) -> DataFrame:
    """The original text of records whose number of fields is not that of their file's header.

    The platform is read as if only fields behind it were missing.
    """
    platform = F.get("fields", F.array_position("header", F.lit("platform")).cast("int") - 1)
    return csv_records(spark, path).where(F.size("fields") != F.size("header")).select("file", "record", platform.alias("platform"), "text")


def _read(spark: SparkSession, dump_dir: str, name: str, schema: str) -> DataFrame:
    if f"{name}.csv" in listing(spark, dump_dir):
        return read_csv(spark, os.path.join(dump_dir, f"{name}.csv"), schema)
    return spark.read.schema(schema).parquet(os.path.join(dump_dir, f"{name}.parquet"))


def read_versions(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Version records of the dump (one row per published version)."""
    return _read(spark, dump_dir, "dump_versions", VERSIONS)


def read_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Declared dependencies of the dump (one row per declaration)."""
    return _read(spark, dump_dir, "dump_dependencies", DEPENDENCIES)


def read_projects(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Project records of the dump with their repository fields."""
    return _read(spark, dump_dir, "dump_projects", PROJECTS)


def existing_ecosystems(spark: SparkSession, table_dir: str) -> set[str]:
    """Ecosystems that already have a partition under a stage table directory."""
    return {name.split("=", 1)[1] for name in listing(spark, table_dir) if name.startswith("ecosystem=")}


def missing_ecosystems(spark: SparkSession, out_dir: str, tables: list[str]) -> list[str]:
    """Ecosystems for which any of the given stage tables is not written yet.

    A restarted stage skips the ecosystems whose tables all exist and writes
    only the rest.
    """
    done = set(ECOSYSTEMS)
    for table in tables:
        done &= existing_ecosystems(spark, os.path.join(out_dir, table))
    return [e for e in ECOSYSTEMS if e not in done]


def write_stage(df: DataFrame, out_dir: str, table: str, ecosystems: list[str]) -> None:
    """Write one stage table, one partition per ecosystem, for the given ecosystems.

    Dynamic partition overwrite replaces only the ecosystems being written, so a
    rerun after a lost executor or a crash never duplicates rows of finished ones.
    Each task keeps one file open for every ecosystem; with fewer it would have to
    sort its rows first, and spill them where they do not fit in memory.
    """
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, str(max(int(before), len(ECOSYSTEMS))))
    try:
        (df.filter(F.col("ecosystem").isin(ecosystems))
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy("ecosystem")
           .parquet(os.path.join(out_dir, table)))
    finally:
        conf.set(writers, before)


def read_stage(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a stage table written by write_stage, its ecosystem first."""
    rows = spark.read.parquet(os.path.join(out_dir, table))
    return rows.select("ecosystem", *(c for c in rows.columns if c != "ecosystem"))
