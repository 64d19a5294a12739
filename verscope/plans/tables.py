"""The stage tables of the pipeline, built lazily from a dump directory.

A folder that `run_stages` has written serves as well: its tables are then read as they are.
Each function returns a DataFrame plan; nothing runs until an action. Analyses
start from these, so Catalyst sees the whole plan from the Parquet scans on and
prunes every column an analysis does not need.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.operators import cleaning, versions
from verscope.operators.constraints import annotate, parse_constraints
from verscope.sources import dump


def stage(name: str) -> Callable:
    """For a function that derives a table from the dump: reads the table instead if the folder holds it."""
    def wrap(derive: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(derive)
        def table(spark: SparkSession, folder: str) -> DataFrame:
            written = dump.existing_ecosystems(spark, os.path.join(folder, name))
            return dump.read_stage(spark, folder, name) if written else derive(spark, folder)
        return table
    return wrap


@stage("extract_releases")
def extract_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    return cleaning.extract_releases(dump.read_versions(spark, dump_dir))


@stage("extract_dependencies")
def extract_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    return cleaning.extract_dependencies(dump.read_dependencies(spark, dump_dir),
                                         extract_releases(spark, dump_dir))


@stage("extract_repositories")
def extract_repositories(spark: SparkSession, dump_dir: str) -> DataFrame:
    return cleaning.extract_repositories(dump.read_projects(spark, dump_dir),
                                         extract_releases(spark, dump_dir))


@stage("releases")
def convert_releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    return versions.convert_releases(extract_releases(spark, dump_dir))


def releases(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Converted releases dated on or after 1990 (ranks not renumbered)."""
    return versions.plausible(convert_releases(spark, dump_dir))


def kept_edges(extracted: DataFrame, rel: DataFrame) -> DataFrame:
    """Extracted edges with no null column and a non-empty constraint, whose target is
    a converted package and whose source release is converted; adds the source rank.
    Releases are hashed, so that no task sorts the edges."""
    targets = rel.select("ecosystem", F.col("package").alias("target")).distinct().hint("shuffle_hash")
    sources = rel.select("ecosystem", F.col("package").alias("source"), "version", "rank").hint("shuffle_hash")
    return (extracted.dropna()
            .filter(F.col("constraint") != "")
            .join(targets, ["ecosystem", "target"], "left_semi")
            .join(sources, ["ecosystem", "source", "version"], "inner"))


def convert_dependencies_from(extracted: DataFrame, rel: DataFrame) -> DataFrame:
    return annotate(kept_edges(extracted, rel), parse_constraints(extracted))


def converted_edges(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Kept edges with the source rank, before the constraint annotation."""
    return kept_edges(extract_dependencies(spark, dump_dir), convert_releases(spark, dump_dir))


@stage("dependencies")
def convert_dependencies(spark: SparkSession, dump_dir: str) -> DataFrame:
    return annotate(converted_edges(spark, dump_dir), declared_constraints(spark, dump_dir))


@stage("repositories")
def convert_repositories(spark: SparkSession, dump_dir: str) -> DataFrame:
    known = convert_releases(spark, dump_dir).select("ecosystem", "package").distinct()
    return (extract_repositories(spark, dump_dir).dropna()
            .join(known, ["ecosystem", "package"], "left_semi"))


@stage("extract_dependencies")
def declarations(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Runtime declarations, whether or not their source and target are known: no join is needed."""
    return cleaning.loaded_dependencies(dump.read_dependencies(spark, dump_dir)).filter(cleaning.kind_filter())


def declared_constraints(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Intervals and flags of every declared constraint, to look up those of converted edges."""
    return parse_constraints(declarations(spark, dump_dir))


def constraints(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Distinct constraints of converted edges with their intervals and flags."""
    return parse_constraints(converted_edges(spark, dump_dir))
