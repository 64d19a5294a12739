"""The stage job writes six tables per ecosystem and skips finished work on restart."""

import os
import tempfile

from verscope.operators import cleaning
from verscope.plans import tables
from verscope.sources import dump


def test_dependencies_are_extracted_without_a_shuffle(spark, monkeypatch):
    """Made-up declarations: of unknown releases and targets, with nulls, and one that comes twice."""
    releases = spark.createDataFrame([("NPM", "a", "1.0.0", None), ("NPM", "a", "1.0.0", None), ("NPM", "b", "", None), ("NPM", None, "1.0.0", None), ("Cargo", "c", None, None)],
                                     "ecosystem string, package string, version string, date timestamp_ntz")
    rows = [("a", "1.0.0", "b", "^1"), ("a", "1.0.0", "b", "^1"), ("a", "1.0.0", "b", None), ("a", "2.0.0", "b", "^1"), ("b", "", "a", "*"), ("a", "", "b", "*"),
            ("a", "1.0.0", "c", "*"), ("c", "1.0.0", "a", "*"), (None, "1.0.0", "a", "*"), ("a", None, "b", "*"), ("a", "1.0.0", None, "*")]
    declared = spark.createDataFrame([(i, "NPM", s, 1, v, 1, t, "NPM", "runtime", False, c, 1) for i, (s, v, t, c) in enumerate(rows)], dump.DEPENDENCIES)
    want = sorted(map(str, cleaning.extract_dependencies(declared, releases).collect()))
    got = cleaning.extract_dependencies_in_place(declared, releases)
    assert sorted(map(str, got.collect())) == want and len(want) == 4
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(cleaning, "FEW", 0)
    assert sorted(map(str, cleaning.extract_dependencies_in_place(declared, releases).collect())) == want


def test_stage_tables_are_written_unsorted(spark, tmp_path):
    """Sorting by ecosystem would spill large tables. A made-up table keeps its order within each ecosystem."""
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    rows = spark.range(100).coalesce(1).selectExpr("id", "if(id % 2 = 0, 'NPM', 'Cargo') AS ecosystem")
    dump.write_stage(rows, str(tmp_path), "made_up", dump.ECOSYSTEMS)
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.apply(executions.size() - 1).physicalPlanDescription()
    assert "Sort" not in plan and "made_up" in plan
    assert dump.read_stage(spark, str(tmp_path), "made_up").count() == 100 and spark.conf.get(writers) == before
