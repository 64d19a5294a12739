"""The dump as CSV files: headers in any order, and text that comes back unchanged."""

import datetime as dt
import random
import re

import pytest

from verscope.sources import dump

ROWS = '''"Number","Published Timestamp","ID","Project Name","Platform","Project ID","Created Timestamp","Updated Timestamp","Extra"
" 1.0.0 ","2019-05-01 10:00:00.25 UTC","1","a,b ""c"" \\d","NPM","7","2019-05-02 00:00:00 UTC",,"x"
"null",,"2","two
lines","Cargo",,,,
'''


def test_csv_columns_are_found_by_header(spark, tmp_path):
    """The package names are made up to hold commas, quotes, backslashes and line breaks."""
    (tmp_path / "dump_versions.csv").write_text(ROWS)
    first, second = dump.read_versions(spark, str(tmp_path)).orderBy("id").collect()
    assert (first.id, first.number, first.project_name, first.project_id) == (1, " 1.0.0 ", 'a,b "c" \\d', 7)
    assert first.published_timestamp == dt.datetime(2019, 5, 1, 10, 0, 0, 250000) and first.updated_timestamp is None
    assert (second.number, second.project_name, second.project_id) == ("null", "two\nlines", None)
    assert second.published_timestamp is None


@pytest.mark.parametrize("split_bytes", ["64", "1m"])
def test_csv_files_in_splits(spark, tmp_path, split_bytes):
    """Made-up records with every odd character, read in splits that may begin anywhere."""
    rng = random.Random(2)
    some = lambda: "".join(rng.choice(['a', 'b,', '"', '\n', '\r', '\\', "'", ' ', 'é', 'null']) for _ in range(rng.randrange(12)))
    rows = [(i, some() or None, some() or None) for i in range(300)]
    folder = tmp_path / "table.csv"
    folder.mkdir()
    quoted = lambda value: "" if value is None else '"' + str(value).replace('"', '""') + '"'
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 1))):
        part = rows[:150] if name == "a" else rows[150:]
        lines = [",".join(["Id", "First Text", "Text"][i] for i in order)] + [",".join(quoted(row[i]) for i in order) for row in part]
        (folder / f"{name}.csv").write_bytes("\n".join([*lines, "broken,record", "x,y,z" if name == "b" else ",,"]).encode() + b"\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert split_bytes == "1m" or spark.read.text(str(folder), lineSep="\n").rdd.getNumPartitions() > 50
        got = dump.read_csv(spark, str(folder), "id int, first_text string, text string").collect()
        rejected = [r.text for r in dump.rejected_records(spark, str(folder)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {tuple(r) for r in got} == {*rows, (None, None, None), (None, "z", "x")} and len(got) == 302
    assert rejected == ["broken,record"] * 2


def test_whole_lines_are_not_shuffled(spark, tmp_path):
    """Long made-up records without line breaks: sorting them out needs no window over lines."""
    rng = random.Random(3)
    lines = ["Id,Text"] + [f'{i},"{rng.randbytes(500).hex()}"' for i in range(2000)]
    (tmp_path / "table.csv").write_text("\n".join(lines))
    plan = dump.read_csv(spark, str(tmp_path / "table.csv"), "id int, text string")
    assert plan.where("length(text) = 1000").count() == 2000
    physical = plan._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"windowspecdefinition\([^)]*line#", physical)
