"""Streaming maintenance over several arrival batches and a restart."""

import datetime as dt
import os
import tempfile

from verscope.operators import versions
from verscope.operators.cleaning import extract_releases
from verscope.streaming import releases as st


def test_batches_and_restart_match_batch_job(spark, data_dir):
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "dump_versions.parquet"))
    rows = src.orderBy("created_timestamp", "id").collect()
    work = tempfile.mkdtemp(prefix="verscope-stream-test-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    # Arrival order by record time, cut into five files; later files hold back-dated rows too.
    chunk = len(rows) // 5 + 1
    parts = [rows[i:i + chunk] for i in range(0, len(rows), chunk)]

    def add(i):
        spark.createDataFrame(parts[i], st.VERSIONS).coalesce(1).write.parquet(
            os.path.join(feed, f"part{i}"))

    def glob():
        return os.path.join(feed, "part*", "*.parquet")

    for i in range(2):
        add(i)
    state = os.path.join(work, "state")
    st.maintain(spark, glob(), state)
    for i in range(2, len(parts)):
        add(i)
    # A restart on the same checkpoint only reads the files it has not seen.
    table = st.maintain(spark, glob(), state)
    got = st.ranked(st.current_keyed(spark, table))
    want = versions.convert_releases(extract_releases(src))
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    assert len(st._epochs(spark, table)) >= 3


def test_what_is_written_grows_with_the_records(spark, tmp_path):
    """Forty made-up records, one a batch: the table is not written anew with each of them."""
    rows = [(i, "NPM", f"p{i % 3}", i % 3, f"1.{i % 20}.0", dt.datetime(2019, 1, 1 + i % 28), dt.datetime(2019, 2, 1), dt.datetime(2019, 2, 1)) for i in range(40)]
    upsert = st.upsert_batch(str(tmp_path))
    for epoch, row in enumerate(rows):
        upsert(spark.createDataFrame([row], st.VERSIONS).coalesce(1), epoch)
    written = sum(spark.read.parquet(str(tmp_path / f"epoch={epoch}")).count() for epoch in range(40))
    assert written <= 3 * len(rows)
    got = st.current_keyed(spark, str(tmp_path))
    want = st.stable_latest(spark.createDataFrame(rows, st.VERSIONS))
    assert sorted(got.collect()) == sorted(want.collect())
