"""Tests for atomic, idempotent table writes and for scratch directory cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, raise_error, when

from tests.compare import assert_rows_equal
from tests.feeds import (
    make_landing_rows,
    csv_header,
    make_lines_df,
    make_order,
    make_orders_df,
)
from tillstream.layouts import V1
from tillstream.session import COMPACTION_INTERVAL, session_settings
from tillstream.sources.replay import Landing
from tillstream.storage.files import FileSystem
from tillstream.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tillstream.storage.tables import BatchTable, MergeOnReadTable, upsert_by
from tillstream.streaming.report_suite import run_reports
from tillstream.streaming.state import KeyedStateStore
from tillstream.streaming.upserts import OrderStatusHistory

SCHEMA = "id bigint, note string"


def make_notes_df(spark, ids, note):
    return spark.range(ids.start, ids.stop, numPartitions=2).withColumn(
        "note", lit(note)
    )


def test_reads_batches_as_increments_or_versions(spark, root):
    table = BatchTable(spark, root, SCHEMA)
    assert table.latest().isEmpty() and table.rows().isEmpty()
    table.write(make_notes_df(spark, range(1), "nine"), 9)
    table.write(make_notes_df(spark, range(1), "ten"), 10)

    assert_rows_equal(table.read(), [(0, "nine", 9), (0, "ten", 10)])
    assert_rows_equal(table.latest(), [(0, "ten")])
    assert_rows_equal(table.latest(before=10), [(0, "nine")])
    with pytest.raises(LookupError):
        table.batch(8)


def test_replay_replaces_only_its_batch_and_preserves_reader_snapshot(spark, root):
    table = BatchTable(spark, root, SCHEMA)
    table.write(make_notes_df(spark, range(1), "first"), 0)
    table.write(make_notes_df(spark, range(1), "second"), 1)
    snapshot_df = table.latest()
    BatchTable(spark, root, SCHEMA).write(make_notes_df(spark, range(1), "again"), 1)

    assert_rows_equal(table.rows(), [(0, "first"), (0, "again")])
    assert_rows_equal(snapshot_df, [(0, "second")])


def test_partially_written_batch_is_not_visible(spark, root):
    table = BatchTable(spark, root, SCHEMA)
    table.write(make_notes_df(spark, range(1), "whole"), 0)
    failing_df = spark.range(8).withColumn(
        "note", when(col("id") == 7, raise_error("lost")).otherwise("half")
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, 1)
    assert_rows_equal(table.latest(), [(0, "whole")])
    assert table.batch_ids() == [0]


def test_retention_keeps_versions_from_previous_runs(spark, root):
    BatchTable(spark, root, SCHEMA, keep=2).write(
        make_notes_df(spark, range(1), "old"), 0
    )
    table = BatchTable(spark, root, SCHEMA, keep=2)
    for batch_id in range(1, 5):
        table.write(make_notes_df(spark, range(1), "new"), batch_id)
    assert table.batch_ids() == [0, 3, 4]
    assert len(list(Path(root).glob("[!_]*"))) == 3


def test_retries_do_not_expire_previous_version(spark, root):
    table = BatchTable(spark, root, SCHEMA, keep=2)
    for batch_id in (0, 1, 1, 1):
        table.write(make_notes_df(spark, range(1), "any"), batch_id)
    assert table.batch_ids() == [0, 1]


def test_upserts_are_preserved_across_compaction_and_replay(spark, root):
    with session_settings(spark, {COMPACTION_INTERVAL: 2}):
        table = MergeOnReadTable(spark, root, SCHEMA, upsert_by("id"))
    expected = {}
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        ids = range(batch_id, batch_id + 3)
        table.write(make_notes_df(spark, ids, f"batch {batch_id}"), batch_id)
        expected |= dict.fromkeys(ids, f"batch {batch_id}")
        assert_rows_equal(table.read(), expected.items())

    # Rows from a compacted run of four batches, a compacted run of two, and the last batch.
    assert table.unmerged(before=7).count() == 6 + 4 + 3
    assert table.changes.batch_ids() == [3, 4, 5, 6]


def test_compaction_does_not_rewrite_or_expire_large_initial_batch(spark, root):
    with session_settings(spark, {COMPACTION_INTERVAL: 2}):
        table = MergeOnReadTable(spark, root, SCHEMA, upsert_by("id"))
    table.write(
        spark.range(60_000).withColumn("note", md5(col("id").cast("string"))), 0
    )
    for batch_id in range(1, 7):
        table.write(
            make_notes_df(spark, range(batch_id, batch_id + 2), "changed"), batch_id
        )

    assert (table.read().count(), table.read().filter("note = 'changed'").count()) == (
        60_000,
        7,
    )
    assert table.unmerged(before=0).isEmpty()
    assert FileSystem(spark, root).size(f"{root}/tiers") < 20_000


def test_table_can_be_reopened_with_different_compaction_interval(spark, root):
    for batch_id, compaction_interval in enumerate([2, 2, 3, 3, 3, 2, 2]):
        with session_settings(spark, {COMPACTION_INTERVAL: compaction_interval}):
            table = MergeOnReadTable(
                spark, root, "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
            )
        table.write(spark.range(1, 2), batch_id)
        assert_rows_equal(table.read(), [(batch_id + 1,)])


@pytest.mark.parametrize("key", ["id", "name"])
def test_small_batch_lookup_reads_similar_bytes_regardless_of_state_size(
    spark, tmp_path, key
):
    def add_name(ids_df):
        return ids_df.select("id", md5(col("id").cast("string")).alias("name"))

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure_lookup_bytes(num_rows):
        store = KeyedStateStore(
            spark,
            str(tmp_path / str(num_rows)),
            "id bigint, name string",
            key,
            lambda df: df,
        )
        store.record(add_name(spark.range(num_rows)), 0)
        recent_and_late_df = add_name(
            spark.range(num_rows - 10, num_rows + 10).union(
                spark.range(0, num_rows, num_rows // 20)
            )
        )
        bytes_before = get_bytes_read()
        assert len(store.earlier(recent_and_late_df, 1).collect()) == 30
        return get_bytes_read() - bytes_before

    # Disable vectored I/O because Hadoop's file system statistics do not count vectored reads.
    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        assert 0 < measure_lookup_bytes(3_000_000) < 2 * measure_lookup_bytes(300_000)


def test_claim_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).claim(str(tmp_path))


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    outer = Path(create_scratch_folder(spark, "outer"))
    with scratch_scope():
        inner = Path(create_scratch_folder(spark, "inner"))
        assert (
            inner.parent == Path(spark.conf.get("spark.checkpoint.dir"))
            and inner.is_dir()
        )
    assert outer.is_dir() and not inner.exists()


def test_streaming_job_cleans_up_scratch_folders(spark, inbox, root):
    shared_folder = Path(get_shared_folder(spark))
    entries_before = set(shared_folder.iterdir())
    for status in ("Pending", "Completed"):
        OrderStatusHistory(spark, root=root).run(
            inbox.deliver(make_order(1, status=status))
        )
    assert set(shared_folder.iterdir()) == entries_before


def test_jobs_run_on_non_local_file_system(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri())
    lines = make_lines_df(
        session,
        make_landing_rows(
            "a b.csv", [csv_header(V1), "1,K1,Ada,Saw,1,5,2024-01-31,Pending,5"]
        ),
    )

    suite = run_reports(
        session,
        Landing(lines, "viewfs://shop/data/landing").land(),
        root="viewfs://shop/data/reports",
    )
    assert_rows_equal(suite.reports["top_products"].result(), [("Saw", 1)])
    orders = make_orders_df(
        session,
        [make_order(1, "2023-01-01", status="Pending"), make_order(1, "2024-01-01")],
    )
    assert (
        OrderStatusHistory(session, root="viewfs://shop/data/history")
        .backfill(orders)
        .result()
        .count()
        == 2
    )


def test_cluster_requires_configured_shared_folder():
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
    spark.sparkContext.master = "local[2]"
    assert get_shared_folder(spark).startswith("file:")
