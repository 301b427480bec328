"""Test the seven standing reports on small CSV files against hand-computed results. All data is synthetic."""

import os
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.compare import assert_rows_equal, to_tuples
from tests.crashes import drop_last_commit
from tests.feeds import NAN, csv_header, make_order, make_orders_df, write_data_dir
from tillstream.catalog import JOBS
from tillstream.layouts import V1, V2, layout_for
from tillstream.operators import reports
from tillstream.sources.folders import read_folder, watch_folder
from tillstream.streaming.console import ConsoleReports, live_console_reports
from tillstream.streaming.job import wait_for_all
from tillstream.streaming.report_suite import ReportSuite, run_reports

V1_CSV = f"""{csv_header(V1)}
1,K1,Ada Stone,Drill,1,250.00,2030-03-01,Completed,250.00
2,K2,Ben Reed,Pipe 3",4,25.00,2030-03-01,Pending,100.00
3,K1,Ada Stone,Saw,1,100.01,2030-03-02,Cancelled,100.01
4,K1,A. Stone,Drill,2,200.00,2030-03-03,Completed,400.00
5,K3,Cy Moss,"Nut, hex",4,0.50,2030-03-04,Completed,2.00"""

V2_CSV = f"""{csv_header(V2)}
1,K1,X1,Drill,1,250.00,250.00,2030-03-01,Completed
2,K2,X2,Pipe 3",4,25.00,100.00,2030-03-01,Pending
3,K1,X3,Saw,1,100.01,100.01,2030-03-02,Cancelled
4,K1,X1,Drill,2,200.00,400.00,2030-03-03,Completed
5,K3,X4,"Nut, hex",4,0.50,2.00,2030-03-04,Completed"""

RESENT_CSV = csv_header(V2) + '\n2,K2,X2,"Pipe 3""",4,25.0,100.0,2030-03-01,Pending'

DIRTY_CSV = f"""{csv_header(V2)}
oops,K1,X1,Drill,1,10.00,10.00,2030-03-01,Completed
7,,X1,Drill,2.0,10.00,20.00,2030-13-40,completed
8,K2,X3,Saw,1,5.00,,2030-03-02,Pending
9,K2,X3"""


def get_report_results(suite):
    return {name: live_report.result() for name, live_report in suite.reports.items()}


def make_products_csv(count, start=0):
    lines = [
        f"{n},K{n},X{n},A product with a long name {n},{n},1,{n},2030-03-01,Done"
        for n in range(start, count)
    ]
    return "\n".join([csv_header(V2), *lines])


def wait_until(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_reports_default_to_layout_1(spark, folder):
    (folder / "a.csv").write_text(V1_CSV)
    results = get_report_results(run_reports(spark, str(folder)))

    assert results["raw_orders"].schema == V1.schema
    assert results["raw_orders"].count() == 5
    assert_rows_equal(results["total_sales"], [(852.01, 5, 170.402)])
    assert_rows_equal(
        results["sales_by_product"],
        [
            ("Drill", 650.0, 3, 2),
            ("Saw", 100.01, 1, 1),
            ('Pipe 3"', 100.0, 4, 1),
            ("Nut, hex", 2.0, 4, 1),
        ],
        ordered=True,
    )
    assert_rows_equal(
        results["sales_by_client"],
        [
            ("K1", "A. Stone", 400.0, 1, 400.0),
            ("K1", "Ada Stone", 350.01, 2, 175.005),
            ("K2", "Ben Reed", 100.0, 1, 100.0),
            ("K3", "Cy Moss", 2.0, 1, 2.0),
        ],
        ordered=True,
    )
    assert_rows_equal(
        results["orders_by_status"],
        [("Completed", 3, 652.0), ("Pending", 1, 100.0), ("Cancelled", 1, 100.01)],
    )
    assert_rows_equal(
        results["high_value_orders"],
        [
            (1, "Ada Stone", "Drill", 250.0, "Completed"),
            (3, "Ada Stone", "Saw", 100.01, "Cancelled"),
            (4, "A. Stone", "Drill", 400.0, "Completed"),
        ],
    )
    assert_rows_equal(
        results["top_products"],
        [("Nut, hex", 4), ('Pipe 3"', 4), ("Drill", 3), ("Saw", 1)],
        ordered=True,
    )


def test_layout_2_accumulates_totals_across_batches_and_parses_both_quote_styles(
    spark, folder
):
    (folder / "a.csv").write_text(V2_CSV)
    (folder / "b.csv").write_text(RESENT_CSV)
    results = get_report_results(
        ReportSuite(spark, V2).run(
            watch_folder(spark, str(folder), V2, maxFilesPerTrigger=1)
        )
    )

    assert_rows_equal(results["total_sales"], [(952.01, 6, 952.01 / 6)])
    assert_rows_equal(
        results["sales_by_product"],
        [
            ("X1", "Drill", 650.0, 3, 2, 225.0),
            ("X2", 'Pipe 3"', 200.0, 8, 2, 25.0),
            ("X3", "Saw", 100.01, 1, 1, 100.01),
            ("X4", "Nut, hex", 2.0, 4, 1, 0.5),
        ],
        ordered=True,
    )
    assert_rows_equal(
        results["sales_by_client"],
        [("K1", 750.01, 3, 750.01 / 3), ("K2", 200.0, 2, 100.0), ("K3", 2.0, 1, 2.0)],
        ordered=True,
    )
    assert_rows_equal(
        results["high_value_orders"].select("order_id", "client_id"),
        [(1, "K1"), (3, "K1"), (4, "K1")],
    )
    assert_rows_equal(
        results["top_products"],
        [
            ("X2", 'Pipe 3"', 8),
            ("X4", "Nut, hex", 4),
            ("X1", "Drill", 3),
            ("X3", "Saw", 1),
        ],
        ordered=True,
    )


@pytest.mark.parametrize(
    ("number", "layout"), [(1, V1), (2, V2), (0, V2), (3, V2), (-1, V2)]
)
def test_layout_for_returns_v2_for_any_number_except_1(number, layout):
    assert layout_for(number) is layout


def test_malformed_rows_are_kept_and_their_valid_fields_aggregated(spark, folder):
    (folder / "a.csv").write_text(DIRTY_CSV)
    orders_df = read_folder(spark, str(folder), V2)

    assert_rows_equal(reports.TOTAL_SALES(orders_df, V2), [(30.0, 3, 15.0)])
    assert_rows_equal(
        reports.ORDERS_BY_STATUS(orders_df, V2),
        [
            ("Completed", 0, 10.0),
            ("completed", 1, 20.0),
            ("Pending", 1, None),
            (None, 1, None),
        ],
    )
    assert_rows_equal(
        reports.SALES_BY_CLIENT(orders_df, V2),
        [(None, 20.0, 1, 20.0), ("K1", 10.0, 0, 10.0), ("K2", None, 2, None)],
        ordered=True,
    )
    assert_rows_equal(
        reports.STATISTICS(orders_df, V2), [(1, 1, 1.0, 2, 10.0, 20.0, 15.0, 30.0)]
    )
    assert reports.HIGH_VALUE_ORDERS(orders_df, V2).isEmpty()


def test_nan_counts_as_high_value_propagates_and_sorts_first(spark):
    orders_df = make_orders_df(
        spark,
        [
            make_order(1, total_amount=NAN),
            make_order(2),
            make_order(3, client_id="K2", total_amount=99.0),
        ],
    )
    assert_rows_equal(
        reports.SALES_BY_CLIENT(orders_df, V2),
        [("K1", NAN, 2, NAN), ("K2", 99.0, 1, 99.0)],
        ordered=True,
    )
    assert_rows_equal(
        reports.high_value_orders(orders_df, V2).select("order_id"), [(1,)]
    )
    assert_rows_equal(
        reports.high_value_orders(orders_df, V2, above=10).select("order_id"),
        [(1,), (3,)],
    )


@pytest.mark.parametrize(
    "name", ["high_value_orders_v1", "high_value_orders_v2", "high_value_orders_named"]
)
def test_nan_is_returned_when_parquet_statistics_omit_it(spark, tmp_path, name):
    orders = [make_order(1, total_amount=NAN), make_order(2, total_amount=50.0)]
    assert_rows_equal(
        JOBS[name](spark, write_data_dir(tmp_path, orders, orders)).select("order_id"),
        [(1,)],
    )


def test_layout_mismatch_yields_null_revenue_without_error(spark, folder):
    (folder / "a.csv").write_text(V2_CSV)
    assert_rows_equal(
        reports.TOTAL_SALES(read_folder(spark, str(folder), V1), V1), [(None, 5, None)]
    )


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_reports(spark, str(tmp_path / "nowhere"))


def test_empty_folder_publishes_nothing_and_header_only_file_publishes_null_total(
    spark, folder, root
):
    assert (
        run_reports(spark, str(folder), root=root)
        .reports["total_sales"]
        .table.batch_ids()
        == []
    )
    (folder / "a.csv").write_text(csv_header(V1))
    assert_rows_equal(
        run_reports(spark, str(folder), root=root)
        .reports["total_sales"]
        .table.latest(),
        [(None, 0, None)],
    )


def test_restart_reads_only_new_files_and_batch_replay_is_idempotent(
    spark, folder, root
):
    (folder / "a.csv").write_text(V2_CSV)
    run_reports(spark, str(folder), 2, root)

    (folder / "b.csv").write_text(RESENT_CSV)
    os.utime(folder / "b.csv", (1e9, 1e9))
    expected = to_tuples(run_reports(spark, str(folder), 2).result())
    (folder / "a.csv").write_text(DIRTY_CSV)
    assert_rows_equal(run_reports(spark, str(folder), 2, root).result(), expected)

    drop_last_commit(root)
    suite = run_reports(spark, str(folder), 2, root)
    assert_rows_equal(suite.result(), expected)
    assert_rows_equal(suite.summary(), [(6, 3, 6, 952.01, 16, 4, 3, 3)])


def test_next_run_processes_files_landed_after_crash(spark, folder, root):
    (folder / "a.csv").write_text(V2_CSV)
    run_reports(spark, str(folder), 2, root)
    drop_last_commit(root)
    (folder / "b.csv").write_text(RESENT_CSV)
    assert_rows_equal(
        run_reports(spark, str(folder), 2, root).summary(),
        [(6, 3, 6, 952.01, 16, 4, 3, 3)],
    )


def test_published_reports_are_sorted_on_disk(strained_spark, folder, tmp_path, root):
    (folder / "a.csv").write_text(make_products_csv(200))
    run_reports(strained_spark, str(folder), 2, root)
    files = sorted((tmp_path / "job" / "top_products_v2").rglob("part-*.parquet"))
    quantities = [
        quantity
        for file in files
        for quantity in pq.ParquetFile(file).read()["total_quantity_sold"].to_pylist()
    ]
    assert len(files) > 1
    assert quantities == list(range(199, -1, -1))


def test_report_failure_stops_all_queries(spark, folder, monkeypatch):
    def fail_write(df, batch_id):
        raise OSError("disk full")

    (folder / "a.csv").write_text(V1_CSV)
    suite = ReportSuite(spark)
    monkeypatch.setattr(suite.reports["orders_by_status"].table, "write", fail_write)
    with pytest.raises(StreamingQueryException, match="disk full"):
        suite.run(watch_folder(spark, str(folder), V1), every="1 second")
    assert spark.streams.active == []


def test_live_job_processes_new_files_until_any_query_stops(spark, folder):
    suite = ReportSuite(spark, V2)
    job_thread = threading.Thread(
        target=suite.run,
        args=(watch_folder(spark, str(folder), V2), "200 milliseconds"),
    )
    job_thread.start()
    try:
        wait_until(lambda: len(spark.streams.active) == 7)
        assert {query.name for query in spark.streams.active} == {
            f"{name}_v2" for name in suite.reports
        }
        for name, text, expected_count in [
            ("a.csv", V2_CSV, 5),
            ("b.csv", RESENT_CSV, 6),
        ]:
            (folder / "_upload").write_text(text)
            (folder / "_upload").rename(folder / name)
            wait_until(
                lambda count=expected_count: suite.reports["total_sales"]
                .result()
                .first()
                .total_orders
                == count
            )
    finally:
        spark.streams.active[0].stop()
        job_thread.join(60)
    assert not job_thread.is_alive()
    assert spark.streams.active == []


def test_job_leaves_session_config_unchanged(spark, folder):
    original_conf = spark.conf.getAll
    run_reports(spark, str(folder))
    assert spark.conf.getAll == original_conf


def test_console_shows_twenty_rows_and_truncates_cells_except_in_raw_feed(
    spark, folder, root, capsys
):
    for name, text in [
        ("a.csv", make_products_csv(130)),
        ("b.csv", make_products_csv(131, start=130)),
    ]:
        (folder / name).write_text(text)
        printed_df = (
            ConsoleReports(spark, V2, root)
            .run(watch_folder(spark, str(folder), V2))
            .result()
        )

    stdout = capsys.readouterr().out
    assert all(
        f"{report.name}_v2, batch {n}" in stdout
        for report in reports.STANDING_REPORTS
        for n in (0, 1)
    )
    assert "only showing top 20 rows" in stdout
    assert "A product with a long name 130" in stdout
    assert "A product with a ..." in stdout

    lines = {row[:3]: row[3] for row in to_tuples(printed_df)}
    assert max(row_no for _, _, row_no in lines) == 20
    assert lines["top_products", 1, 1] == "X130 | A product with a ... | 130"
    assert lines["top_products", 1, 20] == "X111 | A product with a ... | 111"
    assert lines["orders_by_status", 1, 1] == "Done | 131 | 8515.0"
    assert ("raw_orders", 1, 2) not in lines


def test_every_batch_is_printed_and_published_and_console_does_not_persist_feeds(
    spark, folder, root
):
    for file_no in range(4):
        (folder / f"{file_no}.csv").write_text(
            make_products_csv(15 * file_no + 115, start=15 * file_no + 100)
        )
    stream_df = watch_folder(spark, str(folder), V2, maxFilesPerTrigger=1)
    console = ConsoleReports(spark, V2, root)
    with console.running(stream_df) as queries:
        assert [query.name for query in queries] == [
            report.query_name(V2) for report in reports.STANDING_REPORTS
        ]
        wait_for_all(queries)
    assert console.result().select("report", "batch_id").distinct().count() == 7 * 4
    assert console.result().filter("report = 'raw_orders'").count() == 60
    assert {entry.name for entry in Path(root).iterdir()} == {"_checkpoints", "screens"}

    aggregate_reports = [
        job
        for job in ReportSuite(spark, V2).run(stream_df).reports.values()
        if not job.report.is_feed
    ]
    assert [job.table.batch_ids() for job in aggregate_reports] == [[0, 1, 2, 3]] * 5


@pytest.mark.parametrize("first_choice", [False, True])
def test_existing_root_keeps_initial_shared_scan_setting(
    spark, folder, root, first_choice
):
    for name, text, shared_scan in [
        ("a.csv", V2_CSV, first_choice),
        ("b.csv", RESENT_CSV, not first_choice),
    ]:
        (folder / name).write_text(text)
        suite = ReportSuite(spark, V2, root, shared_scan).run(
            watch_folder(spark, str(folder), V2)
        )
    assert_rows_equal(suite.summary(), [(6, 3, 6, 952.01, 16, 4, 3, 3)])
