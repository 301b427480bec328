"""Tests for the side outputs (tables and files) that batch jobs write, and for the CLI."""

import inspect
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_rows_equal, to_tuples
from tests.feeds import (
    utc_timestamp,
    make_landing_rows,
    csv_header,
    make_order,
    make_orders_df,
    write_data_dir,
)
from tillstream.catalog import JOBS
from tillstream.cli import main
from tillstream.layouts import V1, V2
from tillstream.plans.files import (
    check_file_headers,
    migrate_v1_to_v2,
    read_files_by_header,
)
from tillstream.plans.quality import order_rule_violations
from tillstream.plans.sales import DailySales
from tillstream.sources.folders import read_folder
from tillstream.streaming.report_suite import ReportSuite
from tillstream.streaming.statistics import FolderStatistics

ORDER_CSV_LINE = "1,K1,Ada Stone,Drill,2,5.0,2024-01-01,Completed,10.0"


@pytest.fixture
def misfiled(tmp_path):
    swapped = [
        csv_header(V1).replace("quantity,price", "price,quantity"),
        ORDER_CSV_LINE.replace("2,5.0", "5.0,2"),
    ]
    files = {
        "good.csv": [csv_header(V1), ORDER_CSV_LINE],
        "bare.csv": [ORDER_CSV_LINE],
        "swapped.csv": swapped,
    }
    landing_v1 = [
        row for name, lines in files.items() for row in make_landing_rows(name, lines)
    ]
    return write_data_dir(
        tmp_path / "data",
        (),
        (),
        landing_v1,
        make_landing_rows("good.csv", files["good.csv"]),
    )


def test_header_check_passes_only_files_with_expected_header(spark, misfiled, root):
    check_file_headers(spark, misfiled, root)
    assert_rows_equal(
        spark.read.parquet(f"{root}/passed").select("layout", "file_name"),
        [(1, "good.csv")] * 2,
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/held_back"),
        [
            (1, "bare.csv", "no_header", 1),
            (1, "swapped.csv", "reordered", 1),
            (2, "good.csv", "other_layout", 1),
        ],
    )


def test_recovers_misfiled_orders_without_overwriting_existing_table(
    spark, misfiled, root
):
    read_files_by_header(spark, misfiled, root)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        read_files_by_header(spark, misfiled, root)
    stored_df = spark.read.parquet(f"{root}/orders").select(
        "client_name", "quantity", "unit_price", "total_amount"
    )
    assert_rows_equal(stored_df, [("Ada Stone", 2, 5.0, 10.0)] * 4)


def test_writes_rows_as_clean_or_quarantined_with_rule_violations(
    spark, tmp_path, root
):
    rows = [
        make_order(1),
        make_order(2, total_amount=10.004),
        make_order(3, quantity=-1, status=" "),
    ]
    order_rule_violations(
        spark, write_data_dir(tmp_path / "data", orders_v1=rows), root
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/orders").select(
            "order_id", "outcome", "broken_rules"
        ),
        [
            (1, "clean", []),
            (2, "clean", []),
            (3, "quarantined", ["missing_status", "bad_quantity", "amount_mismatch"]),
        ],
    )


def test_migrated_files_match_returned_orders(spark, sample_dir, root):
    migrated_df = migrate_v1_to_v2(spark, sample_dir, root)
    assert_rows_equal(
        read_folder(spark, f"{root}/csv", V2), to_tuples(migrated_df.select(*V2.fields))
    )


def test_daily_sales_restatement_is_idempotent(spark, root):
    DailySales(spark, root).load(
        make_orders_df(
            spark, [make_order(1, "2024-03-01"), make_order(2, "2024-03-02")]
        ),
        1,
    )
    late_df = make_orders_df(
        spark,
        [
            make_order(3, "2024-03-02", total_amount=None),
            make_order(None, "2024-03-03"),
        ],
    )
    for _ in range(2):
        DailySales(spark, root).load(late_df, 2)
    assert_rows_equal(
        DailySales(spark, root).read(),
        [
            (utc_timestamp("2024-03-01").date(), "kept", 1, 10.0, 1, 10.0),
            (utc_timestamp("2024-03-02").date(), "restated", 2, 10.0, 1, 10.0),
            (utc_timestamp("2024-03-03").date(), "added", 0, 10.0, None, None),
        ],
    )


def test_cli_reports_capture_and_run_end_to_end(spark, folder, tmp_path, capsys):
    (folder / "a.csv").write_text(f"{csv_header(V1)}\n{ORDER_CSV_LINE}")
    reports_dir, feeds_dir, analysis_dir = (
        str(tmp_path / name) for name in ("reports", "feeds", "analysis")
    )

    main(["reports", str(folder), "--once"])
    assert "Ada Stone" in capsys.readouterr().out
    main(["reports", str(folder), "--once", "--max-files", "1", "--out", reports_dir])
    assert_rows_equal(
        ReportSuite(spark, V1, reports_dir).reports["total_sales"].result(),
        [(10.0, 1, 10.0)],
    )

    main(["capture", str(folder), feeds_dir, "--once"])
    main(["run", "check_file_headers", feeds_dir, "--out", analysis_dir])
    assert_rows_equal(
        spark.read.parquet(f"{analysis_dir}/result"), [(1, "a.csv", "ok", 1)]
    )
    assert Path(analysis_dir, "passed").is_dir()


def test_streaming_job_writes_tables_to_out_and_resumes_on_rerun(spark, tmp_path, root):
    landing_rows = []
    for name in ("a.csv", "b c.csv"):
        landing_rows += make_landing_rows(name, [csv_header(V1), ORDER_CSV_LINE])
        main(
            [
                "run",
                "archive_order_feed",
                write_data_dir(tmp_path / name, landing_v1=landing_rows),
                "--out",
                root,
            ]
        )
    assert_rows_equal(
        spark.read.parquet(f"{root}/archive").select("source_file"),
        [("a.csv",), ("b c.csv",)],
    )
    assert [
        spark.read.parquet(f"{root}/{name}").first().row_count
        for name in ("result", "result-2")
    ] == [1, 2]
    streaming_jobs = [job for job in JOBS.values() if ".streaming." in job.__module__]
    assert all("out" in inspect.signature(job).parameters for job in streaming_jobs)


def test_cli_statistics_writes_one_version_per_batch(spark, folder, root):
    for name in ("a.csv", "b.csv"):
        (folder / name).write_text(f"{csv_header(V1)}\n{ORDER_CSV_LINE}\nstray text")
    main(["statistics", str(folder), "--once", "--max-files", "1", "--out", root])
    versions_df = FolderStatistics(spark, V1, root).versions.read()
    actual_df = versions_df.select(
        "batch_id", "row_count", "sum_quantity", "avg_amount"
    )
    assert_rows_equal(actual_df, [(0, 2, 2, 10.0), (1, 4, 4, 10.0)])


def test_every_job_is_listed_by_cli_and_documented_in_readme(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
