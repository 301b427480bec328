"""Tests on synthetic data for jobs that update stored output: sales mart, erasure, repair and medallion pipeline."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, to_tuples
from tests.crashes import drop_last_commit
from tests.feeds import (
    utc_timestamp,
    make_landing_rows,
    csv_header,
    make_lines_df,
    make_order,
    write_data_dir,
)
from tillstream.layouts import V1, V2
from tillstream.operators.unify import union_layouts
from tillstream.plans.erasure import OrderStore, erase_inactive_clients
from tillstream.plans.mart import SalesMart
from tillstream.plans.repair import ProductStatusReport, repair_misread_files
from tillstream.sources.feeds import read_unified_orders
from tillstream.sources.folders import watch_text
from tillstream.sources.replay import Landing
from tillstream.streaming.refinery import MedallionPipeline


def crash(*arguments):
    raise ConnectionError


def test_mart_surrogate_keys_are_stable_across_failed_and_repeated_loads(
    spark, tmp_path, root, monkeypatch
):
    def build_orders_df(name, orders_v1, orders_v2):
        return read_unified_orders(
            spark, write_data_dir(tmp_path / name, orders_v1, orders_v2)
        )

    def read_sales():
        return (
            SalesMart(spark, root)
            .sales()
            .select("order_id", "layout", "client_key", "client_name", "product_key")
        )

    first_load_df = build_orders_df(
        "first",
        [
            make_order(1, client_id=" k9"),
            make_order(2, client_id=" ", product_name=None),
        ],
        [],
    )
    renamed_client_order = make_order(
        None, "2024-08-01", client_id="K9", client_name="Ada Reed"
    )
    second_load_df = build_orders_df(
        "second",
        [renamed_client_order],
        [
            make_order(1, "2024-08-01", client_id="K9"),
            make_order(3, product_name="Awl"),
        ],
    )
    mart = SalesMart(spark, root)
    mart.load(first_load_df, 1)
    monkeypatch.setattr(mart.loads, "write", crash)
    with pytest.raises(ConnectionError):
        mart.load(second_load_df, 2)
    assert_rows_equal(read_sales(), [(1, 1, 1, "Ada Stone", 1), (2, 1, 0, None, 0)])

    for _ in range(2):
        SalesMart(spark, root).load(second_load_df, 2)
    assert_rows_equal(
        read_sales(), [(1, 2, 1, "Ada Reed", 1), (2, 1, 0, None, 0), (3, 2, 2, None, 2)]
    )
    assert_rows_equal(
        mart.dimension("date").select("date_key", "quarter"),
        [(0, None), (20240301, 1), (20240801, 3)],
    )


def test_load_with_missing_dimension_members_is_not_published(
    spark, tmp_path, root, monkeypatch
):
    mart = SalesMart(spark, root)
    monkeypatch.setattr(mart, "_extend_dimensions", lambda df, load_no: None)
    with pytest.raises(RuntimeError, match="without exactly one member"):
        mart.load(
            read_unified_orders(
                spark, write_data_dir(tmp_path / "data", [make_order(1)])
            ),
            1,
        )
    assert mart.facts().isEmpty()


@pytest.fixture
def clients_dir(tmp_path):
    before_cutoff = "2023-12-31T23:59:59.999999"
    at_cutoff = "2024-01-01T00:00"
    inactive_client = {"client_id": "GONE", "client_name": "Made-up Person"}
    orders_v1 = [
        make_order(1, before_cutoff),
        make_order(2, before_cutoff, **inactive_client),
        make_order(3, before_cutoff, client_id=" "),
        make_order(4, at_cutoff, client_id=" "),
    ]
    return write_data_dir(
        tmp_path / "data", orders_v1, [make_order(5, at_cutoff, client_id=" k1")]
    )


def test_erasure_purges_values_from_all_files_even_after_failure(
    spark, clients_dir, root, monkeypatch
):
    store = OrderStore(spark, root)
    store.store(read_unified_orders(spark, clients_dir))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store.audit, "write", crash)
        store.erase_inactive(utc_timestamp("2024-01-01"))
    assert store.read().filter("erased").isEmpty()

    for _ in range(2):
        store.erase_inactive(utc_timestamp("2024-01-01"))
    stored_df = store.read().select("order_id", "client_id", "erased")
    assert_rows_equal(
        stored_df,
        [
            (1, "K1", False),
            (2, None, True),
            (3, None, True),
            (4, " ", False),
            (5, " k1", False),
        ],
    )
    assert_rows_equal(store.audit.latest(), [(utc_timestamp("2024-01-01"), 5, 2, 3, 2)])
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(root).rglob("*.parquet")
        ]
    )
    assert (
        "GONE" not in file_contents
        and "Made-up Person" not in file_contents
        and store.stale_folders() == []
    )


def test_erasure_warns_about_versions_from_another_run_instead_of_deleting_them(
    spark, clients_dir, root
):
    OrderStore(spark, root).store(read_unified_orders(spark, clients_dir))
    with pytest.warns(UserWarning, match="batch=0000000000"):
        resumed_df = erase_inactive_clients(spark, clients_dir, root)
    assert_rows_equal(resumed_df, to_tuples(erase_inactive_clients(spark, clients_dir)))


def test_repair_fully_retracts_misread_rows_and_is_idempotent(spark, tmp_path, root):
    swapped_header = csv_header(V2).replace(
        "unit_price,total_amount", "total_amount,unit_price"
    )
    files = {
        "good.csv": [csv_header(V2), "1,K1,X1,Saw,1,0.1,0.1,2024-01-01,Done"],
        "swapped 1.csv": [swapped_header, "2,K1,X1,Saw,2,0.2,1e300,2024-01-01,Done"],
        "other.csv": [csv_header(V1), "3,K1,Ada,Saw,4,1,2024-01-01,Done,4"],
        "bare.csv": ["4,K1,X2,Awl,,1,,2024-01-01,Done"],
    }
    landing_rows = [
        row
        for file_name, lines in files.items()
        for row in make_landing_rows(file_name, lines)
    ]
    data_dir = write_data_dir(tmp_path / "data", landing_v2=landing_rows)
    expected = [
        (2, "Saw", "Done", 2, 1, 2, 3, 3, 7, 1e300, 4.3),
        (2, "Saw", "4", 1, 1, 0, 0, 4, None, None, None),
        (2, "Awl", "Done", 0, 0, 1, 1, None, None, None, None),
    ]
    for _ in range(2):
        assert_rows_equal(repair_misread_files(spark, data_dir, root), expected)
    report = ProductStatusReport(spark, root)
    assert report.read().count() == 2
    assert_rows_equal(
        report.misread_files.latest().select("verdict"),
        [("reordered",), ("other_layout",), ("no_header",)],
    )


def test_medallion_pipeline_orders_rows_by_landing_time_across_batches_and_replays(
    spark, tmp_path, root
):
    original_line = "1,K1,X1,Saw,1,5,5,2024-03-01,Completed"
    batches = [
        {
            V1: [],
            V2: make_landing_rows(
                "again.csv",
                [csv_header(V2), original_line, ",K1,X1,Saw,1,5,5,2024-03-01,Done"],
                "2024-03-09",
            ),
        },
        {
            V1: make_landing_rows(
                "update.csv",
                ["1,K1,Ada,Saw,3,5,2024-03-02, COMPLETED,15"],
                "2024-03-05",
            ),
            V2: make_landing_rows(
                "first one.csv",
                [csv_header(V2), original_line, "2,K1,X1,Saw,1,5,5,soon,Done"],
                "2024-03-01",
            ),
        },
    ]
    for batch in batches:
        landings = {
            layout: Landing(
                make_lines_df(spark, batch[layout]), str(tmp_path / str(layout.number))
            )
            for layout in batch
        }
        stream_df = union_layouts(
            lambda layout, landings=landings: watch_text(spark, landings[layout].land())
        )
        job = MedallionPipeline(spark, root, landings).run(stream_df)
    drop_last_commit(root)
    assert_rows_equal(
        job.run(stream_df).result(),
        [
            (date(2024, 3, 1), 3, 1, 1, 1, 0, 0, 0, 0.0),
            (date(2024, 3, 2), 1, 0, 0, 0, 1, 1, 3, 15.0),
            (None, 1, 1, 0, 0, 0, 0, 0, 0.0),
        ],
    )
    assert_rows_equal(
        job.current.read().select("layout", "file_name", "line_no"),
        [(1, "update.csv", 1)],
    )
    rejected_df = job.rejected.rows().select("file_name", "line_no", "reason")
    assert_rows_equal(
        rejected_df,
        [("again.csv", 3, "missing_order_id"), ("first one.csv", 3, "bad_order_date")],
    )
