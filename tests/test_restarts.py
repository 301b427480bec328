"""Test each stateful job against its SQL definition over three batches, with restarts and a simulated crash."""

from concurrent.futures import Future
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.crashes import drop_last_commit
from tests.feeds import utc_timestamp
from tillstream.definitions import load_sql_definitions
from tillstream.layouts import LAYOUTS, V1, V2
from tillstream.operators.reports import HIGH_VALUE_ORDERS, SALES_BY_PRODUCT
from tillstream.operators.unify import union_layouts
from tillstream.session import COMPACTION_INTERVAL
from tillstream.sources.feeds import stream_lines, stream_orders, stream_unified_orders
from tillstream.streaming.alerts import OverdueOrderAlerts, UnusualOrderAlerts
from tillstream.streaming.boards import SalesRollup
from tillstream.streaming.ingest import DistinctOrders, LineQuarantine, UnifiedOrders
from tillstream.streaming.joins import LayoutMatcher, NamedHighValueOrders
from tillstream.streaming.reports import LiveReport
from tillstream.streaming.upserts import (
    ClientDimension,
    ClientTotals,
    CurrentOrders,
    NetSales,
    OrderStatusHistory,
)
from tillstream.streaming.windows import (
    ClientSessions,
    FinalizedDailySales,
    SlidingWindowSales,
)

# Batch boundaries fall within bursts of file arrivals, so open daily windows, timeouts and join state span batches.
BATCH_END_TIMES = [
    utc_timestamp("2023-10-26T12:00"),
    utc_timestamp("2024-01-01T12:00"),
    utc_timestamp("2030-01-01"),
]


def layout1(spark, data_dir):
    return stream_orders(spark, data_dir, V1)


def layout2(spark, data_dir):
    return stream_orders(spark, data_dir, V2)


def landed_lines(spark, data_dir):
    return union_layouts(lambda layout: stream_lines(spark, data_dir, layout))


CASES = {
    "sales_by_product_v2": (
        lambda spark, root: LiveReport(spark, SALES_BY_PRODUCT, V2, root),
        layout2,
    ),
    "high_value_orders_v1": (
        lambda spark, root: LiveReport(spark, HIGH_VALUE_ORDERS, V1, root),
        layout1,
    ),
    "drop_redelivered_rows": (
        lambda spark, root: DistinctOrders(spark, V2, root),
        layout2,
    ),
    "sales_rollup_snapshot": (SalesRollup, layout2),
    "unify_layouts": (UnifiedOrders, stream_unified_orders),
    "quarantine_bad_lines": (LineQuarantine, landed_lines),
    "current_orders_upsert": (CurrentOrders, layout2),
    "order_status_history": (OrderStatusHistory, layout2),
    "net_sales_by_product": (NetSales, layout2),
    "sales_by_client_v2": (ClientTotals, layout2),
    "client_directory_upsert": (ClientDimension, layout1),
    "daily_sales_closed": (FinalizedDailySales, layout2),
    "sliding_product_sales": (SlidingWindowSales, layout2),
    "client_order_sessions": (ClientSessions, layout2),
    "unusual_order_alerts": (UnusualOrderAlerts, layout2),
    "overdue_pending_orders": (OverdueOrderAlerts, layout2),
    "match_layout_streams": (LayoutMatcher, stream_unified_orders),
    "high_value_orders_named": (NamedHighValueOrders, stream_unified_orders),
}


def append_feed_batch(source: str, data_dir: Path, batch_no: int) -> None:
    landed_at = pc.field("landed_at")
    in_batch = landed_at < BATCH_END_TIMES[batch_no]
    if batch_no:
        in_batch &= landed_at >= BATCH_END_TIMES[batch_no - 1]
    for feed in [
        f"{kind}_v{layout.number}.parquet"
        for kind in ("orders", "landing")
        for layout in LAYOUTS
    ]:
        (data_dir / feed).mkdir(exist_ok=True)
        pq.write_table(
            pq.read_table(Path(source, feed)).filter(in_batch),
            data_dir / feed / f"{batch_no}.parquet",
        )


def run_with_interruptions(spark, source: str, data_dir: Path, name: str) -> None:
    make_job, make_stream = CASES[name]
    root = str(data_dir / "job")
    for batch_no in range(len(BATCH_END_TIMES)):
        append_feed_batch(source, data_dir, batch_no)
        job = make_job(spark, root=root).run(make_stream(spark, str(data_dir)))
        if isinstance(job, LayoutMatcher):
            job.finish()
        if batch_no == 1:
            drop_last_commit(root)
            make_job(spark, root=root).run(make_stream(spark, str(data_dir)))
    assert_matches_sql(
        make_job(spark, root=root).result(), source, load_sql_definitions()[name]
    )


@pytest.fixture(scope="module")
def interrupted_runs(
    request, spark, workers, awkward_dir, tmp_path_factory
) -> dict[tuple[str, int], Future]:
    def submit_run(name: str, compact_every: int) -> Future:
        session = spark.newSession()
        session.conf.set(COMPACTION_INTERVAL, compact_every)
        return workers.submit(
            run_with_interruptions,
            session,
            awkward_dir,
            tmp_path_factory.mktemp(name),
            name,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    return {
        (case["name"], case["compact_every"]): submit_run(**case)
        for case in selected_cases
    }


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize(
    "compact_every", [25, 2], ids=["between compactions", "during a compaction"]
)
def test_result_matches_sql_after_restarts_and_batch_replay(
    interrupted_runs, name, compact_every
):
    interrupted_runs[name, compact_every].result()
