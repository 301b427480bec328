"""The main job: stream CSV order files from a folder and maintain all seven standing reports."""

from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillstream.layouts import V1, V2, Layout, layout_for
from tillstream.operators.reports import RAW_ORDERS, STANDING_REPORTS
from tillstream.operators.skew import lookup_join
from tillstream.operators.unify import union_all
from tillstream.sources.feeds import read_lines
from tillstream.sources.folders import watch_folder
from tillstream.sources.replay import Landing
from tillstream.storage.files import FileSystem
from tillstream.storage.scratch import (
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
    write_table,
)
from tillstream.streaming.job import QuerySpec, StreamJob, wait_for_any
from tillstream.streaming.reports import LiveReport

# Maps each overview column to its data type and candidate source columns in the reports.
_OVERVIEW_COLUMNS = {
    "key_id": ("string", {"product_id", "client_id"}),
    "key_name": ("string", {"product", "product_name", "client_name", "status"}),
    "amount": (
        "double",
        {"total_sales", "product_sales", "total_spent", "total_value"},
    ),
    "order_count": ("bigint", {"order_count", "total_orders"}),
    "units": ("bigint", {"total_quantity", "total_quantity_sold"}),
    "mean_value": ("double", {"avg_order_value", "avg_unit_price"}),
    "feed_rows": ("bigint", {"feed_rows"}),
}


class ReportSuite(StreamJob):
    """Maintains one layout's seven standing report tables as named queries, stopping when any query terminates.

    By default each query reads the source directly, so every report has a version for every batch. With
    `shared_scan`, only the raw feed reads the source and the other queries stream from its Parquet table. Each CSV
    file is then parsed once instead of seven times, but a lagging report combines several batches into one.
    The scan mode is fixed the first time a root is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout = V1,
        root: str | None = None,
        shared_scan: bool = False,
    ):
        super().__init__(spark, root)
        self.layout = layout
        self.reports = {
            report.name: LiveReport(spark, report, layout, self.root)
            for report in STANDING_REPORTS
        }
        self.raw_feed = self.reports[RAW_ORDERS.name]
        self._files = FileSystem(spark, self.root)
        separate_scans_marker = f"{self.root}/_own_scans_v{layout.number}"
        if not shared_scan and not self._files.exists(self.raw_feed.table.path):
            self._files.make_folder(separate_scans_marker)
        self._shares_scan = not self._files.exists(separate_scans_marker)

    def outputs(self, stream: DataFrame) -> Iterator[QuerySpec]:
        yield from self.raw_feed.outputs(stream)
        orders = self.raw_feed.table.follow() if self._shares_scan else stream
        for report in self.reports.values():
            if report is not self.raw_feed:
                yield from report.outputs(orders)

    def trigger(self, output: QuerySpec, every: str | None) -> dict:
        if self._shares_scan and every is None and output.name != self.raw_feed.name:
            # Downstream queries have no input yet, so they poll for raw feed batches instead of using `availableNow`.
            # Remote storage is polled less often than a local disk.
            return {
                "processingTime": (
                    "50 milliseconds" if self._files.is_local else "2 seconds"
                )
            }
        return super().trigger(output, every)

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Run until any query terminates or fails. If the shared scan finishes, downstream queries catch up first."""
        if not self._shares_scan:
            return super().run(stream, every)
        with self.running(stream, every) as queries:
            raw_feed_query, *downstream_queries = queries
            if wait_for_any(queries) is raw_feed_query:
                for query in downstream_queries:
                    query.processAllAvailable()
        return self

    def result(self) -> DataFrame:
        """Return the union of all seven stored reports, with each feed reduced to its row count and total amount."""
        return union_all(self._overview(report) for report in self.reports.values())

    def summary(self) -> DataFrame:
        """Return a single row of totals and report row counts, for validating a restarted job."""

        def report_column(report_name: str, column: str) -> Column:
            return when(col("report") == report_name, col(column))

        return self.result().agg(
            F.sum(report_column("raw_orders", "feed_rows")).alias("raw_rows"),
            F.sum(report_column("high_value_orders", "feed_rows")).alias(
                "high_value_rows"
            ),
            F.sum(report_column("total_sales", "order_count")).alias("total_orders"),
            F.sum(report_column("total_sales", "amount")).alias("total_sales"),
            F.sum(report_column("top_products", "units")).alias("total_quantity"),
            count(report_column("sales_by_product", "report")).alias("product_groups"),
            count(report_column("sales_by_client", "report")).alias("client_groups"),
            count(report_column("orders_by_status", "report")).alias("status_groups"),
        )

    def _overview(self, live_report: LiveReport) -> DataFrame:
        df = live_report.stored()
        if live_report.report.is_feed:
            df = df.agg(
                F.sum(self.layout.amount).alias("total_value"),
                count("*").alias("feed_rows"),
            )
        columns = [
            next(
                map(col, source_columns.intersection(df.columns)),
                lit(None).cast(data_type),
            ).alias(name)
            for name, (data_type, source_columns) in _OVERVIEW_COLUMNS.items()
        ]
        return df.select(lit(live_report.report.name).alias("report"), *columns)


def run_reports(
    spark: SparkSession,
    folder: str,
    layout: int = 1,
    root: str | None = None,
    every: str | None = None,
) -> ReportSuite:
    """Maintain the seven reports for the CSV files in `folder`. Any `layout` other than 1 selects layout 2.

    With `every`, block until a query terminates or fails. Otherwise, process all available files as one batch
    with a shared scan and return. Later calls with the same `root` read only new files.
    """
    resolved_layout = layout_for(layout)
    return ReportSuite(spark, resolved_layout, root, shared_scan=every is None).run(
        watch_folder(spark, folder, resolved_layout), every
    )


def _run_on_stored_files(
    spark: SparkSession, data_dir: str, layout: Layout, out: str | None
) -> DataFrame:
    root = resolve_output_folder(spark, out, "reports")
    with scratch_scope():
        return run_reports(
            spark,
            Landing.of_feed(spark, data_dir, layout, out).land(),
            layout.number,
            root,
        ).result()


def run_reports_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the stored layout 1 files, run the seven reports on them and return the combined result."""
    return _run_on_stored_files(spark, data_dir, V1, out)


def run_reports_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the stored layout 2 files, run the seven reports on them and return the combined result."""
    return _run_on_stored_files(spark, data_dir, V2, out)


def resume_reports_after_stop(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stopped_at: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Run the layout 2 reports with two restarts and return a summary after each of the three runs.

    The first run processes the files that arrived before `stopped_at`, the second processes the rest and the third
    finds no new data. Each run is a new job that recovers its state solely from the shared root folder.
    """
    lines = read_lines(spark, data_dir, V2)
    early_files = (
        lines.filter(col("landed_at") < stopped_at).select("file_name").distinct()
    )
    summary_folder = create_scratch_folder(spark, "runs")
    summaries = []
    previous_row_count = 0
    with scratch_scope():
        root = resolve_output_folder(spark, out, "reports")
        folder = f"{root}/landing_v2"
        increments = [
            lookup_join(lines, early_files, ["file_name"], how)
            for how in ("semi", "anti")
        ]
        for run_no, increment in enumerate([*increments, None], start=1):
            if increment is not None:
                Landing(increment, folder).land()
            summary = write_table(
                run_reports(spark, folder, V2.number, root).summary(),
                f"{summary_folder}/{run_no}",
            )
            new_rows = (col("raw_rows") - previous_row_count).alias("new_rows")
            summaries.append(summary.select(lit(run_no).alias("run_no"), new_rows, "*"))
            previous_row_count = summary.first().raw_rows
    return union_all(summaries)
