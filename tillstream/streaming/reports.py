"""Streaming jobs that each maintain a single report from a stream of orders."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.layouts import LAYOUTS, V1, V2, Layout
from tillstream.operators import reports
from tillstream.operators.reports import Report
from tillstream.operators.unify import union_layouts
from tillstream.sources.feeds import stream_orders
from tillstream.sources.folders import watch_folder
from tillstream.sources.replay import Landing
from tillstream.storage.scratch import scratch_scope
from tillstream.storage.tables import BatchTable, AppendOnlyTable, empty_table
from tillstream.streaming.job import (
    RETAINED_VERSIONS,
    QuerySpec,
    StreamJob,
    run_concurrently,
)


class LiveReport(StreamJob):
    """Maintains one report in a table, using append mode for feeds and complete mode for aggregates.

    Partial aggregation runs in each task before the shuffle, so skewed client or product keys add no
    extra cost. There is no watermark, so late rows are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        report: Report,
        layout: Layout,
        root: str | None = None,
    ):
        super().__init__(spark, root)
        self.report = report
        self.layout = layout
        self.name = report.query_name(layout)
        self._without_orders = report.compute(empty_table(spark, layout.schema), layout)
        path = f"{self.root}/{self.name}"
        schema = self._without_orders.schema
        if report.is_feed:
            self.table = AppendOnlyTable(spark, path, schema)
        else:
            self.table = BatchTable(spark, path, schema, keep=RETAINED_VERSIONS)

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        report_df = self.report.compute(stream, self.layout)
        if self.report.is_feed:
            return [QuerySpec(self.name, report_df, self.table)]
        write_batch = (
            self._publish_sorted if self.report.ranked_by else self.table.write
        )
        return [
            QuerySpec(
                self.name, report_df, write_batch, "complete", self.report.few_groups
            )
        ]

    def _publish_sorted(self, batch_df: DataFrame, batch_id: int) -> None:
        # A sort reads its input twice, which without the cache would update and commit the state twice.
        batch_df.persist()
        try:
            self.table.write(self.report.sort(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def stored(self) -> DataFrame:
        """Return the report's rows in no particular order."""
        if self.report.is_feed:
            return self.table.read()
        return self.table.latest() if self.table.batch_ids() else self._without_orders

    def result(self) -> DataFrame:
        return self.report.sort(self.stored())


def _run_from_files(
    spark: SparkSession, data_dir: str, report: Report, layout: Layout, out: str | None
) -> DataFrame:
    job = LiveReport(spark, report, layout, out)
    with scratch_scope():
        job.run(
            watch_folder(
                spark, Landing.of_feed(spark, data_dir, layout, out).land(), layout
            )
        )
    return job.result()


def _run_from_orders(
    spark: SparkSession, data_dir: str, report: Report, layout: Layout, out: str | None
) -> DataFrame:
    return (
        LiveReport(spark, report, layout, out)
        .run(stream_orders(spark, data_dir, layout))
        .result()
    )


def raw_orders_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the stored layout 1 files into a landing folder and stream every order as a typed row."""
    return _run_from_files(spark, data_dir, reports.RAW_ORDERS, V1, out)


def raw_orders_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the stored layout 2 files into a landing folder and stream every order as a typed row."""
    return _run_from_files(spark, data_dir, reports.RAW_ORDERS, V2, out)


def total_sales_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the running revenue, order count and mean order value for layout 1."""
    return _run_from_orders(spark, data_dir, reports.TOTAL_SALES, V1, out)


def total_sales_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the running revenue, order count and mean order value for layout 2."""
    return _run_from_orders(spark, data_dir, reports.TOTAL_SALES, V2, out)


def sales_by_product_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return running layout 1 sales per product name, highest revenue first."""
    return _run_from_orders(spark, data_dir, reports.SALES_BY_PRODUCT, V1, out)


def sales_by_product_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return running layout 2 sales and mean price per product id and name, highest revenue first."""
    return _run_from_orders(spark, data_dir, reports.SALES_BY_PRODUCT, V2, out)


def sales_by_client_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return running layout 1 spend per client id and name, highest first."""
    return _run_from_orders(spark, data_dir, reports.SALES_BY_CLIENT, V1, out)


def sales_by_client_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return running layout 2 spend per client id, highest first."""
    return _run_from_orders(spark, data_dir, reports.SALES_BY_CLIENT, V2, out)


def orders_by_status_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the running layout 1 order count and value per status."""
    return _run_from_orders(spark, data_dir, reports.ORDERS_BY_STATUS, V1, out)


def orders_by_status_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the running layout 2 order count and value per status."""
    return _run_from_orders(spark, data_dir, reports.ORDERS_BY_STATUS, V2, out)


def high_value_orders_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the layout 1 orders with an amount above 100."""
    return _run_from_orders(spark, data_dir, reports.HIGH_VALUE_ORDERS, V1, out)


def high_value_orders_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the layout 2 orders with an amount above 100."""
    return _run_from_orders(spark, data_dir, reports.HIGH_VALUE_ORDERS, V2, out)


def top_products_v1(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return all layout 1 products sorted by running units sold, highest first."""
    return _run_from_orders(spark, data_dir, reports.TOP_PRODUCTS, V1, out)


def top_products_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return all layout 2 products sorted by running units sold, highest first."""
    return _run_from_orders(spark, data_dir, reports.TOP_PRODUCTS, V2, out)


def order_statistics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the running minimum, maximum, mean and sum of quantities and amounts, one row per layout."""
    jobs = {
        layout: LiveReport(spark, reports.STATISTICS, layout, out) for layout in LAYOUTS
    }
    run_concurrently(
        (job, stream_orders(spark, data_dir, layout)) for layout, job in jobs.items()
    )
    return union_layouts(lambda layout: jobs[layout].result())
