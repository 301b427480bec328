"""Streaming ingestion into durable tables: archiving, schema unification, quarantine and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillstream.functions.dates import order_month
from tillstream.layouts import COMMON_FIELDS, COMMON_SCHEMA, SOURCE_SCHEMA, V2, Layout
from tillstream.operators.lines import validate_lines, first_lines
from tillstream.operators.reports import order_count
from tillstream.operators.unify import union_layouts, to_common_schema
from tillstream.sources.feeds import stream_lines, stream_orders, stream_unified_orders
from tillstream.sources.folders import watch_folder
from tillstream.sources.replay import Landing
from tillstream.storage.scratch import scratch_scope
from tillstream.storage.tables import BatchTable, AppendOnlyTable
from tillstream.streaming.job import QuerySpec, StreamJob
from tillstream.streaming.state import KeyedStateStore, aggregate_with_new_flag


class OrderArchive(StreamJob):
    """Appends orders from both landing folders to a single table partitioned by order month.

    Rows without a valid date go to the null partition. Build the input with `stream_archive_input`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = f"layout int, source_file string, {COMMON_SCHEMA}, order_month date"
        self._archive = AppendOnlyTable(
            spark, f"{self.root}/archive", schema, partition_by=["order_month"]
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        # Rebalance to avoid small files in sparse months and to split skewed months across tasks.
        rebalanced_df = stream.withColumn("order_month", order_month()).hint(
            "rebalance", "order_month"
        )
        return [QuerySpec("order_archive", rebalanced_df, self._archive)]

    def result(self) -> DataFrame:
        return self._archive.read()


def stream_archive_input(spark: SparkSession, folders: dict[Layout, str]) -> DataFrame:
    """Return a single stream of orders from both layouts' landing folders, with a `source_file` column."""

    def stream_layout(layout: Layout) -> DataFrame:
        return to_common_schema(
            watch_folder(spark, folders[layout], layout, file_column="source_file"),
            layout,
        )

    return union_layouts(stream_layout)


class UnifiedOrders(StreamJob):
    """Appends a stream of orders from both layouts to a single table with the common schema."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._orders = AppendOnlyTable(
            spark, f"{self.root}/orders", f"{SOURCE_SCHEMA}, {COMMON_SCHEMA}"
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [QuerySpec("unified_orders", stream, self._orders)]

    def result(self) -> DataFrame:
        return self._orders.read()


class LineQuarantine(StreamJob):
    """Splits a stream of raw lines into typed orders and quarantined lines with a rejection reason.

    Both outputs are partitions of a single write, so each line is parsed once and ends up in exactly one of them.
    The first line of each file is kept in state, so a file's lines may arrive in any order and across batches.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = f"{SOURCE_SCHEMA}, {COMMON_SCHEMA}, reason string, line_text string, outcome string"
        self._lines = BatchTable(
            spark, f"{self.root}/lines", schema, partition_by=["outcome"]
        )
        self._headers = KeyedStateStore(
            spark,
            f"{self.root}/headers",
            f"{SOURCE_SCHEMA}, line_text string",
            key="file_name",
            summarise=first_lines,
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [QuerySpec("line_quarantine", stream, self._sort_out)]

    def _sort_out(self, lines: DataFrame, batch_id: int) -> None:
        is_invalid = col("reason").isNotNull()
        # If this batch contains an earlier line than the stored header, the stored header is reprocessed as data.
        previous_headers, headers = self._headers.before_and_after(lines, batch_id)
        validated_df = validate_lines(
            lines.unionByName(previous_headers), headers
        ).withColumns(
            {
                "line_text": when(is_invalid, col("line_text")),
                "outcome": when(is_invalid, "quarantined").otherwise("good"),
            }
        )
        self._lines.write(validated_df, batch_id)

    def good_orders(self) -> DataFrame:
        """Return the valid lines as typed orders."""
        return self._with_outcome("good", "landed_at", *COMMON_FIELDS)

    def result(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._with_outcome("quarantined", "reason", "line_text")

    def _with_outcome(self, outcome: str, *columns: str) -> DataFrame:
        lines = self._lines.rows().filter(col("outcome") == outcome)
        return lines.select("layout", "file_name", "line_no", *columns)


class DistinctOrders(StreamJob):
    """Deduplicates orders on all order fields, no matter how late a duplicate arrives.

    `dropDuplicates` would shuffle every copy of a row to one task. An aggregation combines them map-side first.
    """

    def __init__(self, spark: SparkSession, layout: Layout, root: str | None = None):
        super().__init__(spark, root)
        self._layout = layout
        self._orders = BatchTable(spark, f"{self.root}/orders", layout.schema)

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        deduplicated_df = aggregate_with_new_flag(stream, self._layout.fields).filter(
            "is_new"
        )
        return [
            QuerySpec("distinct_orders", deduplicated_df, self._orders.write, "update")
        ]

    def result(self) -> DataFrame:
        return self._orders.rows()


def archive_order_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay both layouts' stored files, archive them by order month and return totals per layout and month."""
    archive = OrderArchive(spark, root=out)

    def replay_layout(layout: Layout) -> DataFrame:
        landing = Landing.of_feed(spark, data_dir, layout, out)
        orders = watch_folder(spark, landing.land(), layout, file_column="source_file")
        return to_common_schema(landing.with_true_name(orders, "source_file"), layout)

    with scratch_scope():
        archive.run(union_layouts(replay_layout))
    by_month = archive.result().groupBy("layout", "order_month")
    return by_month.agg(
        count("*").alias("row_count"),
        order_count(),
        count_distinct("source_file").alias("source_files"),
        F.sum("total_amount").alias("total_sales"),
    )


def unify_layouts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the orders of both layouts into a single table with the common schema and return it."""
    return (
        UnifiedOrders(spark, root=out)
        .run(stream_unified_orders(spark, data_dir))
        .result()
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the malformed lines that would otherwise be silently parsed as nulls, each with a rejection reason."""
    lines = union_layouts(lambda layout: stream_lines(spark, data_dir, layout))
    return LineQuarantine(spark, root=out).run(lines).result()


def drop_redelivered_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the layout 2 orders with redelivered duplicates removed."""
    return (
        DistinctOrders(spark, V2, out).run(stream_orders(spark, data_dir, V2)).result()
    )
