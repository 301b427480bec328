"""Console output for the seven standing reports."""

import threading
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tillstream.layouts import V1, Layout
from tillstream.operators.reports import RAW_ORDERS, STANDING_REPORTS
from tillstream.operators.unify import union_layouts, union_all
from tillstream.sources.folders import watch_folder
from tillstream.sources.replay import Landing
from tillstream.storage.scratch import scratch_scope
from tillstream.storage.tables import BatchTable
from tillstream.streaming.job import QuerySpec, StreamJob
from tillstream.streaming.reports import LiveReport

CONSOLE_MAX_ROWS = 20
CELL_WIDTH = 20

_print_lock = threading.Lock()


class ConsoleSink:
    """Prints each micro-batch of a report and logs the output, retaining all batches or only the last `keep`.

    Spark's console sink collects the entire batch to the driver to print twenty rows. This sink applies
    the limit on the executors, so it works for reports of any size.
    """

    def __init__(self, live_report: LiveReport, keep: int | None = None):
        self._live = live_report
        self._columns = live_report.table.schema.names
        self._cell_width = 0 if live_report.report is RAW_ORDERS else CELL_WIDTH
        schema = StructType(list(live_report.table.schema)).add("row_no", "integer")
        self._log = BatchTable(
            live_report.spark,
            f"{live_report.root}/screens/{live_report.name}",
            schema,
            keep=keep,
        )

    def output(self, orders: DataFrame) -> QuerySpec:
        report, name = self._live.report, self._live.name
        df = report.compute(orders, self._live.layout)
        if report.is_feed:
            return QuerySpec(name, df, self.show)
        # A limit without a sort could skip partitions, and their state stores would then miss the batch.
        sort_keys = report.ranking(df) if report.ranked_by else df.columns[:1]
        return QuerySpec(
            name,
            df.orderBy(*sort_keys).limit(CONSOLE_MAX_ROWS + 1),
            self.show,
            "complete",
            report.few_groups,
        )

    def show(self, batch_df: DataFrame, batch_id: int) -> None:
        # Fetch one extra row so that `DataFrame.show` can indicate that the output was truncated.
        rows = batch_df.take(CONSOLE_MAX_ROWS + 1)
        data = {name: [row[name] for row in rows] for name in self._columns} | {
            "row_no": range(1, len(rows) + 1)
        }
        preview_df = batch_df.sparkSession.createDataFrame(
            pa.table(data), self._log.schema
        )
        self._log.write(preview_df.coalesce(1), batch_id)
        with _print_lock:
            print(f"{self._live.name}, batch {batch_id}")
            preview_df.drop("row_no").show(CONSOLE_MAX_ROWS, truncate=self._cell_width)

    def printed(self) -> DataFrame:
        """Return each printed row as a line of text, with its batch ID and row number."""
        line = concat_ws(" | ", *map(self._cell, self._columns)).alias("line")
        printed_df = self._log.read().filter(col("row_no") <= CONSOLE_MAX_ROWS)
        return printed_df.select(
            lit(self._live.report.name).alias("report"), "batch_id", "row_no", line
        )

    def _cell(self, column: str) -> Column:
        text = coalesce(col(column).cast("string"), lit("NULL"))
        if not self._cell_width:
            return text
        truncated = concat(left(text, lit(self._cell_width - 3)), lit("..."))
        return when(length(text) > self._cell_width, truncated).otherwise(text)


class ConsoleReports(StreamJob):
    """Prints up to twenty rows of each standing report after every micro-batch, instead of writing report tables.

    Each of the seven queries is named after its report and reads the source directly; the input is not persisted.
    Cells are truncated to twenty characters, except in the raw feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout = V1,
        root: str | None = None,
        keep: int | None = None,
    ):
        super().__init__(spark, root)
        self._screens = [
            ConsoleSink(LiveReport(spark, report, layout, self.root), keep)
            for report in STANDING_REPORTS
        ]

    def outputs(self, stream: DataFrame) -> Iterator[QuerySpec]:
        return (sink.output(stream) for sink in self._screens)

    def result(self) -> DataFrame:
        """Return the logged console output of all reports."""
        return union_all(sink.printed() for sink in self._screens)


def live_console_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay both layouts' stored files, print every micro-batch of their reports and return the printed lines."""

    def run_layout(layout: Layout) -> DataFrame:
        job = ConsoleReports(spark, layout, out)
        with scratch_scope():
            job.run(
                watch_folder(
                    spark, Landing.of_feed(spark, data_dir, layout, out).land(), layout
                )
            )
        return job.result()

    return union_layouts(run_layout)
