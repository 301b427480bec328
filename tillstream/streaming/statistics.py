"""Streaming summary statistics of quantities and amounts over a watched folder of CSV files."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillstream.layouts import LAYOUTS, Layout, layout_for
from tillstream.operators.reports import summary_measures
from tillstream.operators.unify import union_layouts
from tillstream.sources.folders import watch_folder
from tillstream.sources.replay import Landing
from tillstream.storage.scratch import resolve_output_folder, scratch_scope
from tillstream.storage.tables import BatchTable, empty_table
from tillstream.streaming.job import QuerySpec, StreamJob


class FolderStatistics(StreamJob):
    """Writes a one-row statistics report after each batch, retaining every version but not the input rows.

    `period` is stored with each version written by this run, to identify the delivery it covers.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        root: str | None = None,
        period: date | None = None,
    ):
        super().__init__(spark, root)
        self._layout = layout
        self._period = period
        self._name = f"folder_statistics_v{layout.number}"
        schema = self._report(empty_table(spark, layout.schema)).schema
        self.versions = BatchTable(spark, f"{self.root}/{self._name}", schema)

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [
            QuerySpec(
                self._name,
                self._report(stream),
                self.versions.write,
                "complete",
                few_groups=True,
            )
        ]

    def _report(self, orders_df: DataFrame) -> DataFrame:
        report_df = orders_df.agg(
            count("*").alias("row_count"), *summary_measures(self._layout)
        )
        return report_df.select(lit(self._period).cast("date").alias("period"), "*")

    def result(self) -> DataFrame:
        """Return the latest version of the report."""
        return self.versions.latest()


def watch_statistics(
    spark: SparkSession,
    folder: str,
    layout: int = 1,
    root: str | None = None,
    every: str | None = None,
    period: date | None = None,
    **options,
) -> FolderStatistics:
    """Compute statistics over the CSV files in `folder`, once or at trigger interval `every`. `options` limit batch size."""
    resolved_layout = layout_for(layout)
    return FolderStatistics(spark, resolved_layout, root, period).run(
        watch_folder(spark, folder, resolved_layout, **options), every
    )


def live_folder_statistics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay both layouts' stored files one quarter at a time, and return the statistics written after each."""
    root = resolve_output_folder(spark, out, "statistics")

    @scratch_scope()
    def replay_layout(layout: Layout) -> None:
        landing = Landing.of_feed(spark, data_dir, layout, out)
        for quarter in landing.land_by("quarter"):
            watch_statistics(spark, landing.folder, layout.number, root, period=quarter)

    with ThreadPoolExecutor() as pool:
        list(pool.map(replay_layout, LAYOUTS))
    versions_df = union_layouts(
        lambda layout: FolderStatistics(spark, layout, root).versions.rows()
    )
    return versions_df.withColumnRenamed("period", "batch_quarter")
