"""Ingest files from landing folders into the stored feeds that downstream jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.layouts import ARRIVAL_COLUMNS, COMMON_FIELDS, LAYOUTS, Layout
from tillstream.operators.lines import validate_lines, with_line_numbers
from tillstream.sources.feeds import (
    lines_path,
    orders_path,
    read_lines,
    read_unified_orders,
)
from tillstream.sources.folders import watch_text
from tillstream.sources.replay import Landing
from tillstream.storage.files import FileSystem
from tillstream.storage.scratch import resolve_output_folder, scratch_scope
from tillstream.streaming.job import QuerySpec, StreamJob, run_concurrently


class FeedCapture(StreamJob):
    """Appends the files in a layout's landing folder to its two stored feeds: raw lines and typed orders.

    The input is a `watch_text` stream of the folder, and the job's root is the data folder. The feeds are plain
    Parquet folders that any tool can read. Each batch is written to a hidden staging folder and renamed into place.
    If `landing` is given, its replayed files keep their original names, line numbers and landing times.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        root: str | None = None,
        landing: Landing | None = None,
    ):
        super().__init__(spark, root)
        self._landing = landing
        self._layout = layout
        self._files = FileSystem(spark, self.root)
        # Create every layout's folders, so that jobs reading both layouts still run when a shop uses only one.
        for feed_layout in LAYOUTS:
            self._files.make_folder(lines_path(self.root, feed_layout))
            self._files.make_folder(orders_path(self.root, feed_layout))

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [QuerySpec(f"capture_v{self._layout.number}", stream, self._capture)]

    def _capture(self, text_df: DataFrame, batch_id: int) -> None:
        layout = self._layout
        lines_df = with_line_numbers(text_df)
        if self._landing is not None:
            lines_df = self._landing.restore(lines_df)
        lines_df = self._append(lines_df, lines_path(self.root, layout), batch_id)
        rename_map = {name: layout.own_name(name) or name for name in COMMON_FIELDS}
        orders_df = validate_lines(
            lines_df.withColumn("layout", lit(layout.number))
        ).withColumnsRenamed(rename_map)
        self._append(
            orders_df.select(*layout.fields, *ARRIVAL_COLUMNS),
            orders_path(self.root, layout),
            batch_id,
        )

    def _append(self, df: DataFrame, feed_path: str, batch_id: int) -> DataFrame:
        """Append a batch to a feed and read it back. Skips the write if an attempt before a crash committed it."""
        batch_path = f"{feed_path}/batch-{batch_id:010d}"
        if not self._files.exists(batch_path):
            staging_dir = self._files.claim_unique(feed_path, "_upload")
            df.write.parquet(staging_dir.path, "append")
            self._files.move(staging_dir.path, batch_path)
        return df.sparkSession.read.schema(df.schema).parquet(batch_path)

    def result(self) -> DataFrame:
        """Return the captured lines."""
        return read_lines(self.spark, self.root, self._layout)


def capture_landed_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay both layouts' stored files and ingest them into a new data folder, `out`.

    Returns the typed orders, each with its source file, line number and file landing time.
    """
    root = resolve_output_folder(spark, out, "captured")
    with scratch_scope():
        landings = {
            layout: Landing.of_feed(spark, data_dir, layout, out) for layout in LAYOUTS
        }
        run_concurrently(
            (
                FeedCapture(spark, layout, root, landing),
                watch_text(spark, landing.land()),
            )
            for layout, landing in landings.items()
        )
    return read_unified_orders(spark, root)
