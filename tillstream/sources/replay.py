"""Replay a stored feed to backfill a new job or rebuild a lost table."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lit,
    sha2,
    struct,
    when,
)

from tillstream.functions.csv import is_non_blank, is_hidden
from tillstream.functions.dates import utc_period_start
from tillstream.layouts import ARRIVAL_COLUMNS, Layout
from tillstream.operators.skew import (
    lookup_join,
    hint_sort_merge,
    repartition_for_fanout,
)
from tillstream.sources.feeds import read_lines
from tillstream.sources.folders import WATCH_OPTIONS
from tillstream.storage.files import FileSystem
from tillstream.storage.scratch import (
    resolve_output_folder,
    create_scratch_folder,
    write_table,
)
from tillstream.storage.tables import BatchTable

PERIODS = ("week", "month", "quarter", "year")
MAX_LINES_PER_PART = 1_000_000

_MAX_CONCURRENT_RENAMES = 16

# File names that are portable across file systems and that Spark reads as plain text.
_SAFE_FILE_NAME_PATTERN = r"\A[\w.-]{1,200}\.csv\z"


def replay(df: DataFrame, period: str, input_dir: str) -> Iterator[DataFrame]:
    """Replay stored rows into `input_dir`, one UTC period of `landed_at` at a time, oldest first.

    Yields a stream over the folder after each period, so a job run on it processes that period as one batch.
    Delivered rows are tracked by their arrival columns and never delivered twice, so a replay can be resumed
    after an interruption or after the feed has grown. The rows are copied, so select the required columns first.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    spark = df.sparkSession
    fs = FileSystem(spark, input_dir)
    key_columns = [name for name in df.columns if name in ("layout", *ARRIVAL_COLUMNS)]
    delivery_log = BatchTable(
        spark, f"{input_dir}/_taken", df.select(key_columns).schema
    )
    is_resumed = bool(delivery_log.batch_ids() or fs.glob(input_dir, "copy-*/[0-9]*"))
    if is_resumed:
        leftover_df = spark.read.schema(delivery_log.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        df = df.join(
            hint_sort_merge(delivery_log.rows().union(leftover_df)), key_columns, "anti"
        ).select(df.columns)
    copy_dir = fs.claim_unique(input_dir, "copy")
    staging_path = f"{copy_dir.path}/_waiting"
    df.withColumn("period", utc_period_start("landed_at", period)).write.partitionBy(
        "period"
    ).parquet(staging_path)

    stream = (
        spark.readStream.schema(df.schema)
        .options(recursiveFileLookup=True, **WATCH_OPTIONS)
        .parquet(input_dir)
    )
    period_starts = [
        name.removeprefix("period=")
        for name in fs.names(staging_path)
        if name.startswith("period=")
    ]
    if is_resumed or not period_starts:
        yield stream
    for period_start in period_starts:
        fs.move(
            f"{staging_path}/period={period_start}", f"{copy_dir.path}/{period_start}"
        )
        yield stream
    if period_starts:
        delivered_df = spark.read.schema(delivery_log.schema).parquet(
            copy_dir.path, recursiveFileLookup=True
        )
        delivery_log.write(delivered_df, len(delivery_log.batch_ids()))
    copy_dir.remove()


class Landing:
    """Reconstructs the source files of stored lines in a landing folder.

    Executors write to a hidden staging folder and each file is then renamed into place, so a job watching the
    folder never sees a partial file. Existing files are skipped, so landing can be resumed.

    No task writes more than `part_lines` lines of one file: longer files are split into parts that each repeat the
    header. Parts after the first, and files with unsafe names, get hashed names. `restore` and `with_true_name`
    map them back to the original files.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        folder: str | None = None,
        part_lines: int = MAX_LINES_PER_PART,
    ):
        self.folder = resolve_output_folder(lines_df.sparkSession, folder, "landing")
        self._files = FileSystem(lines_df.sparkSession, self.folder)
        self._parts_path = (
            f"{create_scratch_folder(lines_df.sparkSession, 'parts')}/parts"
        )
        self._part_lines = part_lines
        self._lines = lines_df.withColumn(
            "part", floor(greatest("line_no", lit(0)) / part_lines)
        )

    @classmethod
    def of_feed(
        cls, spark: SparkSession, data_dir: str, layout: Layout, out: str | None = None
    ) -> "Landing":
        """Create a landing for a layout's stored files, under the job folder `out` or else in a scratch folder."""
        return cls(
            read_lines(spark, data_dir, layout),
            out and f"{out}/landing_v{layout.number}",
        )

    def land(self) -> str:
        """Land all files and return the landing folder."""
        for _ in self._land_waves(
            self._lines_to_write().withColumn("wave", lit("all"))
        ):
            pass
        return self.folder

    def land_by(self, period: str) -> Iterator[date]:
        """Land non-hidden files by the UTC period of their earliest `landed_at`, yielding each period's start date."""
        waves_df = self._parts.groupBy("file_name").agg(
            utc_period_start(F.min("landed_at"), period).alias("wave")
        )
        visible_df = self._lines_to_write().filter(~is_hidden(col("file_name")))
        return map(
            date.fromisoformat,
            self._land_waves(lookup_join(visible_df, waves_df, ["file_name"])),
        )

    def restore(self, lines_df: DataFrame) -> DataFrame:
        """Restore the original file name, line number and file landing time of numbered lines read from the folder."""
        landed_df = lines_df.select(
            col("file_name").alias("name"), "line_no", "line_text"
        )
        original_df = lookup_join(landed_df, self._parts, ["name"]).filter(
            col("line_no") > col("added_lines")
        )
        line_no = (col("first_line") + col("line_no") - col("added_lines") - 1).alias(
            "line_no"
        )
        return original_df.select("file_name", line_no, "landed_at", "line_text")

    def with_true_name(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the landed file names in a column of a batch or streaming DataFrame with the original names.

        Part size is bounded, so the join key is not skewed.
        """
        names_df = self._parts.select(
            col("name").alias(column), col("file_name").alias("_true_name")
        )
        joined_df = df.join(names_df, column, "left").withColumn(
            column, coalesce("_true_name", column)
        )
        return joined_df.select(*df.columns)

    def landed_names(self, files_df: DataFrame) -> list[str]:
        """Return the landed names of the files in `files_df`, whose `file_name` values must be distinct."""
        return [
            row.name
            for row in lookup_join(self._parts, files_df, ["file_name"], "semi")
            .select("name")
            .collect()
        ]

    @cached_property
    def _parts(self) -> DataFrame:
        added_lines = col("header").isNotNull().cast("int").alias("added_lines")
        df = self._part_starts().select(
            _sanitize_file_name(), "file_name", "first_line", added_lines, "landed_at"
        )
        return write_table(df, self._parts_path)

    def _part_starts(self) -> DataFrame:
        """Return one row per part, with `header` set only if the file's header is in an earlier part."""
        parts_df = self._lines.groupBy("file_name", "part").agg(
            F.min("line_no").alias("first_line"),
            F.min("landed_at").alias("landed_at"),
            F.min(
                when(is_non_blank("line_text"), struct("line_no", "line_text"))
            ).alias("header"),
        )
        header, landed_at = (
            F.min(name).over(Window.partitionBy("file_name"))
            for name in ("header", "landed_at")
        )
        needs_header = header["line_no"] < col("first_line")
        return parts_df.withColumns(
            {"header": when(needs_header, header), "landed_at": landed_at}
        )

    def _lines_to_write(self) -> DataFrame:
        lines_df = self._lines.select("file_name", "part", "line_no", "line_text")
        if lines_df.filter(col("line_no") >= self._part_lines).isEmpty():
            return lines_df
        return lines_df.union(
            self._part_starts()
            .dropna(subset="header")
            .select("file_name", "part", "header.*")
        )

    def _land_waves(self, lines_df: DataFrame) -> Iterator[str]:
        """Stage all files, then move them into place in `wave` order, yielding after each wave.

        Waves before the last one reached by a previous run are not yielded.
        """
        staging_dir = self._files.claim_unique(self.folder, "_upload")
        (
            repartition_for_fanout(
                lines_df.select("wave", _sanitize_file_name(), "line_no", "line_text"),
                "name",
            )
            .sortWithinPartitions("name", "wave", "line_no")
            .drop("line_no")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("name", "wave")
            .text(f"{staging_dir.path}/files", compression="none")
        )
        existing_names = set(self._files.names(self.folder))
        moves_by_wave = {}
        resume_wave = ""
        for path in self._files.glob(staging_dir.path, "files/name=*/wave=*/part-*"):
            name, wave = (
                segment.partition("=")[2] for segment in path.split("/")[-3:-1]
            )
            moves = moves_by_wave.setdefault(wave, {})
            if name in existing_names:
                resume_wave = max(resume_wave, wave)
            else:
                moves[path] = f"{self.folder}/{name}"
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            for wave, moves in sorted(moves_by_wave.items()):
                list(pool.map(self._files.move, moves, moves.values()))
                if wave >= resume_wave:
                    yield wave
        staging_dir.remove()


def _sanitize_file_name() -> Column:
    """Build a file name that is safe from path traversal and is hidden only if the stored name is."""
    name = col("file_name")
    hashed = concat(
        when(is_hidden(name), "_").otherwise(""), sha2(name, 256), lit("~"), "part"
    )
    return (
        when((col("part") == 0) & name.rlike(_SAFE_FILE_NAME_PATTERN), name)
        .otherwise(hashed)
        .alias("name")
    )
