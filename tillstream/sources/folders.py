"""Read and write landing folders, where senders deliver orders as CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    octet_length,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillstream.functions.csv import truncate_fields, strict_cast
from tillstream.layouts import Layout
from tillstream.storage.files import escape_glob

# With a quote as the escape character, `14"` and `"14"""` parse to the same product name.
CSV_OPTIONS = {"header": True, "escape": '"'}

# Spark's CSV parser fails on lines with over 20,480 fields, which would block a stream permanently. Read whole lines
# first, using a separator that no line contains, and truncate any long enough to exceed the limit before parsing.
_WHOLE_LINE_CSV_OPTIONS = {"header": True, "sep": "\r", "quote": "", "escape": ""}
_MAX_SAFE_LINE_BYTES = 20_000

# By default Spark stops tracking a file after a week. It would then skip a file that is moved in with an old
# modification time, and reprocess a rewritten one.
WATCH_OPTIONS = {"maxFileAge": "36500d"}

# Spark already ignores most file names that start with `_` or a dot, but not those that contain `=`.
_VISIBLE_FILES_GLOB = "[!_.]*"


def watch_folder(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    file_column: str | None = None,
    **options,
) -> DataFrame:
    """Stream the orders in a folder, reading each CSV file once. Fails if the folder is missing.

    Hidden files, blank lines and each file's first non-blank line are skipped. Fields map to the layout by
    position, regardless of the header. Missing, empty or unparsable fields become null and the row is kept.

    `file_column` names an extra column for the source file name. `options` are passed to Spark's reader;
    use `maxFilesPerTrigger` or `maxBytesPerTrigger` to limit the micro-batch size.
    """
    return _orders(
        spark.readStream.options(**WATCH_OPTIONS), folder, layout, file_column, options
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    file_column: str | None = None,
    **options,
) -> DataFrame:
    """Read the orders in a folder as a batch, using the same parsing rules as `watch_folder`."""
    return _orders(spark.read, folder, layout, file_column, options)


def watch_text(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream the raw lines of a folder's visible files. `split_start` is the byte offset of the line's file split."""
    reader = spark.readStream.options(**(WATCH_OPTIONS | options))
    return _with_file_metadata(reader.text(folder, pathGlobFilter=_VISIBLE_FILES_GLOB))


def read_text(spark: SparkSession, folder: str, file_names: Sequence[str]) -> DataFrame:
    """Read the raw lines of the given files in a folder, with the same schema as `watch_text`."""
    return _with_file_metadata(
        spark.read.text([escape_glob(f"{folder}/{name}") for name in file_names])
    )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.select(
        _file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line_text"),
    )


def _file_name() -> Column:
    """Return the decoded name of a row's source file. Spark reports it percent-encoded, as in a URL path."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def _orders(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    layout: Layout,
    file_column: str | None,
    options: dict,
) -> DataFrame:
    lines = (
        reader.schema("line string")
        .options(**(_WHOLE_LINE_CSV_OPTIONS | options))
        .csv(folder, pathGlobFilter=_VISIBLE_FILES_GLOB)
    )
    line = col("line")
    safe_line = when(
        octet_length(line) > _MAX_SAFE_LINE_BYTES,
        truncate_fields(line, len(layout.fields)),
    ).otherwise(line)
    string_schema = ", ".join(f"{name} string" for name in layout.fields)
    metadata_columns = {file_column: _file_name()} if file_column else {}
    parsed = lines.withColumns(
        {
            "text": from_csv(
                safe_line, string_schema, {"escape": CSV_OPTIONS["escape"]}
            ),
            **metadata_columns,
        }
    )
    typed_columns = [
        strict_cast(col(f"text.{field.name}"), field.dataType).alias(field.name)
        for field in layout.schema
    ]
    return parsed.select(*typed_columns, *metadata_columns)


def write_folder(orders: DataFrame, folder: str, layout: Layout) -> None:
    """Write orders as CSV files with headers, preserving commas, quotes and surrounding whitespace."""
    writer = orders.select(*layout.fields).write.options(**CSV_OPTIONS)
    writer.csv(folder, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
