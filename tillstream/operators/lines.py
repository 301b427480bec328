"""Header detection, parsing and validation for the raw lines of landed files.

The input has the columns of a stored landing table plus the `layout` of the folder the file landed in.
It must contain complete files.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tillstream.functions.csv import (
    is_non_blank,
    parse_header_names,
    is_hidden,
    split_fields,
    strict_cast,
)
from tillstream.layouts import COMMON_FIELDS, LAYOUTS, V1, V2, Layout, get_field_type
from tillstream.operators.skew import lookup_join
from tillstream.storage.scratch import materialize

FILE_KEY = ("layout", "file_name")

_VERDICTS_WITH_HEADER = ("ok", "other_layout", "reordered")

# Numeric fields in validation order, mapped to the error reason reported on failure.
_NUMERIC_ERROR_REASONS = {
    "order_id": "bad_order_id",
    "quantity": "bad_quantity",
    "unit_price": "bad_price",
    "total_amount": "bad_amount",
}


def with_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Add the 1-based line number within its file to each line of a `watch_text` batch.

    The splits of a large file are read in parallel and numbered independently. Each split is then offset
    by the line count of the preceding splits, which avoids shuffling the lines to number them.
    """
    split_key = ["file_name", "split_start"]
    indexed = materialize(batch_df.withColumn("read_no", monotonically_increasing_id()))
    splits = indexed.groupBy(*split_key).agg(
        F.min("read_no").alias("first"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("lines")
    offsets = splits.select(
        *split_key, (lines_before + 1 - col("first")).alias("shift")
    )
    line_no = (col("read_no") + col("shift")).alias("line_no")
    return lookup_join(indexed, offsets, split_key).select(
        "file_name", line_no, "landed_at", "line_text"
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """Return the first non-blank line in `lines` for each non-hidden file."""
    first_line = F.min(struct("line_no", "landed_at", "line_text")).alias("first")
    return (
        _filter_readable_lines(lines)
        .groupBy(*FILE_KEY)
        .agg(first_line)
        .select(*FILE_KEY, "first.*")
    )


def classify_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `verdict`, `data_lines` count and, if present, header position and names.

    The verdict is `hidden`, `empty`, `ok`, `other_layout`, `reordered` (either layout's column names in a
    different order) or `no_header`.
    """
    non_blank_line = when(is_non_blank("line_text"), struct("line_no", "line_text"))
    files = lines.groupBy(*FILE_KEY).agg(
        F.min(non_blank_line).alias("first"), count(non_blank_line).alias("text_lines")
    )
    header_names = col("names")
    verdict = (
        when(is_hidden(col("file_name")), "hidden")
        .when(col("text_lines") == 0, "empty")
        .when(header_names == _by_layout(_names), "ok")
        .when(header_names.isin([_names(layout) for layout in LAYOUTS]), "other_layout")
        .when(
            sort_array(header_names).isin(
                [sort_array(_names(layout)) for layout in LAYOUTS]
            ),
            "reordered",
        )
        .otherwise("no_header")
    )
    has_header = col("verdict").isin(*_VERDICTS_WITH_HEADER)
    return (
        files.withColumn("names", parse_header_names(col("first.line_text")))
        .withColumn("verdict", verdict)
        .select(
            *FILE_KEY,
            "verdict",
            (col("text_lines") - has_header.cast("long")).alias("data_lines"),
            when(has_header, col("first.line_no")).alias("header_line"),
            when(has_header, header_names).alias("header"),
        )
    )


def parse_orders_by_header(lines: DataFrame) -> DataFrame:
    """Parse lines into typed orders with the common field names, mapping columns by each file's header.

    In a file without a header, the first line is treated as data and columns are mapped by position using
    the folder's layout.
    """
    header_names = coalesce(col("header"), _by_layout(_names))

    def get_field_index(field: str) -> Column:
        aliases = {layout.own_name(field) for layout in LAYOUTS} - {None}
        return (
            (sum(array_position(header_names, name) for name in sorted(aliases)) - 1)
            .cast("int")
            .alias(field)
        )

    readable_lines = _filter_readable_lines(lines)
    column_mappings = classify_file_headers(readable_lines).select(
        *FILE_KEY,
        "header_line",
        struct(*map(get_field_index, COMMON_FIELDS)).alias("position"),
    )
    data_lines = lookup_join(readable_lines, column_mappings, FILE_KEY).filter(
        ~col("line_no").eqNullSafe(col("header_line"))
    )
    typed_fields = [
        strict_cast(get("fields", col("position")[name]), get_field_type(name)).alias(
            name
        )
        for name in COMMON_FIELDS
    ]
    return data_lines.withColumn("fields", split_fields(col("line_text"))).select(
        *FILE_KEY, "line_no", "landed_at", *typed_fields
    )


def validate_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each data line by position into typed fields and add an error `reason`, which is null if valid.

    A line is invalid if it does not have exactly nine fields or, failing that, if a non-empty numeric field
    cannot be cast to its type. Empty fields, malformed dates and unknown statuses are accepted. Pass the
    files' `first_lines` as `headers` if they have already been computed.
    """
    readable_lines = _filter_readable_lines(lines)
    header_positions = (
        (readable_lines if headers is None else headers)
        .groupBy(*FILE_KEY)
        .agg(F.min("line_no").alias("header_line"))
    )
    data_lines = lookup_join(readable_lines, header_positions, FILE_KEY).filter(
        col("line_no") > col("header_line")
    )

    raw_fields = {name: _get_raw_field(name) for name in COMMON_FIELDS}
    cast_errors = [
        when((raw_fields[name] != "") & col(name).isNull(), reason)
        for name, reason in _NUMERIC_ERROR_REASONS.items()
    ]
    has_wrong_field_count = size("fields") != size(_by_layout(_names))
    return (
        data_lines.withColumn("fields", split_fields(col("line_text")))
        .withColumns(
            {
                name: strict_cast(raw_fields[name], get_field_type(name))
                for name in COMMON_FIELDS
            }
        )
        .withColumn(
            "reason", coalesce(when(has_wrong_field_count, "field_count"), *cast_errors)
        )
        .drop("fields", "header_line")
    )


def _filter_readable_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_hidden(col("file_name")) & is_non_blank("line_text"))


def _names(layout: Layout) -> Column:
    return lit(list(layout.fields))


def _by_layout(column_fn: Callable[[Layout], Column]) -> Column:
    return when(col("layout") == V1.number, column_fn(V1)).otherwise(column_fn(V2))


def _get_raw_field(common_name: str) -> Column:
    def get_layout_field(layout: Layout) -> Column:
        name = layout.own_name(common_name)
        return get("fields", layout.fields.index(name)) if name else lit(None)

    return _by_layout(get_layout_field)
