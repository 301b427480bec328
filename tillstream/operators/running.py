"""Skew-tolerant window functions, such as running sums and lag/lead values, for groups of any size.

A plain window sorts each group in a single task. Here, a group too large for one task is range-partitioned
into consecutive slices. Each slice is windowed independently, and the result is combined with the
contribution of the group's other slices, computed from one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillstream.operators.skew import (
    KEY_COLUMN,
    repartition_by_key,
    with_key,
    estimate_num_partitions,
)
from tillstream.session import get_shuffle_partitions
from tillstream.storage.scratch import materialize

AddMeasuresFn = Callable[..., DataFrame]

_SLICE, _POSITION = "_slice", "_position"


@dataclass(frozen=True)
class WindowMeasure:
    """A single-column window function that can be computed per slice and then merged.

    `over` is the window function. It is applied to the rows within a slice, and across the slices of a group
    after `summarise` has aggregated each slice to one value. `combine` merges the two results for each row.
    """

    column: str
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_preceding(column: str) -> WindowMeasure:
    """Return a measure for the sum over the group's preceding rows, which is 0 for the first row."""
    return WindowMeasure(
        column,
        over=lambda value, window: coalesce(
            F.sum(value).over(_preceding_rows_frame(window)), lit(0)
        ),
        summarise=F.sum,
        combine=lambda within_slice, across_slices: within_slice + across_slices,
    )


def group_sum(column: str) -> WindowMeasure:
    """Return a measure for the sum over all rows of the group."""
    return WindowMeasure(
        column,
        over=lambda value, window: F.sum(value).over(_whole(window)),
        summarise=F.sum,
        combine=lambda within_slice, across_slices: across_slices,
    )


def last_preceding(column: str) -> WindowMeasure:
    """Return a measure for the last non-null value among the group's preceding rows."""
    return WindowMeasure(
        column,
        over=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarise=lambda value: max_by(value, when(value.isNotNull(), col(_POSITION))),
        combine=coalesce,
    )


def next_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's value, or null for the group's last row. `column` must have no nulls."""
    return WindowMeasure(
        column,
        over=lambda value, window: lead(value).over(window),
        summarise=lambda value: min_by(value, _POSITION),
        combine=coalesce,
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure
) -> DataFrame:
    """Add a column for each measure, computed over a window partitioned by `keys` and ordered by `order`.

    With no keys, all rows form one group. `rows` is scanned more than once, so materialize it first if it is
    expensive to compute.
    """
    return apply_window_steps(
        rows, keys, order, lambda df, add_measures: add_measures(df, **measures)
    )


def with_sliced_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure
) -> DataFrame:
    """Like `running`, but slice every group. Use for a bounded number of groups that are all expected to be large."""
    return _apply_sliced_window(rows, keys, order, measures)


def apply_window_steps(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    transform: Callable[[DataFrame, AddMeasuresFn], DataFrame],
) -> DataFrame:
    """Like `running`, for logic that computes measures several times, such as before and after a filter.

    `transform` receives a DataFrame and a function `add_measures(df, **measures)`. Groups that are not skewed
    are shuffled only once for all steps.
    """

    def add_window_measures(df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        return _apply_window(df, keys, order, measures)

    def add_sliced_measures(df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        return _apply_sliced_window(df, keys, order, measures)

    if not keys:
        return transform(rows, add_sliced_measures)
    regular_df, hot_df = repartition_by_key(rows, keys)
    if hot_df is None:
        return transform(regular_df, add_window_measures)
    return transform(regular_df, add_window_measures).unionByName(
        transform(hot_df, add_sliced_measures)
    )


def _apply_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: m.over(col(m.column), window) for name, m in measures.items()}
    )


def _apply_sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    num_partitions = estimate_num_partitions(rows.sparkSession, rows.count())
    partitioned = (
        rows.repartitionByRange(num_partitions, *keys, *order)
        if num_partitions
        else rows.repartitionByRange(*keys, *order)
    )
    position_columns = {
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }

    # Range boundaries can change between evaluations, so materialize the slices before using them twice.
    slices = materialize(
        partitioned.sortWithinPartitions(*keys, *order).withColumns(position_columns)
    )
    slice_keys = [*keys, _SLICE]

    # At most one row per partition plus one per hot key, which bounds the broadcast size.
    summaries = slices.groupBy(*slice_keys).agg(
        *[m.summarise(col(m.column)).alias(name) for name, m in measures.items()]
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    cross_slice_values = struct(
        *[
            m.over(col(name), cross_slice_window).alias(name)
            for name, m in measures.items()
        ]
    )
    cross_slice_df = with_key(summaries, slice_keys).select(
        KEY_COLUMN, cross_slice_values.alias("_outside")
    )

    # Hash partitioning would put several slices in some partitions and leave others empty.
    partitioned_by_slice = slices.repartitionById(
        num_partitions or get_shuffle_partitions(rows.sparkSession), _SLICE
    )
    return (
        with_key(
            _apply_window(partitioned_by_slice, slice_keys, [_POSITION], measures),
            slice_keys,
        )
        .join(broadcast(cross_slice_df), KEY_COLUMN)
        .withColumns(
            {
                name: m.combine(col(name), col("_outside")[name])
                for name, m in measures.items()
            }
        )
        .drop(KEY_COLUMN, _SLICE, _POSITION, "_outside")
    )
