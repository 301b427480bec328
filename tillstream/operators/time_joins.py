"""As-of and time range joins that avoid the per-key Cartesian product of a plain equi-join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)

from tillstream.functions.dates import to_micros
from tillstream.operators.running import last_preceding, running
from tillstream.operators.skew import (
    KEY_COLUMN,
    find_hot_keys,
    with_key,
    hint_sort_merge,
    repartition_for_fanout,
)
from tillstream.operators.unify import union_all
from tillstream.session import PAIRED_KEY_ROWS, get_threshold
from tillstream.storage.scratch import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `value_col` from the latest right row with the same key at or before each left row's time, or null if none.

    Right rows with a null key or value are ignored, and `tie_break` orders those with the same time. Both sides
    are unioned into one sorted timeline per key, so the cost is that of a sort however many right rows a key has.
    """
    right_values = right.dropna(subset=[key, value_col]).select(
        key,
        time_col,
        *tie_break,
        col(value_col).alias("_value"),
        lit(False).alias("_is_row")
    )
    timeline = materialize(
        union_all(
            [left.withColumn("_is_row", lit(True)), right_values], fill_missing=True
        )
    )
    forward_filled = running(
        timeline,
        [key],
        [time_col, "_is_row", *tie_break],
        **{value_col: last_preceding("_value")}
    )
    return forward_filled.filter("_is_row").select(*left.columns, value_col)


def left_join_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join on `key`, matching rows whose timestamps are at most `tolerance` apart.

    An unmatched left row is returned once, with nulls. The two sides must share no column except the key, and
    left rows must be distinct. Time is divided into bins that become part of the join key: each left row falls
    in one bin, and each right row is replicated to every bin within its tolerance.
    """
    tolerance_micros = to_micros(tolerance)
    left_micros = unix_micros(left_time)
    right_micros = unix_micros(right_time)
    is_within_tolerance = F.abs(left_micros - right_micros) <= tolerance_micros

    def assign_time_bins(
        left_df: DataFrame, right_df: DataFrame, join_key: str, width: float
    ) -> tuple[DataFrame, DataFrame]:
        left_bin, first_bin, last_bin = (
            floor(micros / max(width, 1))
            for micros in (
                left_micros,
                right_micros - tolerance_micros,
                right_micros + tolerance_micros,
            )
        )
        sides = left_df.withColumn("_cell", left_bin), right_df.withColumn(
            "_cell", explode(sequence(first_bin, last_bin))
        )
        return tuple(
            with_key(side, [join_key, "_cell"]).drop("_cell") for side in sides
        )

    results = [left.filter(col(key).isNull())]
    left_binned, right_binned = assign_time_bins(
        left.dropna(subset=key),
        right.dropna(subset=key),
        key,
        width=8 * tolerance_micros,
    )
    right_binned = right_binned.drop(key)
    hot_keys = find_hot_keys(
        left_binned.select(KEY_COLUMN).union(right_binned.select(KEY_COLUMN)),
        PAIRED_KEY_ROWS,
    )
    if hot_keys is not None:
        # Wide bins replicate few rows but compare many out-of-range pairs. For hot keys, narrow bins are cheaper.
        hot_sides = (
            side.join(hot_keys, KEY_COLUMN, "semi")
            for side in (left_binned, right_binned)
        )
        results.append(
            _salted_left_join(
                *assign_time_bins(*hot_sides, KEY_COLUMN, width=tolerance_micros / 2),
                is_within_tolerance
            )
        )
        left_binned, right_binned = (
            side.join(hot_keys, KEY_COLUMN, "anti")
            for side in (left_binned, right_binned)
        )
    right_binned = hint_sort_merge(
        right_binned.withColumnRenamed(KEY_COLUMN, "_offered_to")
    )
    results.append(
        left_binned.join(
            right_binned,
            (col(KEY_COLUMN) == col("_offered_to")) & is_within_tolerance,
            "left",
        )
    )
    return union_all(results, fill_missing=True).select(
        *left.columns, *right.drop(key).columns
    )


def _salted_left_join(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Left join a bounded number of hot keys by salting both sides.

    Each key's rows are hashed into salt buckets small enough for one task, and every left bucket is joined to
    every right bucket.
    """
    spark = left.sparkSession
    salted_keys = [KEY_COLUMN, "_rows", "_columns"]

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(KEY_COLUMN).agg(
            ceil(count("*") / get_threshold(spark, PAIRED_KEY_ROWS)).alias(output_col)
        )

    bucket_counts = broadcast(
        materialize(
            count_buckets(left, "_rows").join(
                count_buckets(right, "_columns"), KEY_COLUMN
            )
        )
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(salt_col)) + 1
        other_salts = explode(sequence(lit(1), col(other_salt_col)))
        return repartition_for_fanout(
            df.join(bucket_counts, KEY_COLUMN)
            .withColumn(salt_col, salt)
            .withColumn(other_salt_col, other_salts),
            *salted_keys
        )

    joined = salt_and_replicate(left, "_rows", "_columns").join(
        hint_sort_merge(salt_and_replicate(right, "_columns", "_rows")), salted_keys
    )
    matched = joined.filter(condition).drop(*salted_keys)
    left_columns = left.drop(KEY_COLUMN).columns
    unmatched = with_key(left, left_columns).join(
        with_key(matched.select(*left_columns).distinct(), left_columns),
        KEY_COLUMN,
        "anti",
    )
    return union_all([matched, unmatched.drop(KEY_COLUMN)], fill_missing=True)
