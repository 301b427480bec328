"""Skew-aware joins for data in which a hot key, such as a reseller or a best seller, holds many of the rows."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillstream.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_ROWS,
    get_shuffle_partitions,
    get_threshold,
)
from tillstream.storage.scratch import materialize, materialize_with_size

# The key columns packed into one struct. Structs compare field by field, and the comparison is null-safe.
KEY_COLUMN = "_key"

# Caps the size of every hot key broadcast. Any key beyond the cap holds less than 1 / MAX_HOT_KEYS of the rows
# and goes through the regular shuffle, so the cap never affects results.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot key threshold, which estimates its count to about 10%.
_SAMPLES_AT_THRESHOLD = 100


def with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `KEY_COLUMN`, a struct of the `keys` columns."""
    return df.withColumn(KEY_COLUMN, struct(*keys))


def repartition_for_fanout(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Spread rows across all shuffle partitions before a step that multiplies them, such as an explode.

    Spark would otherwise choose the partition count from the data size before the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_cols)


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark underestimates exploded and highly compressed data, and would broadcast it."""
    return df.hint("merge")


def find_hot_keys(
    df: DataFrame, threshold_conf: str = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the `KEY_COLUMN` values whose row count exceeds the `threshold_conf` setting, or None if none do.

    The result only affects the query plan, so each key's `count` is estimated from a sample to avoid a full shuffle.
    """
    return _sample_key_stats(df, threshold_conf)[0]


def _sample_key_stats(
    df: DataFrame, threshold_conf: str
) -> tuple[DataFrame | None, int]:
    """Estimate the hot keys and the total row count from a single sample."""
    threshold = get_threshold(df.sparkSession, threshold_conf)
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / max(threshold, 1))
    counts = (
        df.select(KEY_COLUMN)
        .sample(fraction, seed=0)
        .groupBy(KEY_COLUMN)
        .agg(ceil(count("*") / fraction).alias("count"))
    )
    is_hot = col("count") > threshold
    hot_key_count, row_count = counts.agg(count_if(is_hot), F.sum("count")).first()
    hot_keys = counts.filter(is_hot).orderBy(desc("count")).limit(MAX_HOT_KEYS)
    return broadcast(materialize(hot_keys)) if hot_key_count else None, row_count or 0


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular-key rows and hot-key rows (None if there are none). `df` is scanned up to three times."""
    return _split_by_hot_keys(df, keys, find_hot_keys(with_key(df, keys)))


def _split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    if hot_keys is None:
        return df, None
    keyed_df = with_key(df, keys)
    return keyed_df.join(hot_keys, KEY_COLUMN, "anti").drop(KEY_COLUMN), keyed_df.join(
        hot_keys, KEY_COLUMN, "semi"
    ).drop(KEY_COLUMN)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that keeps tasks to about `TASK_ROWS` and uses all cores, or None if one task suffices.

    Pass this count to the shuffle explicitly, even if the session has more shuffle partitions. Otherwise Spark
    coalesces them by compressed size, which is a poor estimate of the memory needed to sort them.
    """
    min_partitions = math.ceil(row_count / get_threshold(spark, TASK_ROWS))
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, parallelism) if min_partitions > 1 else None


class KeySample(NamedTuple):
    """A DataFrame's estimated hot keys and row count. These affect the query plan but never the result."""

    heavy: DataFrame | None
    row_count: int


def sample_keys(df: DataFrame, keys: Sequence[str]) -> KeySample:
    """Collect the key statistics that `repartition_by_key` needs, in one pass over `df`."""
    return KeySample(*_sample_key_stats(with_key(df, keys), HOT_KEY_ROWS))


def repartition_by_key(
    df: DataFrame,
    keys: Sequence[str],
    in_ranges: bool = False,
    sample: KeySample | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Like `split_hot_keys`, with the regular rows hash-partitioned by key, or range-partitioned if `in_ranges`.

    Each partition holds at most about `TASK_ROWS`, regardless of the session's shuffle partition count.
    Passing a `sample` of `df`, or of the data it was reduced from, saves a scan.
    """
    hot_keys, row_count = sample or sample_keys(df, keys)
    regular_df, hot_df = _split_by_hot_keys(df, keys, hot_keys)
    repartition = regular_df.repartitionByRange if in_ranges else regular_df.repartition
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return (
        repartition(num_partitions, *keys) if num_partitions else repartition(*keys)
    ), hot_df


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    sample: KeySample | None = None,
) -> DataFrame:
    """Apply `agg_fn` to data in which most keys have only a few rows. No group may span more than one key.

    Partial aggregation of structs or strings makes Spark sort each input split, which gains nothing for such keys.
    Regular keys are therefore shuffled first, once for all aggregates, and only hot keys are combined map-side.
    """
    regular_df, hot_df = repartition_by_key(df, keys, sample=sample)
    return (
        agg_fn(regular_df)
        if hot_df is None
        else agg_fn(regular_df).unionByName(agg_fn(hot_df))
    )


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `lookup_df` and rows whose key is definitely not.

    The Bloom filter is capped at `BROADCAST_ROWS` words, regardless of the number of keys in `lookup_df`.
    All rows with the same key go to the same output. `df` is scanned once per output.

    If the first output feeds a `lookup_join` against a stored table, pass the table's size as `lookup_bytes`.
    A table small enough to broadcast needs no shuffle, so all rows then go to the first output and are scanned once.
    """
    spark = df.sparkSession
    is_small = lookup_bytes is not None and lookup_bytes <= get_threshold(
        spark, BROADCAST_BYTES
    )
    if is_small and lookup_df.count() <= get_threshold(spark, BROADCAST_ROWS):
        return df, df.limit(0)

    key_hash = xxhash64(*keys)
    word_index = pmod(
        shiftright(key_hash, 18),
        lit(max(1, get_threshold(df.sparkSession, BROADCAST_ROWS))),
    )
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
        )
        for offset in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi"), df.join(
        broadcast(bloom_filter), might_contain, "anti"
    )


def _find_most_frequent_keys(df: DataFrame, max_keys: int) -> DataFrame | None:
    """Return up to `max_keys` values of `KEY_COLUMN` that are strictly more frequent than the rest, or None."""
    key_counts = materialize(df.groupBy(KEY_COLUMN).agg(count("*").alias("uses")))
    cumulative_keys = F.sum("count").over(Window.orderBy(desc("uses")))
    top_frequencies = (
        key_counts.groupBy("uses")
        .count()
        .withColumn("as_common", cumulative_keys)
        .filter(col("as_common") <= max_keys)
    )
    min_frequency = top_frequencies.agg(F.min("uses")).first()[0]
    return (
        None
        if min_frequency is None
        else broadcast(key_counts.filter(col("uses") >= min_frequency))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    repeating: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key, using null-safe key equality.

    The lookup table is materialized and measured. A small table is broadcast. For a large table, only the rows
    for hot keys are broadcast, so those keys are never shuffled, and the rest use a sort-merge join. `df` is then
    scanned up to three times, so materialize it first if it is expensive to compute. `how` is "inner", "left",
    "semi" or "anti".

    Set `repeating` when `df` has many more rows than distinct keys. For a large table, the keys are then counted
    and the most frequent are broadcast, up to the broadcast limits, so only rows with rarer keys are shuffled.
    """
    spark = df.sparkSession
    materialized, size_bytes = materialize_with_size(lookup_df)
    left = with_key(df, keys)
    right = with_key(materialized, keys).drop(*keys)
    if size_bytes <= get_threshold(
        spark, BROADCAST_BYTES
    ) and materialized.count() <= get_threshold(spark, BROADCAST_ROWS):
        return left.join(broadcast(right), KEY_COLUMN, how).drop(KEY_COLUMN)

    hot_keys = None
    if repeating:
        max_keys = (
            materialized.count() * get_threshold(spark, BROADCAST_BYTES) // size_bytes
        )
        hot_keys = (
            _find_most_frequent_keys(
                left, min(max_keys, get_threshold(spark, BROADCAST_ROWS))
            )
            if max_keys
            else None
        )
    if hot_keys is None:
        hot_keys = find_hot_keys(left)
    if hot_keys is None:
        return left.join(hint_sort_merge(right), KEY_COLUMN, how).drop(KEY_COLUMN)
    regular_joined = left.join(hot_keys, KEY_COLUMN, "anti").join(
        hint_sort_merge(right), KEY_COLUMN, how
    )
    hot_joined = left.join(hot_keys, KEY_COLUMN, "semi").join(
        broadcast(right.join(hot_keys, KEY_COLUMN, "semi")), KEY_COLUMN, how
    )
    return regular_joined.unionByName(hot_joined).drop(KEY_COLUMN)
