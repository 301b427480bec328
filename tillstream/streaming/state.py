"""Helpers for keeping state across batches, either in Spark's streaming state or in a table-backed state store."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    current_timestamp,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.operators.skew import (
    KeySample,
    repartition_by_key,
    lookup_join,
    aggregate_by_key,
    sample_keys,
    hint_sort_merge,
    split_by_bloom_filter,
)
from tillstream.session import BROADCAST_ROWS, TASK_ROWS, get_threshold
from tillstream.storage.scratch import materialize
from tillstream.storage.tables import MergeOnReadTable

_POSITION_COLUMN = "key_position"

# A batch's key positions are pushed down to the scan as up to _MAX_RANGES ranges, split at the widest gaps. A batch
# with more than _MAX_COLLECTED_KEYS keys uses a single range. The ranges only prune the scan: an exact join follows.
_MAX_RANGES = 512
_MAX_COLLECTED_KEYS = 100_000

# A narrower gap would rarely let the scan skip a page.
_MIN_RANGE_GAP = 256


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Compute running aggregates for update mode, with `is_new` true in the first batch that contains the key.

    In a stream, `current_timestamp()` is the batch timestamp. It is checkpointed, so a replay flags the same keys.
    Batches are distinguished by that timestamp, so the clock must not be set back to an earlier batch's exact millisecond.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(*measures, is_new)
    )


class KeyedStateStore:
    """Stores per-key summaries of each batch, for stateful logic that a streaming aggregate cannot express.

    A job writes a batch, looks up the prior state for the same keys and processes both with regular joins
    and window functions. Unlike a per-key state function, this can distribute one key across many tasks.

    `summarise` must reduce rows to rows with the same schema, and must accept its own output as input.

    Summaries are sorted by key position: the key itself for a bigint key, which clusters recent orders, or its
    hash otherwise. Each batch pushes its positions down to the scan, so the amount read is roughly independent of
    the history's size. Bigint keys are assumed to have few rows each, so they are shuffled before being summarised.

    Use `in_bulk` for a few large batches with few rows per key, where sorting would allow little data skipping.
    Rows are then written as is, without a shuffle, and summarised by `before_and_after`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        summarise: Callable[[DataFrame], DataFrame],
        in_bulk: bool = False,
    ):
        state_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._is_numbered = state_schema[key].dataType == LongType()
        self._position = col(key) if self._is_numbered else xxhash64(key)
        self._key = key
        self._summarise = summarise
        self._in_bulk = in_bulk
        table_schema = StructType(
            [*state_schema, StructField(_POSITION_COLUMN, LongType())]
        )
        self._table = MergeOnReadTable(
            spark,
            path,
            table_schema,
            self._positioned,
            sorted_by=None if in_bulk else _POSITION_COLUMN,
        )

    def record(
        self, batch_df: DataFrame, batch_id: int, sample: KeySample | None = None
    ) -> DataFrame:
        """Write a batch's summary and return it. Passing a `sample` of its keys avoids an extra pass over the rows."""
        state_df = (
            batch_df.withColumn(_POSITION_COLUMN, self._position)
            if self._in_bulk
            else self._positioned(batch_df, sample)
        )
        self._table.write(state_df, batch_id)
        return self._table.changes.batch(batch_id).drop(_POSITION_COLUMN)

    def earlier(self, lookup_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the summaries written before `batch_id` for the keys in `lookup_df`. A key can have one per batch."""
        history_df = self._table.unmerged(before=batch_id)
        if self._is_first(batch_id):
            return history_df.drop(_POSITION_COLUMN)
        keys_df = lookup_df.select(self._key).dropna().distinct()
        row_count, key_count, min_position, max_position = lookup_df.agg(
            count("*"),
            approx_count_distinct(self._key),
            F.min(self._position),
            F.max(self._position),
        ).first()
        ranges = _compute_covering_ranges(
            keys_df.select(self._position.alias(_POSITION_COLUMN)),
            key_count,
            (min_position, max_position),
        )
        candidates_df = history_df.filter(_build_range_predicate(ranges))
        if row_count > get_threshold(lookup_df.sparkSession, BROADCAST_ROWS):
            # Most keys in a large batch are new. Joining on the keys alone avoids shuffling full history rows.
            keys_df = materialize(
                hint_sort_merge(keys_df).join(
                    candidates_df.select(self._key).distinct(), self._key, "semi"
                )
            )
            candidates_df, _ = split_by_bloom_filter(
                candidates_df, keys_df, [self._key]
            )
        return lookup_join(
            candidates_df.drop(_POSITION_COLUMN), keys_df, [self._key], "semi"
        )

    def before_and_after(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Write a batch and return the full state of its keys before and after the batch is applied."""
        keys = [self._key]
        sample = (
            sample_keys(batch_df, keys)
            if self._is_numbered and not self._in_bulk
            else None
        )
        is_large = sample is not None and sample.row_count > get_threshold(
            batch_df.sparkSession, TASK_ROWS
        )
        written_df = self.record(batch_df, batch_id, sample)
        prior_df = self.earlier(written_df, batch_id)
        if is_large and sample.heavy is None and self._is_first(batch_id):
            # The written batch is already the full state. Summarising it again would only serve to distribute hot keys.
            return prior_df, aggregate_by_key(written_df, keys, lambda df: df, sample)
        if is_large or self._in_bulk:
            return self._summarise(prior_df), aggregate_by_key(
                prior_df.unionByName(written_df), keys, self._summarise
            )
        if self._is_first(batch_id):
            return prior_df, written_df
        return self._summarise(prior_df), self._summarise(
            prior_df.unionByName(written_df)
        )

    def _is_first(self, batch_id: int) -> bool:
        return not self._table.changes.batch_ids(before=batch_id)

    def _positioned(self, df: DataFrame, sample: KeySample | None = None) -> DataFrame:
        """Summarise the rows and range-partition the result by key position."""

        def summarise_with_position(subset_df: DataFrame) -> DataFrame:
            return self._summarise(subset_df).withColumn(
                _POSITION_COLUMN, self._position
            )

        def repartition_by_position(subset_df: DataFrame) -> DataFrame:
            # The row hash acts as a salt, so a hot key can span several files.
            return subset_df.repartitionByRange(
                _POSITION_COLUMN, xxhash64(*subset_df.columns)
            )

        if not self._is_numbered:
            return repartition_by_position(summarise_with_position(df))
        regular_df, skewed_df = repartition_by_key(
            df, [self._key], in_ranges=True, sample=sample
        )
        return (
            summarise_with_position(regular_df)
            if skewed_df is None
            else summarise_with_position(regular_df).unionByName(
                repartition_by_position(summarise_with_position(skewed_df))
            )
        )


def _compute_covering_ranges(
    positions_df: DataFrame, estimated_count: int, full_range: tuple[int, int]
) -> list[tuple[int, int]]:
    """Return a bounded number of ascending ranges that cover all positions as tightly as possible.

    Falls back to `full_range` when there are too many positions to collect to the driver.
    """
    if estimated_count > _MAX_COLLECTED_KEYS:
        return [full_range]
    positions = np.sort(
        positions_df.limit(_MAX_COLLECTED_KEYS + 1).toArrow()[0].to_numpy()
    )
    if not len(positions):
        return []
    if len(positions) > _MAX_COLLECTED_KEYS:
        return [full_range]
    gaps = np.diff(positions).view(np.uint64)
    widest_gap_indices = np.argsort(gaps)[::-1][
        : min(_MAX_RANGES - 1, np.count_nonzero(gaps >= _MIN_RANGE_GAP))
    ]
    return [
        (int(segment[0]), int(segment[-1]))
        for segment in np.split(positions, np.sort(widest_gap_indices) + 1)
    ]


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate nested like a binary search, so each row is compared against only a few bounds."""
    if not ranges:
        return "false"
    bounds_predicate = f"{_POSITION_COLUMN} >= {ranges[0][0]}L AND {_POSITION_COLUMN} <= {ranges[-1][1]}L"
    mid = len(ranges) // 2
    return (
        f"{bounds_predicate} AND ({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
        if mid
        else bounds_predicate
    )
