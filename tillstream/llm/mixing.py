"""Mix sources by target weight, so that every prefix of the training order has the target composition.

Each source is ordered by hash and split into blocks, and `pfair` assigns each block a slot. Both row numbering and
slot scheduling are range-partitioned, so neither a huge source nor a long mix bottlenecks on a single task. Only
hashes are shuffled until the slots are joined back to the documents.

Every source has its own weight and Pfair windows. With size-based weights, equal-sized sources share one stream in
round-robin order. This matches their exact schedule, and n blocks produce fewer than sqrt(2n) streams regardless of
the number of sources.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm import pfair
from tillstream.llm.columns import join_decisions, pack_columns, to_utf8_bytes
from tillstream.llm.tasks import rows_to_batches, prepare_workers, batches_to_rows
from tillstream.operators.running import with_sliced_window_measures, sum_preceding
from tillstream.operators.skew import lookup_join, hint_sort_merge
from tillstream.storage.scratch import materialize

BLOCK_SIZE = 4

_SLOTS_PER_TASK = 1_000_000
_SLOTS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("stream", "turn", "release", "deadline", "slot")}
)

Weights = Mapping[str | None, float | Fraction]


@dataclass(frozen=True)
class SizeBasedWeights:
    """Weights that depend only on source size, so that the sources never have to be collected to the driver.

    `rule` takes a histogram of block count to number of sources, and returns the per-source weight for each block count.
    """

    rule: Callable[[Mapping[int, int]], Mapping[int, float | Fraction]]

    def __call__(self, blocks: Mapping[str | None, int]) -> Weights:
        weights = self.rule(Counter(blocks.values()))
        return {
            source: weights.get(num_blocks, 0) for source, num_blocks in blocks.items()
        }


@SizeBasedWeights
def natural_weights(sources: Mapping[int, int]) -> Mapping[int, int]:
    """Weight each source in proportion to its size, so that the mix includes every document."""
    return {num_blocks: num_blocks for num_blocks in sources}


@SizeBasedWeights
def levelled_weights(sources: Mapping[int, int]) -> Mapping[int, int]:
    """Like `natural_weights`, but cap each weight at the block-weighted mean source size.

    This downsamples dominant sources and uses all others in full, regardless of how many tiny sources there are.
    """
    total_blocks = sum(num_blocks * count for num_blocks, count in sources.items())
    max_weight = sum(
        num_blocks**2 * count for num_blocks, count in sources.items()
    ) // max(total_blocks, 1)
    return {num_blocks: min(num_blocks, max_weight) for num_blocks in sources}


@dataclass(frozen=True)
class _SourceGroup:
    """Sources that share a stream. `members` is the number of sources; `blocks` and `weight` are per source."""

    number: int
    members: int
    blocks: int
    weight: int


@dataclass(frozen=True)
class MixSpec:
    """Configuration for mixing sources.

    `weights` maps sources to target weights on any scale, or is a callable that builds that mapping from per-source
    block counts. The key None matches null sources and, in an explicit mapping, all unlisted sources. A callable
    requires collecting all sources to the driver, unless it is a `SizeBasedWeights`. A block is `block_size` documents
    or, if `size` names a column such as a token count, that many units of the column. In that case a document belongs
    to the block in which it starts, and a size that is null or below 1 is treated as 1.

    The mix ends at the first slot whose source is exhausted, since continuing would violate the weights. A listed
    source with no documents is ignored. Duplicate rows share a block. The text, which may be null, is only used to
    randomise the order. Deadline ties are broken by source name; with `SizeBasedWeights`, smaller sources go first.
    """

    weights: Weights | Callable[[Mapping[str | None, int]], Weights] = natural_weights
    block_size: int = BLOCK_SIZE
    size: str | None = None
    seed: int = 0
    source: str = "source"
    doc_id: str = "doc_id"
    text: str = "text"

    def schedule(self, docs: DataFrame) -> DataFrame:
        """Add each row's source `share`, its `block`, and that block's `release`, `deadline` and `slot`.

        The last three columns are null for rows that are excluded from the mix.
        """
        return join_decisions(docs, self._placed(docs), **self._keys())

    def interleave(self, docs: DataFrame) -> DataFrame:
        """Return the rows included in the mix, unchanged and sorted by slot."""
        join_keys = self._keys()
        keyed_df = docs.select(
            pack_columns(docs), *[key.alias(name) for name, key in join_keys.items()]
        )
        slots_df = (
            self._placed(docs).where(col("slot").isNotNull()).select(*join_keys, "slot")
        )
        return (
            lookup_join(keyed_df, slots_df, list(join_keys))
            .orderBy("slot", "draw")
            .select("row.*")
        )

    def _keys(self) -> dict[str, Column]:
        doc_hash = xxhash64(lit(self.seed), self.doc_id, to_utf8_bytes(self.text))
        return {"origin": col(self.source).cast("string"), "draw": doc_hash}

    def _placed(self, docs: DataFrame) -> DataFrame:
        if self.block_size < 1:
            raise ValueError("A block has at least one unit.")
        spark = docs.sparkSession
        doc_size = (
            greatest(col(self.size).try_cast("long"), lit(1)) if self.size else lit(1)
        )
        key_cols = [key.alias(name) for name, key in self._keys().items()]
        units = materialize(docs.groupBy(*key_cols).agg(F.sum(doc_size).alias("size")))

        units = self._with_sources(units)
        sizes_df = units.groupBy("source").agg(F.sum("size").alias("amount"))
        sizes_df = sizes_df.withColumn(
            "blocks", expr(f"(amount - 1) div {self.block_size} + 1")
        )
        sources_df, streams = (
            self._by_size(sizes_df)
            if isinstance(self.weights, SizeBasedWeights)
            else self._by_name(sizes_df)
        )

        total_weight = sum(stream.weight * stream.members for stream in streams) or 1
        stream_lookup = {
            "stream": pa.array([stream.number for stream in streams], pa.int64()),
            "members": pa.array([stream.members for stream in streams], pa.int64()),
            "share": pa.array(
                [stream.weight / total_weight for stream in streams], pa.float64()
            ),
        }
        units = lookup_join(units, sources_df, ["source"]).drop("source")
        return (
            with_sliced_window_measures(
                units,
                ["stream"],
                ["member", "draw", "origin"],
                before=sum_preceding("size"),
            )
            .join(broadcast(spark.createDataFrame(pa.table(stream_lookup))), "stream")
            .withColumn("block", expr(f"(before - start) div {self.block_size}"))
            .withColumn("turn", col("block") * col("members") + col("member"))
            .join(
                hint_sort_merge(
                    _build_schedule(
                        spark, [stream for stream in streams if stream.weight]
                    )
                ),
                ["stream", "turn"],
                "left",
            )
            .select("origin", "draw", "share", "block", "release", "deadline", "slot")
        )

    def _with_sources(self, units: DataFrame) -> DataFrame:
        """Add `source`, the key used to look up the weight for a row's `origin`."""
        if callable(self.weights):
            return units.withColumn("source", col("origin"))
        names = pa.array(list(self.weights), pa.string())
        lookup_df = units.sparkSession.createDataFrame(
            pa.table({"origin": names, "source": names})
        )
        return units.join(broadcast(lookup_df), "origin", "left")

    def _by_size(self, sizes_df: DataFrame) -> tuple[DataFrame, list[_SourceGroup]]:
        """Return each source's `stream`, `member` index and `start` offset in that stream, plus one stream per size."""
        sizes_df = materialize(
            sizes_df.select(
                "source", "amount", col("blocks").alias("stream"), lit(1).alias("one")
            )
        )
        size_histogram = dict(sorted(sizes_df.groupBy("stream").count().collect()))
        weights = _to_integer_weights(self.weights.rule(size_histogram), size_histogram)
        sources_df = with_sliced_window_measures(
            sizes_df,
            ["stream"],
            ["source"],
            member=sum_preceding("one"),
            start=sum_preceding("amount"),
        )
        streams = [
            _SourceGroup(num_blocks, count, num_blocks, weights[num_blocks])
            for num_blocks, count in size_histogram.items()
        ]
        return sources_df.select("source", "stream", "member", "start"), streams

    def _by_name(self, sizes_df: DataFrame) -> tuple[DataFrame, list[_SourceGroup]]:
        """Like `_by_size`, but with one stream per source."""
        block_counts = dict(
            sizes_df.select("source", "blocks")
            .orderBy(asc_nulls_last("source"))
            .collect()
        )
        weights = _to_integer_weights(
            (
                self.weights(dict(block_counts))
                if callable(self.weights)
                else self.weights
            ),
            block_counts,
        )
        source_lookup = {
            "source": pa.array(list(block_counts), pa.string()),
            "stream": pa.array(range(len(block_counts)), pa.int64()),
        }
        sources_df = sizes_df.sparkSession.createDataFrame(pa.table(source_lookup))
        streams = [
            _SourceGroup(stream_id, 1, block_counts[name], weights[name])
            for stream_id, name in enumerate(block_counts)
        ]
        return sources_df.withColumns({"member": lit(0), "start": lit(0)}), streams


def _to_integer_weights(weights: Mapping, keys: Iterable) -> dict:
    """Scale the weights of `keys` to integers, preserving their exact ratios."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    rational_weights = {key: Fraction(str(weights.get(key, 0))) for key in keys}
    scale = math.lcm(*(weight.denominator for weight in rational_weights.values()))
    return {key: int(weight * scale) for key, weight in rational_weights.items()}


def _build_schedule(spark: SparkSession, streams: list[_SourceGroup]) -> DataFrame:
    """Build the Pfair schedule, truncated before the first slot whose stream has no blocks left."""
    prepare_workers(spark)
    stream_ids = [stream.number for stream in streams]
    lengths = [stream.blocks * stream.members for stream in streams]
    weights = [stream.weight for stream in streams]
    member_counts = [stream.members for stream in streams]
    total_weight = sum(stream.weight * stream.members for stream in streams)
    deadlines = [
        pfair.window(stream.blocks, stream.weight, total_weight)[1]
        for stream in streams
    ]
    horizon = min(min(deadlines, default=0), sum(lengths) + 1)

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (start,) in batches_to_rows(batches):
            assignments = pfair.earliest_deadline_first(
                weights, start, min(start + _SLOTS_PER_TASK, horizon), member_counts
            )
            rows = (
                (stream_ids[i], turn if turn < lengths[i] else None, *times)
                for i, turn, *times in assignments
            )
            yield from rows_to_batches(rows, _SLOTS_SCHEMA)

    ranges_df = spark.range(
        0, horizon, _SLOTS_PER_TASK, max(1, math.ceil(horizon / _SLOTS_PER_TASK))
    )
    slots_df = materialize(
        ranges_df.mapInArrow(schedule_ranges, from_arrow_schema(_SLOTS_SCHEMA))
    )
    end_slot = slots_df.where(col("turn").isNull()).agg(F.min("slot")).first()[0]
    return slots_df.where(col("slot") < (end_slot or 0))
