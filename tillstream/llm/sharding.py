"""Pack indivisible groups of rows into shards using best-fit-decreasing bin packing.

Spark aggregates and ranks the groups. The packing itself (`bins`) needs only a histogram of group sizes, and n bytes
of data have fewer than sqrt(2n) distinct sizes. The resulting plan, a few rank ranges per shard, is broadcast. This
gives the exact global packing without ever collecting the groups on one machine.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillstream.llm import bins
from tillstream.llm.columns import join_decisions, pack_columns
from tillstream.llm.tasks import prepare_workers
from tillstream.operators.running import (
    running,
    with_sliced_window_measures,
    sum_preceding,
)
from tillstream.storage.scratch import materialize, write_table


def assign_shards(
    rows: DataFrame,
    group: Column,
    size: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a 0-based `shard` column, keeping rows with the same `group` together. Use a digest for long group keys.

    Pass `capacity` to cap each shard's total `size` and use as few shards as the heuristic finds, or `shards` for a
    fixed number of balanced shards. An oversized group gets its own shard, and with too few groups the last shards
    stay empty. Null is treated as a regular group key. A null or negative size counts as 0, and each group's total
    as at least 1. Groups of equal size are assigned in key order.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    spark = rows.sparkSession
    prepare_workers(spark)
    group_size = greatest(F.sum(greatest(size.cast("long"), lit(0))), lit(1))
    groups_df = materialize(
        rows.groupBy(group.alias("group")).agg(group_size.alias("size"))
    )

    size_counts = (
        groups_df.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    runs = (
        bins.pack_evenly(histogram, shards)
        if shards
        else bins.best_fit_decreasing(histogram, repeat(capacity))
    )
    plan = spark.sparkContext.broadcast(
        np.array(runs, np.int64).reshape(-1, 2).T.copy()
    )

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        first_ranks, shard_ids = plan.value
        return pa.array(
            shard_ids[np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1],
            pa.int32(),
        )

    ranked_df = running(
        groups_df.withColumn("one", lit(1)),
        [],
        [desc("size"), "group"],
        rank=sum_preceding("one"),
    )
    return join_decisions(
        rows,
        ranked_df.select("group", lookup_shard("rank").alias("shard")),
        group=group,
    )


def assign_slots(sharded_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `slot`, a gapless 0-based row number per `shard` by `order_by`. Rows are shuffled, so keep them narrow."""
    packed_df = sharded_df.select(
        pack_columns(sharded_df, "slot"),
        "shard",
        struct(*order_by).alias("order"),
        lit(1).alias("one"),
    )
    # A materialized row id breaks ties, so even identical rows can be spread over several slices.
    packed_df = materialize(packed_df.withColumn("tie", monotonically_increasing_id()))
    return with_sliced_window_measures(
        packed_df, ["shard"], ["order", "tie"], slot=sum_preceding("one")
    ).select("row.*", "slot")


def write_shards(
    sharded_df: DataFrame, output_dir: str, *order_by: Column | str
) -> DataFrame:
    """Write the rows to a new Parquet table partitioned by `shard`, and return it.

    A large shard is written by multiple tasks. Reading its files in name order gives its rows sorted by `order_by`.
    """
    return write_table(sharded_df.orderBy("shard", *order_by), output_dir, "shard")
