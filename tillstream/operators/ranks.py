"""Exact ranks and quantiles, computed from counts of distinct values instead of by sorting all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillstream.operators.running import running, sum_preceding, group_sum
from tillstream.operators.skew import lookup_join
from tillstream.storage.scratch import materialize


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the cumulative frequency distribution, with one row per group and distinct value.

    `equal` counts the group's rows with that value, `below` those with a smaller value and `total` all of
    them. Nulls sort first.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("equal")))
    return running(
        counts,
        keys,
        [value_col],
        below=sum_preceding("equal"),
        total=group_sum("equal"),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of `compute_distribution`.

    The result is the smallest value that is greater than or equal to `percent` percent of the rows.
    """
    reaches_percentile = (col("below") + col("equal")) * 100 >= col("total") * percent
    return F.min(when(reaches_percentile, col(value_col)))


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group. Ties share a rank and leave gaps; nulls rank last."""
    rank = col("total") - col("below") - col("equal") + 1
    ranks = compute_distribution(df, keys, value_col).select(
        *keys, value_col, rank.alias(output_col)
    )
    return lookup_join(df, ranks, [*keys, value_col])
