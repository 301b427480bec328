"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

No step increases the edge count, and the number of iterations grows with the logarithm of the longest path.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillstream.operators.skew import lookup_join
from tillstream.storage.scratch import materialize


def find_connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` to the `smallest` node of its component. The smallest node itself gets no row.

    `node_pairs` is an undirected edge list with two columns of node ids.
    """
    src_col, dst_col = node_pairs.columns
    edges = node_pairs.filter(col(src_col) != col(dst_col))
    edges = materialize(
        edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        ).distinct()
    )
    for step in itertools.cycle([_large_star, _small_star]):
        if _is_star_forest(edges):
            break
        edges = materialize(step(edges).distinct())
    return edges.toDF("node", "smallest")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["high"])
        .select(new_high, "lowest")
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
