"""Approximate nearest neighbour search by inner product, using a k-means tree whose leaves are stored in Spark.

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf. Queries traverse the
tree in best-bin-first order. The number of leaves to visit is calibrated by increasing it until a sample of queries
reaches the target recall against brute-force ground truth. Queries are then cogrouped with the vectors of their
leaves in tiles of bounded size, so neither side is broadcast and a skewed leaf is spread over many tasks. The search
runs in two passes: the most promising leaves set a score threshold for each query, and the tiles of the remaining
leaves return only candidates that reach it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillstream.llm.kmeans_tree import KMeansTree
from tillstream.llm.tasks import prepare_workers
from tillstream.operators.skew import hint_sort_merge, repartition_for_fanout
from tillstream.storage.scratch import materialize

LEAF_SIZE = 64
BRANCHING = 16
TARGET_RECALL = 0.95
CALIBRATION_QUERIES = 400

# Maximum number of vector components in the tree's training sample, e.g. 32,768 vectors of dimension 64.
MAX_SAMPLE_VALUES = 2**21

# Approximate number of indexed vectors, and of queries, per tile.
TILE_ROWS = 2048

_MIN_SAMPLES_PER_LEAF = 4
_QUERIES_PER_MATMUL = 256

# Adjacent leaves are shuffled together as a cell. A bitmask in a long records which of them a query visits.
_LEAVES_PER_CELL = 63

_CANDIDATES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)
_ROUTE_TYPE = pa.list_(pa.struct({"cell": pa.int32(), "visited": pa.int64()}))


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall measured against brute force."""

    leaf_visits: int
    recall: float


def filter_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and `vector` for the rows that are valid for search.

    Drops null ids and vectors that are null, empty, all zero or contain a null or non-finite component. Duplicate
    ids keep only their smallest vector. Single-precision vectors are stored and shuffled as is; all others are cast
    to double. Inner products are always computed in double precision.
    """
    typed_df = df.select(
        col(id_col).cast("long").alias("vec_id"), col(vector_col).alias("vector")
    )
    if dict(typed_df.dtypes)["vector"] != "array<float>":
        typed_df = typed_df.withColumn("vector", col("vector").cast("array<double>"))
    # Spark orders NaN above all other values, and array_contains returns null for an array with a null and no match.
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (max_value < math.inf) & ~array_contains(
        "vector", lit(-math.inf).cast("float")
    )
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return _top_n_per_key(valid_df, 1, "vec_id", "vector").drop("rank")


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast `tree`, the materialized `rows` (vec_id, vector, leaf) and the row count of each node in `sizes`."""

    tree: Broadcast
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        leaf_size: int = LEAF_SIZE,
        branching: int = BRANCHING,
        max_sample_values: int = MAX_SAMPLE_VALUES,
    ) -> "VectorIndex":
        """Build an index over the output of `filter_valid_vectors`. Shorter vectors are treated as zero-padded.

        Leaves hold up to about `leaf_size` vectors, or more if the sample is too small to fit that many leaves.
        """
        spark = vectors_df.sparkSession
        prepare_workers(spark)
        vectors_df = materialize(vectors_df)
        num_vectors, dim = vectors_df.agg(
            count("*"), coalesce(F.max(F.size("vector")), lit(1))
        ).first()
        sample = _to_matrix(
            _sample_vectors(vectors_df, num_vectors, max(1, max_sample_values // dim))[
                "vector"
            ],
            dim,
        )
        samples_per_leaf = max(
            _MIN_SAMPLES_PER_LEAF, leaf_size * len(sample) // max(num_vectors, 1)
        )
        fitted_tree = KMeansTree.fit(
            sample if len(sample) else np.zeros((1, dim)), samples_per_leaf, branching
        )
        tree = spark.sparkContext.broadcast(fitted_tree)

        @arrow_udf("int")
        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(tree.value.leaves_of(_to_matrix(batch, dim)))

        indexed_df = materialize(vectors_df.withColumn("leaf", assign_leaves("vector")))
        sizes = np.zeros(len(fitted_tree.children), np.int64)
        for leaf, size in indexed_df.groupBy("leaf").count().collect():
            sizes[leaf] = size
        return cls(tree, indexed_df, sizes)

    def calibrate(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Increase leaf visits until `sample` queries reach `target_recall` with a margin of two standard errors."""
        tree = self.tree.value
        dim = tree.centres.shape[1]
        sampled_queries = _sample_vectors(queries_df, queries_df.count(), sample)
        query_ids = sampled_queries["vec_id"].to_numpy()
        vectors = _to_matrix(sampled_queries["vector"], dim)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_top_k(query_ids, vectors, batch, k)

        exact_df = _top_k_per_query(
            self.rows.mapInArrow(
                search_brute_force, from_arrow_schema(_CANDIDATES_SCHEMA)
            ),
            k,
        )
        true_leaves = dict(
            exact_df.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        true_leaf_ranks = []
        for query_id, vector in zip(query_ids.tolist(), vectors):
            if query_id in true_leaves:
                rank_by_leaf = {
                    leaf: rank
                    for rank, leaf in enumerate(
                        _select_leaves(tree, self.sizes, vector, math.inf, k), 1
                    )
                }
                true_leaf_ranks.append(
                    [rank_by_leaf[leaf] for leaf in true_leaves[query_id]]
                )

        leaf_visits, recalls = 1, [1.0]
        while true_leaf_ranks:
            recalls = [
                np.mean(np.less_equal(ranks, leaf_visits)) for ranks in true_leaf_ranks
            ]
            if np.mean(recalls) - 2 * np.std(recalls) / math.sqrt(len(recalls)) >= min(
                target_recall, 1
            ):
                break
            leaf_visits += 1 + leaf_visits // 16
        return Calibration(leaf_visits, float(np.mean(recalls)))

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        leaf_visits: int,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Return the top `k` matches found per query as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

        Queries must come from `filter_valid_vectors` and never match their own id. Ties go to the smaller id. A
        query visits more than `leaf_visits` leaves only if needed to get `k` candidates. If fewer than `k` exist,
        all of them are returned.
        """
        spark = queries_df.sparkSession
        tree = self.tree
        sizes = self.sizes
        dim = tree.value.centres.shape[1]
        cell_by_node, bit_by_node = _assign_cells(sizes, tile_rows)

        @arrow_udf(from_arrow_type(_ROUTE_TYPE))
        def route_queries(batch: pa.Array) -> pa.Array:
            def route_query(vector: np.ndarray) -> list[tuple[int, int]]:
                masks = {}
                for leaf in _select_leaves(tree.value, sizes, vector, leaf_visits, k):
                    masks[cell_by_node[leaf]] = (
                        masks.get(cell_by_node[leaf], 0) | bit_by_node[leaf]
                    )
                return list(masks.items())

            return pa.array(map(route_query, _to_matrix(batch, dim)), _ROUTE_TYPE)

        def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            query_ids, thresholds, masks = (
                tile_queries[name].to_numpy() for name in ("query_id", "bar", "visited")
            )
            batches = _search_top_k(
                query_ids,
                _to_matrix(tile_queries["query"], dim),
                tile_vectors,
                k,
                thresholds,
                masks,
            )
            return pa.Table.from_batches(batches, _CANDIDATES_SCHEMA)

        # Both lookup tables have at most one row per leaf, and the sample size bounds the number of leaves.
        leaf_lookup = pa.table(
            {
                "leaf": np.arange(len(sizes)),
                "cell": np.array(cell_by_node, np.int32),
                "bit": bit_by_node,
            }
        )
        rows_per_cell = np.bincount(cell_by_node, sizes)
        block_counts = pa.table(
            {
                "cell": np.arange(len(rows_per_cell)),
                "blocks": np.ceil(rows_per_cell / tile_rows).astype(int),
            }
        )
        # Among identical vectors, only the first k + 1 can appear in any query's top k.
        indexed_df = _top_n_per_key(self.rows, k + 1, "vector", "vec_id").drop("rank")
        indexed_df = materialize(
            indexed_df.join(broadcast(spark.createDataFrame(leaf_lookup)), "leaf")
        )

        def search_cells(df: DataFrame, cells: Column, threshold: Column) -> DataFrame:
            probes_df = df.select(
                "query_id", "query", threshold.alias("bar"), inline(cells)
            )
            lane_counts_df = probes_df.groupBy("cell").agg(
                ceil(count("*") / tile_rows).alias("lanes")
            )
            grid_df = broadcast(
                lane_counts_df.join(
                    broadcast(spark.createDataFrame(block_counts)), "cell"
                )
            )
            salted_queries_df = probes_df.join(grid_df, "cell").select(
                *probes_df.columns,
                _explode_buckets("block"),
                _hash_to_bucket("lane", "query_id"),
            )
            salted_vectors_df = indexed_df.join(grid_df, "cell").select(
                *indexed_df.columns,
                _hash_to_bucket("block", "vec_id"),
                _explode_buckets("lane"),
            )
            tile_keys = ["cell", "block", "lane"]
            tiles = (
                repartition_for_fanout(salted_queries_df, *tile_keys)
                .groupBy(*tile_keys)
                .cogroup(
                    repartition_for_fanout(salted_vectors_df, *tile_keys).groupBy(
                        *tile_keys
                    )
                )
            )
            return tiles.applyInArrow(
                search_tile, from_arrow_schema(_CANDIDATES_SCHEMA)
            )

        partitioned_df = repartition_for_fanout(
            queries_df.select("vec_id", "vector").toDF("query_id", "query"), "query_id"
        )
        routed_df = materialize(
            partitioned_df.withColumn("route", route_queries("query"))
        )
        num_first_pass_cells = ceil(sqrt(F.size("route")) / 2).cast("int")
        no_threshold = lit(-math.inf)
        first_pass_df = materialize(
            _top_k_per_query(
                search_cells(
                    routed_df, F.slice("route", 1, num_first_pass_cells), no_threshold
                ),
                k,
            )
        )
        thresholds_df = first_pass_df.where(col("rank") == k).select(
            "query_id", "score"
        )
        with_threshold_df = routed_df.join(
            hint_sort_merge(thresholds_df), "query_id", "left"
        )
        second_pass_df = search_cells(
            with_threshold_df,
            F.slice("route", num_first_pass_cells + 1, F.size("route")),
            coalesce("score", no_threshold),
        )
        return _top_k_per_query(
            first_pass_df.drop("rank").union(second_pass_df), k
        ).select("query_id", "rank", "vec_id", "score")


def _hash_to_bucket(bucket_col: str, key_col: str) -> Column:
    return pmod(xxhash64(key_col), col(f"{bucket_col}s")).alias(bucket_col)


def _explode_buckets(bucket_col: str) -> Column:
    return explode(sequence(lit(0), col(f"{bucket_col}s") - 1)).alias(bucket_col)


def _top_n_per_key(
    df: DataFrame, n: int, key_col: str, *order_by: Column | str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    return _top_n_per_key(candidates_df, k, "query_id", desc("score"), "vec_id")


def _sample_vectors(
    vectors_df: DataFrame, num_vectors: int, sample_size: int
) -> pa.Table:
    """Sample up to `sample_size` vectors by id hash. Filtering first keeps the rest out of the shuffle."""
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    return (
        vectors_df.where(sample_key * num_vectors <= 1.2 * sample_size + 20)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows of doubles, zero-padded or truncated to `dim`. Products with the index are unaffected."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy().astype(float, copy=False)
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    matrix = np.zeros((len(vectors), max(dim, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _assign_cells(sizes: np.ndarray, tile_rows: int) -> tuple[list[int], list[int]]:
    """Return each node's cell and its bit in that cell's bitmask."""
    cell_by_node = []
    bit_by_node = []
    cell = 0
    num_leaves = 0
    num_rows = 0
    for size in sizes.tolist():
        if (
            size
            and num_leaves
            and (num_leaves == _LEAVES_PER_CELL or num_rows + size > tile_rows)
        ):
            cell, num_leaves, num_rows = cell + 1, 0, 0
        cell_by_node.append(cell)
        bit_by_node.append(1 << num_leaves if size else 0)
        num_leaves = num_leaves + bool(size)
        num_rows = num_rows + size
    return cell_by_node, bit_by_node


def _select_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, leaf_visits: float, k: int
) -> Iterator[int]:
    num_visited = num_candidates = 0
    for leaf in tree.best_bins_first(query):
        if size := sizes.item(leaf):
            yield leaf
            num_visited = num_visited + 1
            num_candidates = num_candidates + size
            if num_visited >= leaf_visits and num_candidates > k:
                return


def _search_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    k: int,
    thresholds: np.ndarray | None = None,
    masks: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates, optionally filtered by its score threshold and its mask on `bit`."""
    if not len(candidates):
        return
    vec_ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    vectors = _to_matrix(candidates["vector"], queries.shape[1])
    max_abs = np.abs(vectors).max(axis=0)
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        chunk = slice(start, start + _QUERIES_PER_MATMUL)
        is_eligible = query_ids[chunk, None] != vec_ids
        if masks is not None:
            is_eligible &= (masks[chunk, None] & candidates["bit"].to_numpy()) != 0
        approx_scores = np.where(is_eligible, queries[chunk] @ vectors.T, -np.inf)
        effective_k = min(k, len(vec_ids))
        cutoff = np.fmax(
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k],
            -np.inf if thresholds is None else thresholds[chunk],
        )
        # Matmul rounding varies with position in the matrix, so keep near ties and rescore in a fixed summation order.
        cutoff -= 1e-11 * (np.abs(queries[chunk]) @ max_abs)
        query_idx, vector_idx = np.nonzero(
            is_eligible & ~(approx_scores < cutoff[:, None])
        )
        query_idx += start
        scores = np.zeros(len(query_idx))
        for axis in range(queries.shape[1]):
            scores += queries[query_idx, axis] * vectors[vector_idx, axis]
        order = np.lexsort((vec_ids[vector_idx], -scores, query_idx))
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_ids[query_idx[top_k_idx]],
            vec_ids[vector_idx[top_k_idx]],
            scores[top_k_idx],
            leaves[vector_idx[top_k_idx]],
        ]
        yield pa.record_batch(columns, _CANDIDATES_SCHEMA)
