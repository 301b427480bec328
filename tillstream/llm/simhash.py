"""Near-duplicate document detection with SimHash (Charikar, 2002), using Golay-code join keys.

Texts are scanned once and only their 64-bit fingerprints are shuffled. Fingerprints are deduplicated before the join,
so exact duplicates add no cost. Hot keys are split into tiles to spread them across tasks, and each task emits only a
spanning forest instead of all pairs in a cluster. There are no false negatives: see `golay` for why.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillstream.llm import golay
from tillstream.llm.columns import join_decisions, pack_columns, to_utf8_bytes
from tillstream.llm.tasks import prepare_workers
from tillstream.operators.components import find_connected_components
from tillstream.operators.skew import lookup_join, hint_sort_merge
from tillstream.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 8192

_SEED = 42
_VOTE_BLOCK_SIZE = 2**15

# Hot key sizes are estimated from a sample with this many rows per tile, and the number of broadcast keys is capped.
# Both settings only affect load balancing: any other key is compared in full by a single task.
_SAMPLES_PER_TILE = 128
_MAX_HOT_KEYS = 200_000


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's SimHash as a signed long: the bits set in over half the XXH64 hashes of its word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than `shingle_words` words is a single shingle, and a null text or one without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(to_utf8_bytes(text))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected, including that of texts without words.
    Duplicate rows and ids each produce an output row. Rows with a null id are clustered too, but `component_id` is
    null only if the cluster has no other id.
    """
    prepare_workers(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            col(doc_id).alias("doc_id"),
            simhash_fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    clustered = _with_cluster_representative(fingerprints, col("doc_id"), max_distance)
    return clustered.select(
        "doc_id", "fingerprint", coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per cluster (see `cluster_near_duplicates`): the one with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties arbitrarily.
    """
    prepare_workers(docs.sparkSession)
    identity = struct(
        col(doc_id).isNull().alias("unnamed"),
        col(doc_id).alias("doc_id"),
        xxhash64(to_utf8_bytes(text)).alias("variant"),
    )
    fingerprints = materialize(
        docs.select(
            identity.alias("identity"),
            simhash_fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    clustered = _with_cluster_representative(
        fingerprints, col("identity"), max_distance
    ).filter(col("first").isNotNull())
    decisions = clustered.groupBy(
        "identity", (col("identity") == col("first")).alias("stays")
    ).count()
    duplicates = materialize(decisions.filter(~col("stays") | (col("count") > 1)))

    unique_docs = join_decisions(
        docs, duplicates.select("identity"), "anti", identity=identity
    )
    tied_keys = duplicates.filter("stays").select("identity")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = lookup_join(
        docs.select(pack_columns(docs), identity.alias("identity")),
        tied_keys,
        ["identity"],
        "semi",
    )
    return unique_docs.union(tied_docs.dropDuplicates(["identity"]).select("row.*"))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`one`, `other`) between distinct fingerprints that give the same components as all close pairs."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"The keys cover distances from 0 to {golay.MAX_DISTANCE}.")
    prepare_workers(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    schema = "key long, at_home boolean, fingerprint long"

    sample_rate = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    sampled = fingerprints.sample(sample_rate, seed=0).mapInArrow(
        partial(_generate_index_entries, grids={}), schema
    )
    grid_sizes = sampled.groupBy("key").agg(
        greatest(ceil(count_if("at_home") / sample_rate / tile_rows), lit(1)).alias(
            "height"
        ),
        ceil(count("*") / sample_rate / tile_rows).alias("width"),
    )
    hot_keys = (
        grid_sizes.filter(col("width") > 1)
        .orderBy(desc("width"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    grids = fingerprints.sparkSession.sparkContext.broadcast(
        {key: (height, width) for key, height, width in hot_keys}
    )

    return (
        fingerprints.mapInArrow(
            lambda batches: _generate_index_entries(batches, grids.value), schema
        )
        .repartition("key")
        .sortWithinPartitions("key", desc("at_home"))
        .mapInArrow(
            partial(_find_verified_edges, max_distance=max_distance),
            "one long, other long",
        )
    )


def _with_cluster_representative(
    fingerprints: DataFrame, member_id: Column, max_distance: int
) -> DataFrame:
    """Add `first`, the smallest `member_id` in the row's cluster, or null for a singleton cluster."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(member_id).alias("first"), count("*").alias("rows")
        )
    )
    roots = find_connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    roots = roots.union(roots.select("root", "root").distinct())
    with_roots = distinct.join(hint_sort_merge(roots), "fingerprint", "left")
    non_singletons = materialize(
        with_roots.filter(col("root").isNotNull() | (col("rows") > 1)).select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    representatives = lookup_join(
        non_singletons.drop("first"),
        non_singletons.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return lookup_join(
        fingerprints, representatives.drop("root"), ["fingerprint"], "left"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BLOCK_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _VOTE_BLOCK_SIZE].view(np.uint8), bitorder="little"
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _generate_index_entries(
    batches: Iterator[pa.RecordBatch], grids: dict[int, tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Yield an entry for each fingerprint and join key. Hot keys in `grids` are salted into one key per tile."""
    column_names = ["key", "at_home", "fingerprint"]
    hot_keys = np.fromiter(grids, np.int64)
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        source_rows, keys, is_home_key = golay.generate_fuzzy_keys(values)
        fingerprints, is_hot = values[source_rows], np.isin(keys, hot_keys)
        yield pa.record_batch(
            [keys[~is_hot], is_home_key[~is_hot], fingerprints[~is_hot]], column_names
        )

        keys, is_home_key, fingerprints = (
            keys[is_hot],
            is_home_key[is_hot],
            fingerprints[is_hot],
        )
        heights, widths = (
            np.array([grids[key] for key in keys.tolist()], np.int64).reshape(-1, 2).T
        )
        salts = np.array(
            [xxh64_intdigest(value.tobytes()) >> 1 for value in fingerprints], np.int64
        )
        # Replicate `at_home` entries (the build side) across one grid row and all entries (the probe side) down one
        # column, so that each build/probe pair shares exactly one tile.
        for step in range(widths.max(initial=0)):
            build_side = (
                True,
                is_home_key & (step < widths),
                salts % heights * widths + step,
            )
            probe_side = (False, step < heights, step * widths + salts % widths)
            for is_build_side, mask, tiles in (build_side, probe_side):
                salted_keys = (keys | (tiles << golay.KEY_BITS))[mask]
                yield pa.record_batch(
                    [
                        salted_keys,
                        np.full(len(salted_keys), is_build_side),
                        fingerprints[mask],
                    ],
                    column_names,
                )


def _find_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Join sorted entries to their key's `at_home` entries and yield a spanning forest of the close pairs."""
    for keys, is_build_side, fingerprints in _rebatch_by_key(batches):
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        group_sizes = np.diff(group_starts, append=len(keys))
        first_row = np.repeat(group_starts, group_sizes)
        build_counts = np.repeat(
            np.add.reduceat(is_build_side, group_starts, dtype=np.int64), group_sizes
        )
        candidate_counts = np.minimum(build_counts, np.arange(len(keys)) - first_row)

        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)
        rows = np.flatnonzero(candidate_counts)
        for offset in range(candidate_counts.max()):
            rows = rows[candidate_counts[rows] > offset]
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[first_row[rows] + offset])
                <= max_distance
            ]
            _union_sets(
                roots, node_indices[matches], node_indices[first_row[matches] + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes[non_roots], nodes[roots[non_roots]]], ["one", "other"]
        )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the columns of sorted batches, rebatched so that no key spans two batches."""
    pending = None
    for batch in filter(len, batches):
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if pending is not None:
            columns = [np.concatenate(parts) for parts in zip(pending, columns)]
        last_key_start = np.searchsorted(columns[0], columns[0][-1])
        if last_key_start:
            yield [column[:last_key_start] for column in columns]
        pending = [column[last_key_start:] for column in columns]
    if pending is not None:
        yield pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. Before and after, `roots` maps each node to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
