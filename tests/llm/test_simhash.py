"""Tests for Golay keys and SimHash clustering against brute-force pairwise comparison, using synthetic documents."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillstream.llm import golay
from tillstream.llm.queries import read_table, simhash_classes
from tillstream.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)
from tillstream.session import session_settings


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * ((values >> bit) & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_close_pairs(fingerprints, distance=3):
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]


def brute_force_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(fingerprints, find_close_pairs(fingerprints))
    doc_ids = defaultdict(set)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        doc_ids[min(components[fingerprint])] |= {doc_id} - {None}
    return [
        (row[0], fingerprint, min(doc_ids[min(components[fingerprint])], default=None))
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case rows, many exact duplicates, and a chain of one-word edits whose endpoints are not near-duplicates."""
    rng = random.Random(2)
    words = generate_text(rng, 900).split()
    edit_chain = []
    for step in range(60):
        words[rng.randrange(len(words))] = f"edit{step}"
        edit_chain.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[generate_text(rng, 50)] * 40,
        *[generate_text(rng, 50) for _ in range(20)],
        "TWO \n words",
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [(-1, "sent twice over")] * 2 + [
        (-2, "same id"),
        (-2, "other text"),
        (None, "no id"),
        (None, "one"),
    ]
    return [*enumerate(texts), *duplicate_id_rows]


def test_golay_code_is_perfect_with_at_most_six_nearby_codewords():
    words = np.arange(0, 2**23, 7)
    nearby = golay.find_nearby_codewords(words)
    assert set(nearby[:, 0]) == set(range(4096))
    assert set((nearby >= 0).sum(axis=1)) == {1, 6}
    for bit in range(23):
        assert (
            (
                nearby[::50]
                == golay.find_nearby_codewords(words[::50] ^ (1 << bit))[:, :1]
            )
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("seed", range(2))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in (1, 2, 3)
        for bits in combinations(range(64), count)
    ]
    originals = np.random.default_rng(seed).integers(-(2**63), 2**63, len(flip_masks))
    sides = [
        golay.generate_fuzzy_keys(fingerprints)
        for fingerprints in (
            originals,
            originals ^ np.array(flip_masks, np.uint64).view(np.int64),
        )
    ]
    matched = set()
    for (build_rows, build_keys, is_primary), (probe_rows, probe_keys, _) in (
        sides,
        sides[::-1],
    ):
        primary_entries = (build_rows << golay.KEY_BITS | build_keys)[is_primary]
        matched.update(
            probe_rows[
                np.isin(probe_rows << golay.KEY_BITS | probe_keys, primary_entries)
            ].tolist()
        )
    assert len(matched) == len(flip_masks)


@pytest.mark.parametrize(("tile_rows", "distance"), [(8192, 3), (40, 3), (40, 1)])
def test_spanning_edges_preserve_dense_components_with_fewer_edges(
    spark, tile_rows, distance
):
    rng = random.Random(3)
    centre = -(2**62) + 12345
    variable_bits = rng.sample(range(63), 14)
    dense = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
        for _ in range(1500)
    }
    sparse = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 5)))
        for _ in range(300)
    }
    fingerprints = dense | sparse
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3000}
    ):
        edges = to_tuples(
            find_spanning_edges(
                table(spark, zip(fingerprints), "fingerprint long"), distance, tile_rows
            )
        )
    pairs = find_close_pairs(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert tile_rows < 8192 or len(edges) < len(pairs) / 2


def test_clusters_match_brute_force(either_spark, corpus):
    expected = brute_force_clusters(corpus)
    actual = to_tuples(
        cluster_near_duplicates(
            with_conflicting_columns(
                table(either_spark, corpus), "fingerprint", "first"
            )
        )
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == Counter(expected)
    assert any(
        left[2] == right[2] and (left[1] ^ right[1]).bit_count() > 3
        for left, right in combinations(expected, 2)
    )


def test_deduplication_keeps_one_row_per_cluster(either_spark, corpus):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(either_spark, corpus), "fingerprint")
    )
    expected = {
        row
        for row, (doc_id, _, cluster_id) in zip(corpus, brute_force_clusters(corpus))
        if doc_id == cluster_id
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="distances"):
        cluster_near_duplicates(table(spark, []), max_distance=4)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(
        to_tuples(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    )
    assert_rows_equal(
        simhash_classes(spark, sample_dir),
        [(row[0], f"{row[1]:016x}", row[2]) for row in expected],
    )
