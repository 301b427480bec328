"""Tests for best-fit-decreasing sharding against a naive per-item implementation, using synthetic documents."""

import random
import zlib
from collections import Counter
from itertools import pairwise, repeat

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tillstream.llm import bins
from tillstream.llm.queries import document_shards, read_table
from tillstream.llm.sharding import assign_shards, assign_slots, write_shards

SCHEMA = "id long, name string, size long"


def naive_best_fit(sizes, capacity):
    free_space = []
    for size in sizes:
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        bin_id = min(candidates)[1] if candidates else len(free_space) - 1
        free_space[bin_id] -= size
        yield bin_id


def build_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def expand_runs(runs, num_items):
    return [
        bin_id
        for (start, bin_id), (end, _) in pairwise([*runs, (num_items, None)])
        for _ in range(start, end)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 25), max_size=80), st.integers(1, 60), st.integers(1, 9))
def test_histogram_packing_matches_per_item_packing(sizes, capacity, num_bins):
    runs = bins.best_fit_decreasing(build_histogram(sizes), repeat(capacity))
    assert expand_runs(runs, len(sizes)) == list(
        naive_best_fit(sorted(sizes, reverse=True), capacity)
    )

    loads = [0] * num_bins
    for size, bin_id in zip(
        sorted(sizes)[::-1],
        expand_runs(bins.pack_evenly(build_histogram(sizes), num_bins), len(sizes)),
    ):
        loads[bin_id] += size
    assert sum(loads) == sum(sizes) and max(loads) <= sum(sizes) / num_bins + max(
        sizes, default=0
    )


def test_equal_items_are_balanced_despite_an_oversized_item():
    counts = Counter(expand_runs(bins.pack_evenly([(10**6, 1), (7, 100)], 8), 101))
    assert sorted(counts.values()) == [1, 14, 14, 14, 14, 14, 15, 15]


def test_open_bins_tree_stays_balanced_on_sorted_inserts():
    open_bins = bins.OpenBins()
    for free_space in range(20_000):
        open_bins.add(free_space, free_space)
    assert [open_bins.take_tightest(19_998) for _ in range(3)] == [
        (19_998, 19_998),
        (19_999, 19_999),
        None,
    ]


def test_shard_assignment_matches_global_bin_packing(either_spark, root):
    rng = random.Random(7)
    rows = [(n, f"g{rng.randrange(150):03d}", rng.randint(1, 30)) for n in range(400)]
    rows += [(None, "hot", 5)] * 200 + [
        (1, None, 3),
        (2, None, None),
        (3, "weightless", -4),
    ]
    group_sizes = Counter()
    for _, name, size in rows:
        group_sizes[name] += max(size or 0, 0)
    names = sorted(
        group_sizes, key=lambda name: (-max(group_sizes[name], 1), name or "")
    )
    expected = dict(
        zip(names, naive_best_fit([max(group_sizes[name], 1) for name in names], 300))
    )

    sharded_df = assign_shards(
        table(either_spark, rows, SCHEMA), col("name"), col("size"), capacity=300
    )
    written_df = write_shards(assign_slots(sharded_df, "id"), root, "slot")
    assert_rows_equal(
        written_df.drop("slot"), [(*row, expected[row[1]]) for row in rows]
    )
    row_counts = Counter(expected[name] for _, name, _ in rows)
    assert_rows_equal(
        written_df.select("shard", "slot"),
        [(shard, slot) for shard in row_counts for slot in range(row_counts[shard])],
    )
    for shard, size in row_counts.items():
        assert pq.read_table(f"{root}/shard={shard}")["slot"].to_pylist() == list(
            range(size)
        )


def test_preserves_conflicting_columns_and_rejects_invalid_limits(spark):
    df = with_conflicting_columns(
        table(spark, [(1, "a", 1)], SCHEMA), "shard", "slot", "rank", "order"
    )
    assert_conflicting_columns_preserved(
        assign_slots(assign_shards(df, col("name"), col("size"), shards=3), "id")
    )
    for limits in ({}, {"capacity": 5, "shards": 2}, {"shards": 0}):
        with pytest.raises(ValueError, match="either"):
            assign_shards(df, col("name"), col("size"), **limits)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_job_assigns_every_row_to_a_shard(spark, root, texts):
    table(spark, enumerate(texts)).write.parquet(f"{root}/documents.parquet")
    expected = [
        (n, len(data := (text or "").encode()) + 1, zlib.crc32(data))
        for n, text in enumerate(texts)
    ]
    sharded_df = document_shards(spark, root).where("shard BETWEEN 0 AND 7")
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)


def test_job_builds_eight_balanced_shards_and_colocates_duplicate_texts(
    spark, sample_dir
):
    sharded_pdf = (
        document_shards(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .toPandas()
    )
    loads = sharded_pdf.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(8)) and loads.max() <= 1.005 * loads.min()
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
