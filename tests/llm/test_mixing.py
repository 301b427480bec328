"""Test Pfair mixing against a slot-by-slot simulation and the Pfair lag bound. All documents are synthetic."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tillstream.llm import mixing, pfair
from tillstream.llm.mixing import MixSpec, levelled_weights
from tillstream.llm.pfair import earliest_deadline_first
from tillstream.llm.queries import read_table, source_schedule

SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, source_counts, partitions=3):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return table(
        spark,
        [(n, f"text {n}", source) for n, source in enumerate(sources)],
        SCHEMA,
        partitions,
    )


def simulate_schedule(weights, num_slots):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    block_counts = [0] * len(weights)
    for slot in range(num_slots):
        windows = [
            (math.ceil((k + 1) / w), i, math.floor(k / w))
            for i, (k, w) in enumerate(zip(block_counts, shares))
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        yield source, block_counts[source], release, deadline, slot
        block_counts[source] += 1


def assert_fair_schedule(schedule):
    """Assert that slots are contiguous and within their windows, and that each source's lag stays under one block."""
    scheduled_df = schedule.dropna(subset="slot")
    blocks = sorted(
        set(
            to_tuples(
                scheduled_df.select("slot", "release", "deadline", "source", "share")
            )
        )
    )
    shares = {source: share for *_, source, share in blocks}
    block_counts = Counter()
    assert [block[0] for block in blocks] == list(range(len(blocks)))
    for slot, release, deadline, source, _ in blocks:
        block_counts[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(block_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )
    return block_counts


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=7), st.integers(0, 150))
def test_any_slot_range_matches_full_simulation(weights, start):
    assignments = list(earliest_deadline_first(weights, start, start + 30))
    assert assignments == list(simulate_schedule(weights, start + 30))[start:]
    assert all(
        release <= slot < deadline for _, _, release, deadline, slot in assignments
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 4)), min_size=1, max_size=5),
    st.integers(0, 150),
    st.sampled_from([1, 10**18]),
)
def test_grouped_sources_get_same_slots_as_when_scheduled_individually(
    streams, start, scale
):
    weights = [weight * scale for weight, _ in streams]
    member_counts = [count for _, count in streams]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pfair, "_SLOTS_PER_ARRAY", 7)
        assignments = list(
            earliest_deadline_first(weights, start, start + 30, member_counts)
        )
    ungrouped = [
        (
            sum(member_counts[:i]) + block % member_counts[i],
            block // member_counts[i],
            *times,
        )
        for i, block, *times in assignments
    ]
    assert (
        ungrouped
        == list(
            simulate_schedule(
                [weight for weight, count in streams for _ in range(count)], start + 30
            )
        )[start:]
    )


def test_mix_follows_target_weights_until_a_source_is_exhausted(
    either_spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_SLOTS_PER_TASK", 17)
    docs = make_corpus(
        either_spark, {"web": 400, "books": 30, "code": 100, "unwanted": 5}
    )
    schedule = MixSpec(
        {"web": 0.5, "books": 0.3, "code": 0.2, "absent": 1}, block_size=2
    ).schedule(docs)
    assert assert_fair_schedule(schedule) == {"web": 26, "books": 15, "code": 10}
    counts = schedule.groupBy("source").agg({"slot": "count"})
    assert schedule.count() == 535
    assert_rows_equal(
        counts, [("web", 52), ("books", 30), ("code", 20), ("unwanted", 0)]
    )


def test_interleave_orders_rows_by_slot_regardless_of_partitioning(spark):
    mix = MixSpec(levelled_weights)
    source_counts = {"big": 200, "b": 40, "c": 40, "tiny": 1}
    slots = dict(
        to_tuples(
            mix.schedule(make_corpus(spark, source_counts)).select("doc_id", "slot")
        )
    )
    mixed = mix.interleave(make_corpus(spark, source_counts, partitions=1)).collect()
    assert [slots[row.doc_id] for row in mixed] == sorted(
        slot for slot in slots.values() if slot is not None
    )
    # The weight of "big" is capped at 38 blocks; it gets two more before a small source first fails to fill a slot.
    assert Counter(row.source for row in mixed) == source_counts | {"big": 160}


def test_supports_weighting_by_token_count(spark):
    rows = [
        (n, "", "long", 100) if n < 30 else (n, "", "short", 10) for n in range(630)
    ] + [(-1, "", "none", None)]
    docs = table(spark, rows, f"{SCHEMA}, tokens long")
    mixed = MixSpec({"long": 1, "short": 1}, block_size=200, size="tokens").interleave(
        docs
    )
    assert_rows_equal(
        mixed.groupBy("source").sum("tokens"), [("long", 3000), ("short", 3000)]
    )


def test_preserves_edge_case_rows_and_null_sources(spark):
    rows = (
        [(n, text, f"s{n % 4}") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, None, None)] * 9
        + [(1, "", "s1")]
    )
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMA), "slot", "size", "stream"
    )
    assert_rows_equal(MixSpec().interleave(docs), to_tuples(docs))
    assert_conflicting_columns_preserved(MixSpec().schedule(docs))


def test_long_tail_of_sources_is_fully_scheduled(spark):
    schedule = MixSpec(levelled_weights).schedule(
        make_corpus(spark, {f"site {n}": 5 for n in range(12_000)})
    )
    windows = schedule.groupBy("share", "block", "release", "deadline").agg(
        {"slot": "count"}
    )
    assert_rows_equal(
        windows,
        [(1 / 12_000, 0, 0, 12_000, 48_000), (1 / 12_000, 1, 12_000, 24_000, 12_000)],
    )
    assert sorted(
        slot for _, slot in to_tuples(schedule.select("source", "slot").distinct())
    ) == list(range(24_000))


def test_tiny_sources_get_individual_shares(spark):
    rows = [(n, "", "a" if n < 4 else "b", 10**6) for n in range(8)] + [
        (n, "", f"speck {n}", 1) for n in (8, 9)
    ]
    docs = table(spark, rows, f"{SCHEMA}, tokens long")
    schedule = MixSpec(levelled_weights, block_size=10**6, size="tokens").schedule(docs)
    assert assert_fair_schedule(schedule) == {
        "a": 4,
        "b": 4,
        "speck 8": 1,
        "speck 9": 1,
    }
    expected_shares = [
        ("a", 3 / 8),
        ("b", 3 / 8),
        ("speck 8", 1 / 8),
        ("speck 9", 1 / 8),
    ]
    assert_rows_equal(schedule.select("source", "share").distinct(), expected_shares)


def test_sources_are_pooled_only_with_explicit_weight_map(spark):
    docs = make_corpus(spark, {"a": 4, "b": 3, None: 1})
    assert assert_fair_schedule(
        MixSpec(lambda blocks: blocks, block_size=1).schedule(docs)
    ) == {"a": 4, "b": 3, None: 1}
    pooled = (
        MixSpec({"a": 1, None: 1}, block_size=1).schedule(docs).dropna(subset="slot")
    )
    assert_rows_equal(
        pooled.groupBy("source", "share").count(),
        [("a", 0.5, 4), ("b", 0.5, 3), (None, 0.5, 1)],
    )


def test_empty_input_or_zero_weights_return_no_rows_and_negative_weights_raise(spark):
    assert MixSpec(levelled_weights).schedule(make_corpus(spark, {})).collect() == []
    assert MixSpec({"a": 0}).interleave(make_corpus(spark, {"a": 3})).collect() == []
    with pytest.raises(ValueError, match="Weights"):
        MixSpec({"a": -1}).schedule(make_corpus(spark, {"a": 3}))


def test_source_schedule_is_fair_on_sample_data(spark, sample_dir):
    schedule = source_schedule(spark, sample_dir)
    assert len(assert_fair_schedule(schedule)) == 20
    assert_rows_equal(
        schedule.select("doc_id"),
        to_tuples(read_table(spark, sample_dir, "documents").select("doc_id")),
    )
