"""Test the distributed operators against brute-force results, with both the default and the skew-handling plans."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal, to_tuples
from tests.feeds import make_arrow_table, utc_timestamp
from tillstream.operators.components import find_connected_components
from tillstream.operators.itemsets import find_frequent_itemsets
from tillstream.operators.ranks import compute_distribution, percentile, with_rank
from tillstream.operators.running import (
    last_preceding,
    next_value,
    running,
    sum_preceding,
    group_sum,
)
from tillstream.operators.skew import lookup_join
from tillstream.operators.time_joins import as_of_join, left_join_within


def make_df(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table((dict(zip(schema.names, row)) for row in rows), schema), schema
    )


def generate_skewed_keys(rng, count):
    return [rng.choice(["hot", None, f"k{rng.randrange(30)}"]) for _ in range(count)]


def max_partition_share(df):
    sizes = [
        size
        for _, size in to_tuples(
            df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_brute_force(either_spark, keys):
    rng = random.Random(1)
    rows = [
        (key, step, rng.randrange(-5, 9), f"m{step}" if rng.random() < 0.02 else None)
        for step, key in enumerate(generate_skewed_keys(rng, 400))
    ]
    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[0] == row[0]]
        earlier, later = [r for r in group if r[1] < row[1]], [
            r for r in group if r[1] > row[1]
        ]
        last_mark = next((r[3] for r in reversed(earlier) if r[3]), None)
        following = later[0][2] if later else None
        expected.append(
            (
                *row,
                sum(r[2] for r in earlier),
                sum(r[2] for r in group),
                last_mark,
                following,
            )
        )

    rng.shuffle(rows)
    actual = running(
        make_df(either_spark, rows, "key string, step int, amount int, mark string"),
        keys,
        ["step"],
        before=sum_preceding("amount"),
        total=group_sum("amount"),
        last_mark=last_preceding("mark"),
        following=next_value("amount"),
    )
    assert_rows_equal(actual, expected)


def test_hot_key_is_spread_across_partitions(strained_spark):
    skewed_df = strained_spark.range(8000).withColumn(
        "key", when(col("id") >= 0, "hot")
    )
    running_sum_df = running(skewed_df, ["key"], ["id"], before=sum_preceding("id"))
    assert max_partition_share(running_sum_df.filter("before >= 0")) < 0.3
    lookup_df = make_df(strained_spark, [("hot", 1)], "key string, found int")
    assert (
        max_partition_share(
            lookup_join(skewed_df.repartition(8, "id"), lookup_df, ["key"])
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_null_safe(either_spark, how):
    rows = list(
        enumerate(
            generate_skewed_keys(random.Random(2), 200) + ["hot but unknown"] * 50
        )
    )
    lookup = {"hot": 1, None: 2, "k1": 3, "k2": 4, "unused": 5}
    expected = {
        "inner": [(n, key, lookup[key]) for n, key in rows if key in lookup],
        "left": [(n, key, lookup.get(key)) for n, key in rows],
        "semi": [(n, key) for n, key in rows if key in lookup],
        "anti": [(n, key) for n, key in rows if key not in lookup],
    }
    left_df = make_df(either_spark, rows, "n int, key string")
    right_df = make_df(either_spark, lookup.items(), "key string, value int")
    assert_rows_equal(lookup_join(left_df, right_df, ["key"], how), expected[how])


def test_ranks_and_percentiles_are_exact(either_spark):
    rng = random.Random(3)
    rows = [(key, rng.randrange(60)) for key in generate_skewed_keys(rng, 400)]
    groups = {
        key: sorted(value for other, value in rows if other == key) for key, _ in rows
    }
    df = make_df(either_spark, rows, "key string, value int")

    expected_ranks = [
        (key, value, 1 + sum(other > value for other in groups[key]))
        for key, value in rows
    ]
    assert_rows_equal(with_rank(df, ["key"], "value", "rank"), expected_ranks)
    percents = (1, 50, 95, 100)
    actual = (
        compute_distribution(df, ["key"], "value")
        .groupBy("key")
        .agg(*[percentile("value", p) for p in percents])
    )
    assert_rows_equal(
        actual,
        [
            (key, *[g[-(-len(g) * p // 100) - 1] for p in percents])
            for key, g in groups.items()
        ],
    )


def test_as_of_join_uses_latest_value_at_or_before_row_time(either_spark):
    rng = random.Random(4)
    facts = [
        (key, rng.randrange(50), n, rng.choice([None, f"v{n}"]))
        for n, key in enumerate(generate_skewed_keys(rng, 150))
    ]
    rows = [(key, rng.randrange(50)) for key in generate_skewed_keys(rng, 150)]

    def get_value_as_of(key, time):
        return max(
            (f[1:] for f in facts if key and f[0] == key and f[1] <= time and f[3]),
            default=[None],
        )[-1]

    actual = as_of_join(
        make_df(either_spark, rows, "key string, time int"),
        make_df(either_spark, facts, "key string, time int, n int, value string"),
        "key",
        "time",
        "value",
        tie_break=["n"],
    )
    assert_rows_equal(actual, [(*row, get_value_as_of(*row)) for row in rows])


def test_left_join_within_returns_each_matching_pair_once(either_spark):
    rng = random.Random(5)
    tolerance = timedelta(hours=2)

    def make_events(keys):
        return [
            (key, n, utc_timestamp("1969-12-31") + timedelta(hours=rng.randrange(40)))
            for n, key in enumerate(keys)
        ]

    left = make_events(generate_skewed_keys(rng, 300) + ["only left"] * 90)
    right = [
        event
        for event in make_events(generate_skewed_keys(rng, 300))
        if not 5 <= event[2].hour <= 11
    ]
    expected = [
        (*row, *match)
        for row in left
        for match in [
            r[1:]
            for r in right
            if row[0] and r[0] == row[0] and abs(r[2] - row[2]) <= tolerance
        ]
        or [(None, None)]
    ]
    actual = left_join_within(
        make_df(either_spark, left, "key string, a int, a_at timestamp"),
        make_df(either_spark, right, "key string, b int, b_at timestamp"),
        "key",
        "a_at",
        "b_at",
        tolerance,
    )
    assert_rows_equal(actual, expected)


def test_left_join_within_avoids_cross_product_for_bursts_just_outside_tolerance(spark):
    def make_burst_df(name, timestamp):
        return (
            spark.range(300_000)
            .select(lit(1), "id", lit(utc_timestamp(timestamp)))
            .toDF("key", name, f"{name}_at")
        )

    joined_df = left_join_within(
        make_burst_df("a", "2024-03-02"),
        make_burst_df("b", "2024-03-05"),
        "key",
        "a_at",
        "b_at",
        timedelta(2),
    )
    assert_rows_equal(joined_df.agg(F.count("a"), F.count("b")), [(300_000, 0)])


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(6).sample(range(1000, 1100), 100)
    component_edges = [
        list(itertools.pairwise(range(64))),
        list(itertools.pairwise(shuffled_nodes)),
        [(2999, leaf) for leaf in range(2000, 2300)],
        [(3000, 3001), (3001, 3002), (3002, 3000), (3001, 3000), (3002, 3002)],
    ]
    components = [
        sorted({node for edge in edges for node in edge}) for edges in component_edges
    ]
    actual = find_connected_components(
        make_df(spark, itertools.chain(*component_edges), "one int, other int")
    )
    assert_rows_equal(
        actual,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_frequent_itemsets_match_brute_force(either_spark):
    rng = random.Random(7)
    items = [f"p{n:02}" for n in range(25)]
    baskets = [
        sorted(set(rng.choices(items, range(25, 0, -1), k=rng.choice([2, 3, 4, 4]))))
        for _ in range(150)
    ]
    baskets += [sorted(rng.sample(items[:18], 9)) for _ in range(8)] + [
        items,
        items[20:24],
        items[20:24],
    ]

    itemset_dfs = find_frequent_itemsets(
        make_df(either_spark, zip(baskets), "items array<string>"),
        min_count=3,
        max_size=4,
    )
    for size, itemsets_df in enumerate(itemset_dfs, start=2):
        counts = Counter(
            subset
            for basket in baskets
            for subset in itertools.combinations(basket, size)
        )
        expected = [
            (list(subset), count) for subset, count in counts.items() if count >= 3
        ]
        assert expected
        assert_rows_equal(itemsets_df, expected)


def test_frequent_itemsets_count_large_basket_without_enumerating_its_pairs(spark):
    items = [f"p{n:05}" for n in range(60_000)]
    pairs = [items[start : start + 2] for start in range(0, len(items), 2)]
    (pairs_df,) = find_frequent_itemsets(
        make_df(spark, zip([items, *pairs, *pairs]), "items array<string>"),
        3,
        max_size=2,
    )
    assert_rows_equal(pairs_df, [(pair, 3) for pair in pairs])
