"""Scalability tests on synthetic data: shuffle volume and per-task memory must stay small as the feeds grow."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    element_at,
    floor,
    lit,
    nullif,
    spark_partition_id,
    sqrt,
)

from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.feeds import make_order, write_data_dir
from tillstream.catalog import JOBS
from tillstream.definitions import load_sql_definitions
from tillstream.layouts import V2
from tillstream.operators import skew
from tillstream.operators.ranks import compute_distribution
from tillstream.operators.versions import get_order_versions
from tillstream.session import BROADCAST_ROWS, HOT_KEY_ROWS, TASK_ROWS, session_settings
from tillstream.sources.feeds import read_orders


@pytest.fixture
def feeds_dir(tmp_path):
    old_orders = [
        make_order(order_id, "2023-03-01", client_id=f"K{order_id}", status="Pending")
        for order_id in range(60)
    ]
    new_orders = [
        make_order(order_id, "2024-08-01", client_id=f"K{order_id}")
        for order_id in range(40, 80)
    ]
    redelivered = [
        make_order(
            50, "2024-09-01", client_id="K50", status="Pending", order_date="2023-03-01"
        )
    ]
    return write_data_dir(
        tmp_path / "data",
        old_orders[::2] + new_orders[::2] + redelivered,
        old_orders[10:] + new_orders + redelivered,
    )


@pytest.fixture
def plans_of(spark, feeds_dir, monkeypatch, capsys):
    """Provide a function that runs a job, checks it against its SQL, and returns the plans of its writes and result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)

    def capture_and_write(writer, *args, **kwargs):
        capture_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def run_job(job_name, settings=None):
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
        with session_settings(spark, settings or {}):
            result_df = JOBS[job_name](spark, feeds_dir)
            capture_plan(result_df)
            assert_matches_sql(result_df, feeds_dir, load_sql_definitions()[job_name])
        return plans

    return run_job


def find_scans(plans):
    """Yield each scan node together with its downstream operators, nearest first."""
    ancestors = []
    for line in "\n".join(plans).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < depth]
        if re.match("(File)?Scan ", node):
            yield node, "\n".join(ancestor for _, ancestor in reversed(ancestors))
        ancestors.append((depth, node))


def count_unfiltered_shuffles(plans, column):
    """Count the scans of a column that reach a hash or range shuffle without passing through a Bloom filter."""
    shuffle_or_filter_pattern = r"\bExchange (hash|range)|LeftSemi.*_bits#"
    matches = [
        re.search(shuffle_or_filter_pattern, downstream)
        for scan, downstream in find_scans(plans)
        if f"{column}#" in scan
    ]
    return sum(1 for match in matches if match and match[1])


def test_mart_shuffles_full_order_rows_once_per_load(plans_of):
    assert (
        count_unfiltered_shuffles(
            plans_of("build_sales_mart", {BROADCAST_ROWS: 10}), "unit_price"
        )
        == 2
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words):
    df = spark.range(2000).select(nullif("id", lit(0)).alias("key"))
    lookup_df = df.filter("key is null or key % 20 = 0")
    with session_settings(spark, {BROADCAST_ROWS: words}):
        candidates_df, unmatched_df = skew.split_by_bloom_filter(df, lookup_df, ["key"])
    assert_rows_equal(candidates_df.union(unmatched_df), to_tuples(df))
    assert lookup_df.exceptAll(candidates_df).isEmpty()
    assert words == 1 or candidates_df.count() < 110


@pytest.mark.parametrize("size", [400_000, 1_600_000])
def test_repartition_by_key_bounds_partition_size_as_input_grows(spark, size):
    with session_settings(spark, {TASK_ROWS: 20_000}):
        regular_df, hot_df = skew.repartition_by_key(spark.range(size), ["id"])
    partition_sizes = [
        count
        for _, count in to_tuples(regular_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        hot_df is None
        and sum(partition_sizes) == size
        and max(partition_sizes) < 25_000
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcasting_most_frequent_keys_preserves_join_result(spark, how):
    df = spark.range(400).select("id", nullif(floor(sqrt("id")), lit(19)).alias("key"))
    lookup_df = (
        df.filter("key is null or key % 3 > 0")
        .groupBy("key")
        .agg(F.min("id").alias("first"))
    )
    with session_settings(spark, {BROADCAST_ROWS: 5}):
        partial_broadcast_df = skew.lookup_join(
            df, lookup_df, ["key"], how, repeating=True
        )
    assert_rows_equal(
        partial_broadcast_df, to_tuples(skew.lookup_join(df, lookup_df, ["key"], how))
    )


def test_erasure_shuffles_only_bloom_filtered_orders_when_clients_exceed_broadcast_limit(
    plans_of,
):
    assert (
        count_unfiltered_shuffles(
            plans_of("erase_inactive_clients", {BROADCAST_ROWS: 10}), "unit_price"
        )
        == 0
    )


def find_unbounded_sorts(plans):
    """Return the order scans that reach a sort without first being repartitioned by row count."""
    sort_or_repartition_pattern = r"\b(Sort) \[|REPARTITION_BY_NUM"
    matches = [
        (scan, re.search(sort_or_repartition_pattern, downstream))
        for scan, downstream in find_scans(plans)
        if "order_id#" in scan
    ]
    return [scan for scan, match in matches if match and match[1]]


SMALL_TASK_CONF = {TASK_ROWS: 8, HOT_KEY_ROWS: 100}


@pytest.mark.parametrize("name", ["current_orders_upsert", "net_sales_by_product"])
def test_upsert_sorts_orders_in_bounded_partitions(plans_of, name):
    assert find_unbounded_sorts(plans_of(name, SMALL_TASK_CONF)) == []


def test_corrections_sort_orders_in_bounded_partitions(plans_of):
    assert find_unbounded_sorts(plans_of("order_corrections", SMALL_TASK_CONF)) == []


def test_status_history_sorts_orders_in_bounded_partitions(plans_of):
    assert find_unbounded_sorts(plans_of("order_status_history", SMALL_TASK_CONF)) == []


# More shuffle partitions than the data needs. Spark coalesces them unless the shuffle has an explicit partition count.
EXTRA_PARTITIONS_CONF = SMALL_TASK_CONF | {"spark.sql.shuffle.partitions": 200}


@pytest.mark.parametrize("in_ranges", [False, True])
def test_repartition_by_key_output_is_not_coalesced_beyond_size_limit(spark, in_ranges):
    with session_settings(spark, EXTRA_PARTITIONS_CONF | {TASK_ROWS: 2_000}):
        regular_df, hot_df = skew.repartition_by_key(
            spark.range(40_000), ["id"], in_ranges
        )
        partition_sizes = [
            count
            for _, count in to_tuples(regular_df.groupBy(spark_partition_id()).count())
        ]
    assert (
        hot_df is None
        and sum(partition_sizes) == 40_000
        and max(partition_sizes) < 3_000
    )


def test_status_history_sorts_stay_bounded_with_extra_shuffle_partitions(plans_of):
    assert (
        find_unbounded_sorts(plans_of("order_status_history", EXTRA_PARTITIONS_CONF))
        == []
    )


def test_revenue_buckets_sort_orders_in_bounded_partitions(plans_of):
    assert find_unbounded_sorts(plans_of("gross_to_net_sales", SMALL_TASK_CONF)) == []


def test_backlog_sorts_orders_in_bounded_partitions(plans_of):
    assert find_unbounded_sorts(plans_of("pending_backlog", SMALL_TASK_CONF)) == []


def test_backlog_sorts_full_order_rows_only_once(plans_of):
    plans = plans_of("pending_backlog", EXTRA_PARTITIONS_CONF)
    assert [
        downstream.count("Sort [")
        for scan, downstream in find_scans(plans)
        if "unit_price#" in scan
    ] == [1]
    assert find_unbounded_sorts(plans) == []


def test_order_versions_deduplicate_signed_zero_nan_and_null_prices_to_first_arrival(
    spark, tmp_path
):
    prices = [-0.0, 0.0, float("nan"), -float("nan"), None, None, 1.5]
    rows = [
        make_order(1, f"2024-03-0{day}", order_date="2024-03-01", total_amount=1.0)
        for day in range(7, 0, -1)
    ]
    orders_df = read_orders(spark, write_data_dir(tmp_path / "data", [], rows), V2)
    priced_df = orders_df.withColumn(
        "unit_price", element_at(lit(prices), dayofmonth("landed_at"))
    )
    versions_df = get_order_versions(priced_df, V2).select(
        dayofmonth("arrival.landed_at"), col("unit_price").cast("string")
    )
    assert_rows_equal(versions_df, [(1, "0.0"), (3, "NaN"), (5, None), (7, "1.5")])


def test_status_transitions_sort_orders_in_bounded_partitions(plans_of):
    assert find_unbounded_sorts(plans_of("status_transitions", SMALL_TASK_CONF)) == []


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_compute_distribution_bounds_partition_size_as_distinct_values_grow(
    spark, size
):
    transitions_df = spark.range(size).select(
        lit("pending").alias("from_status"), col("id").alias("hours")
    )
    with session_settings(spark, {TASK_ROWS: 2_000, HOT_KEY_ROWS: 1_000}):
        ranked_df = compute_distribution(transitions_df, ["from_status"], "hours")
        rows = to_tuples(
            ranked_df.select("hours", "below", "total", spark_partition_id())
        )
    assert sorted(row[:3] for row in rows) == [
        (hours, hours, size) for hours in range(size)
    ]
    assert max(Counter(row[3] for row in rows).values()) < 3_000


def test_partitioned_write_of_validated_orders_avoids_sort(
    spark, feeds_dir, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        table_ddl = (
            f"({writer._df.schema.toDDL()}) USING parquet PARTITIONED BY (outcome)"
        )
        spark.sql(f"CREATE TABLE outcomes {table_ddl} LOCATION '{tmp_path}/outcomes'")
        writer._df.createTempView("checked")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO outcomes TABLE checked").first().plan
        )
        spark.catalog.dropTempView("checked")
        spark.sql("DROP TABLE outcomes")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job_name = "order_rule_violations"
    assert_matches_sql(
        JOBS[job_name](spark, feeds_dir), feeds_dir, load_sql_definitions()[job_name]
    )
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort [" not in plans[0]
