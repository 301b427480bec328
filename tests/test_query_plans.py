"""Test the physical plan properties that determine a job's cost on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, to_tuples
from tillstream.layouts import V1, V2
from tillstream.operators import reports
from tillstream.operators.skew import lookup_join
from tillstream.operators.versions import get_current_orders
from tillstream.plans import clients, products, quality
from tillstream.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    session_settings,
)
from tillstream.sources.feeds import read_orders, stream_orders
from tillstream.streaming.boards import ProductLeaderboard
from tillstream.streaming.job import wait_for_all
from tillstream.streaming.reports import LiveReport


@pytest.fixture
def plan_of(capsys):
    def get_plan(df_or_query):
        capsys.readouterr()
        df_or_query.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def orders(spark, sample_dir):
    return read_orders(spark, sample_dir, V2)


@pytest.fixture
def streaming_plan_of(spark, sample_dir, plan_of):
    def get_plan(job):
        with job.running(stream_orders(spark, sample_dir, V2)) as queries:
            wait_for_all(queries)
            return plan_of(queries[0])

    return get_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_high_value_feed_prunes_columns_and_does_not_shuffle(spark, streaming_plan_of):
    plan = streaming_plan_of(LiveReport(spark, reports.HIGH_VALUE_ORDERS, V2))
    assert (
        "struct<order_id:bigint,client_id:string,product_name:string,total_amount:double,status:string>"
        in plan
    )
    assert count_shuffles(plan) == 0


def test_streaming_aggregate_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, streaming_plan_of
):
    plan = streaming_plan_of(LiveReport(spark, reports.SALES_BY_CLIENT, V2))
    assert (
        "ReadSchema: struct<order_id:bigint,client_id:string,total_amount:double>"
        in plan
    )
    assert count_shuffles(plan) == 1
    assert plan.rindex("partial_sum") > plan.index("Exchange")


def test_leaderboard_takes_top_n_without_global_sort(spark, streaming_plan_of):
    plan = streaming_plan_of(ProductLeaderboard(spark, V2))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_analysis_pushes_down_filters_and_prunes_columns(spark, orders, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = plan_of(products.growth_by_month(orders))
    assert "IsNotNull(product_id)" in plan and "LessThanOrEqual(total_amount" in plan
    assert (
        "ReadSchema: struct<product_id:string,total_amount:double,order_date:string>"
        in plan
    )
    assert count_shuffles(plan) == 2


def test_current_orders_use_one_shuffle_and_no_window(orders, plan_of):
    plan = plan_of(get_current_orders(orders, V2))
    assert "Window" not in plan and count_shuffles(plan) == 1


def test_skewed_order_id_is_partitioned_by_version_without_changing_current_orders(
    spark, orders, plan_of
):
    skewed_df = orders.withColumn(
        "order_id", when(col("line_no") % 3 == 0, 7).otherwise(col("order_id"))
    )
    with session_settings(spark, {HOT_KEY_ROWS: 1000}):
        current_df = get_current_orders(skewed_df, V2)
    assert re.search(
        r"Exchange hashpartitioning\(order_id#\w+, client_id", plan_of(current_df)
    )
    assert_rows_equal(current_df, to_tuples(get_current_orders(skewed_df, V2)))


def test_compare_feeds_joins_without_extra_shuffle(spark, sample_dir, orders, plan_of):
    assert (
        count_shuffles(
            plan_of(quality.compare_feeds(read_orders(spark, sample_dir, V1), orders))
        )
        == 2
    )


def test_top_buyers_apply_partial_window_group_limit(orders, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(products.get_top_buyers(orders))
    )


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, BROADCAST_ROWS])
def test_lookup_join_broadcasts_only_when_measured_size_is_within_limit(
    spark, plan_of, limit
):
    def get_join_plan():
        return plan_of(lookup_join(spark.range(100), spark.range(50), ["id"]))

    assert "BroadcastHashJoin" in get_join_plan()
    with session_settings(spark, {limit: 49}):
        assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize(
    "analysis",
    [
        clients.retention,
        products.abc_classes,
        products.growth_by_month,
        products.monthly_best_sellers,
        products.price_periods,
        quality.price_slips,
        quality.reused_order_ids,
    ],
)
def test_analyses_avoid_python_udfs_and_cross_joins(orders, plan_of, analysis):
    assert not re.search(
        "Python|InPandas|CartesianProduct|NestedLoop", plan_of(analysis(orders))
    )
