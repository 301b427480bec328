"""Tests for the ML jobs: accuracy on held-out months of the sample, data leakage, and edge-case input."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal, run_duckdb_sql, to_tuples
from tests.feeds import utc_timestamp, make_order, make_orders_df, write_data_dir
from tillstream.layouts import V2
from tillstream.models import cancellations
from tillstream.models.demand import (
    estimate_price_elasticities,
    product_demand_forecast,
    forecast_weekly_demand,
)
from tillstream.models.history import with_day_weights
from tillstream.models.loyalty import client_return_prediction, predict_repeat_purchases
from tillstream.models.recommendations import (
    product_recommendations,
    recommend_products,
)
from tillstream.models.segments import (
    client_segments,
    segment_clients,
    with_log_activity,
)
from tillstream.operators.selection import select_non_null
from tillstream.sources.feeds import read_orders

CUTOFF_DATE = date(2024, 10, 1)

DATED_ORDERS_SQL = """(
    SELECT *, try_cast(order_date AS DATE) AS day FROM orders_v2 WHERE day::VARCHAR = order_date
)"""

parametrize_feeds = pytest.mark.parametrize(
    "feeds", ["sample_dir", "lopsided_dir", "awkward_dir"]
)


@pytest.fixture(scope="module")
def lopsided_dir(sample_dir, tmp_path_factory) -> str:
    """Write a skewed copy of the sample: a third of the rows share one product, another third one recent order date."""
    rows = run_duckdb_sql(
        sample_dir, "FROM orders_v2 ORDER BY md5(file_name || line_no)"
    ).to_pylist()
    overrides = itertools.cycle(
        [{"product_id": "everywhere"}, {"order_date": "2024-09-18"}, {}]
    )
    skewed_rows = [row | override for row, override in zip(rows, overrides)]
    return write_data_dir(tmp_path_factory.mktemp("lopsided"), orders_v2=skewed_rows)


@pytest.fixture(scope="module")
def grown_dir(sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample with eight times the clients and orders, starting five weeks before the forecast cutoff."""
    scale_up_sql = """
        SELECT orders_v2.* REPLACE (client_id || repeat('+', copy) AS client_id)
        FROM orders_v2, range(8) AS copies(copy)
        WHERE copy = 0 OR order_date BETWEEN '2024-09-02' AND '2024-12-31'
    """
    return write_data_dir(
        tmp_path_factory.mktemp("grown"),
        orders_v2=run_duckdb_sql(sample_dir, scale_up_sql).to_pylist(),
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@parametrize_feeds
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, request, feeds, root
):
    data_dir = request.getfixturevalue(feeds)
    segments_df = client_segments(spark, data_dir, root)
    activity_sql = f"""
        SELECT client_id, DATE '2025-01-01' - max(day), count(DISTINCT day), sum(total_amount) FROM {DATED_ORDERS_SQL}
        WHERE client_id IS NOT NULL AND isfinite(total_amount) AND total_amount > 0 AND day < '2025-01-01' GROUP BY 1
    """
    assert_rows_equal(
        segments_df.drop("segment"), to_tuples(run_duckdb_sql(data_dir, activity_sql))
    )
    rescored_df = PipelineModel.load(f"{root}/model").transform(
        with_log_activity(segments_df.drop("segment"))
    )
    assert_rows_equal(rescored_df.select(*segments_df.columns), to_tuples(segments_df))

    clients = segments_df.toPandas()
    log_features = np.log(clients[["recency_days", "order_days", "total_spent"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(clients.segment).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == clients.segment).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(clients.segment) <= compute_inertia(
        pd.qcut(clients.total_spent.rank(method="first"), 5, labels=False)
    )


@pytest.mark.parametrize("clients", [1, 8])
def test_identical_clients_share_a_segment(spark, root, clients):
    orders_df = make_orders_df(
        spark, [make_order(client_id=f"K{n}") for n in range(clients)]
    )
    assert_rows_equal(
        segment_clients(orders_df, root).groupBy("segment").count(), [(0, clients)]
    )


@parametrize_feeds
def test_cancellation_risk_beats_amount_baseline_without_data_leakage(
    spark, request, feeds, root
):
    data_dir = request.getfixturevalue(feeds)
    risks_df = cancellations.cancellation_risk(spark, data_dir, root)
    ground_truth_sql = """
        SELECT order_id, coalesce(bool_or(lower(trim(status)) = 'cancelled'), false) AS cancelled,
            first(if(isfinite(total_amount), total_amount, 0) ORDER BY landed_at, file_name, line_no) AS amount
        FROM orders_v2 WHERE order_id IS NOT NULL GROUP BY 1 HAVING min(landed_at) >= '2024-10-01'
    """
    ground_truth = run_duckdb_sql(data_dir, ground_truth_sql)
    assert_rows_equal(
        risks_df.drop("risk"), to_tuples(ground_truth.drop_columns("amount"))
    )
    scored = risks_df.toPandas().merge(ground_truth.to_pandas())
    assert scored.risk.between(0, 1).all()

    if feeds != "awkward_dir":
        assert roc_auc(scored.cancelled, scored.risk) > roc_auc(
            scored.cancelled, scored.amount
        )
        assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.05)
    else:
        orders_df = read_orders(spark, data_dir, V2)
        cutoff = utc_timestamp("2024-10-01")
        cancellations.train(
            cancellations.get_initial_orders(
                orders_df.where(col("landed_at") < cutoff)
            ),
            cutoff,
            f"{root}/past",
        )
        holdout_df = cancellations.get_initial_orders(
            orders_df.withColumn("status", lit(""))
        ).where(col("landed_at") >= cutoff)
        leak_free_df = cancellations.score(holdout_df, f"{root}/past").select(
            "order_id", "risk"
        )
        assert_rows_equal(leak_free_df, to_tuples(risks_df.select("order_id", "risk")))


@pytest.mark.parametrize(
    "feeds", ["sample_dir", "lopsided_dir", "grown_dir", "awkward_dir"]
)
def test_return_prediction_is_on_par_with_recency_baseline_without_data_leakage(
    spark, request, feeds, root
):
    data_dir = request.getfixturevalue(feeds)
    predictions_df = client_return_prediction(spark, data_dir, root)
    ground_truth_sql = f"""
        SELECT client_id, DATE '{CUTOFF_DATE}' - max(day) FILTER (day < '{CUTOFF_DATE}') AS recency,
            bool_or(day - DATE '{CUTOFF_DATE}' BETWEEN 0 AND 89)
        FROM {DATED_ORDERS_SQL} WHERE client_id IS NOT NULL GROUP BY 1 HAVING recency IS NOT NULL
    """
    assert_rows_equal(
        predictions_df.drop("return_probability"),
        to_tuples(run_duckdb_sql(data_dir, ground_truth_sql)),
    )
    scored = predictions_df.toPandas()
    assert scored.return_probability.between(0, 1).all()

    if feeds != "awkward_dir":
        baseline_auc = roc_auc(scored.did_return, -scored.recency_days)
        assert (
            roc_auc(scored.did_return, scored.return_probability) >= baseline_auc - 0.03
        )
        assert scored.return_probability.mean() == pytest.approx(
            scored.did_return.mean(), abs=0.1
        )
    else:
        history_df = read_orders(spark, data_dir, V2).where(
            col("order_date") < str(CUTOFF_DATE)
        )
        leak_free_df = predict_repeat_purchases(
            history_df, CUTOFF_DATE, timedelta(days=90), f"{root}/past"
        )
        assert_rows_equal(
            leak_free_df.drop("did_return"),
            to_tuples(predictions_df.drop("did_return")),
        )


@pytest.mark.parametrize("cut_off", [date(2024, 10, 7), date(2024, 6, 3)])
@pytest.mark.parametrize("feeds", ["sample_dir", "lopsided_dir", "grown_dir"])
def test_forecast_beats_naive_last_week_baseline(spark, request, feeds, cut_off):
    data_dir = request.getfixturevalue(feeds)
    forecast_df = product_demand_forecast(spark, data_dir, cut_off)
    sales_sql = f"SELECT product_id, day, quantity FROM {DATED_ORDERS_SQL} WHERE product_id IS NOT NULL AND quantity > 0"
    weekly_units = Counter()
    for product, day, quantity in to_tuples(run_duckdb_sql(data_dir, sales_sql)):
        weekly_units[product, (day - cut_off).days // 7] += quantity
    products = {product for product, week in weekly_units if week < 0}
    actuals = [
        (p, cut_off + timedelta(weeks=week), weekly_units[p, week])
        for p in products
        for week in range(4)
    ]
    assert_rows_equal(forecast_df.drop("forecast_units"), actuals)

    forecasts = forecast_df.toPandas()
    assert (forecasts.forecast_units >= 0).all()
    assert (forecasts.forecast_units - forecasts.actual_units).abs().sum() < sum(
        abs(weekly_units[p, -1] - n) for p, _, n in actuals
    )
    assert forecasts.forecast_units.sum() == pytest.approx(
        forecasts.actual_units.sum(), rel=0.25
    )


def test_forecast_extends_steady_demand_and_ignores_post_cutoff_orders(spark):
    monday = date(2024, 10, 7)
    steady_orders = [
        make_order(quantity=6, order_date=str(monday - timedelta(weeks=week)))
        for week in range(1, 30)
    ]
    edge_case_orders = [
        make_order(quantity=999, order_date=str(monday)),
        make_order(product_id="new", order_date=str(monday)),
        make_order(product_id="ancient", order_date="1970-01-01"),
    ]
    forecast_df = forecast_weekly_demand(
        make_orders_df(spark, steady_orders + edge_case_orders), monday, weeks=1
    )
    assert_rows_equal(
        forecast_df, [("X1", monday, 999, 6.0), ("ancient", monday, 0, 0.0)]
    )


def test_day_weights_downweight_isolated_spike_but_not_sustained_growth(spark):
    row_count_by_days_ago = (
        dict.fromkeys(range(1, 11), 16)
        | dict.fromkeys(range(11, 40), 2)
        | {25: 40, 0: 99, 5000: 1}
    )
    rows = [
        make_order(order_date=str(CUTOFF_DATE - timedelta(days_ago)))
        for days_ago, n in row_count_by_days_ago.items()
        for _ in range(n)
    ]
    weighted_df = with_day_weights(
        select_non_null(make_orders_df(spark, rows), "order_day"), CUTOFF_DATE
    )
    assert weighted_df.count() == len(rows)
    assert_rows_equal(
        weighted_df.where("weight != 1").distinct(),
        [(CUTOFF_DATE - timedelta(25), 0.1)],
    )


def test_recurring_bulk_orders_are_forecast_in_full(spark):
    monday = date(2024, 10, 7)
    weekly_orders = [("screw", 1)] * 600 + [("pallet", 5000)]
    days = [str(monday - timedelta(weeks=week)) for week in range(1, 7)]
    rows = [
        make_order(product_id=product_id, quantity=units, order_date=day)
        for day in days
        for product_id, units in weekly_orders
    ]
    forecast_df = forecast_weekly_demand(make_orders_df(spark, rows), monday, weeks=1)
    assert_rows_equal(
        forecast_df.select("product_id", "forecast_units"),
        [("screw", 600.0), ("pallet", 5000.0)],
    )


def test_elasticity_recovers_known_demand_curve(spark):
    curves = {
        "falling": [(2**k, 64 / 4**k) for k in range(4)] * 5,
        "flat": [(3, 1.1 + k) for k in range(20)],
        "one price": [(1 + k, 5.0) for k in range(20)],
        "too few": [(1 + k, 1.0 + k) for k in range(19)],
    }
    rows = [
        make_order(product_id=product_id, quantity=q, unit_price=p)
        for product_id, points in curves.items()
        for q, p in points
    ]
    elasticities_df = estimate_price_elasticities(make_orders_df(spark, rows))
    assert_rows_equal(
        elasticities_df,
        [("falling", 20, -0.5, math.log(8)), ("flat", 20, 0.0, math.log(3))],
    )


@parametrize_feeds
def test_recommendations_exclude_past_purchases_fill_top_k_and_beat_popularity_baseline(
    request, feeds, root
):
    spark = request.getfixturevalue(
        "spark" if feeds != "awkward_dir" else "strained_spark"
    )
    data_dir = request.getfixturevalue(feeds)
    purchases_sql = f"SELECT client_id, product_id, day FROM {DATED_ORDERS_SQL} WHERE client_id IS NOT NULL AND product_id IS NOT NULL"
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recs_by_client = defaultdict(list)
    for client, product, day in to_tuples(run_duckdb_sql(data_dir, purchases_sql)):
        (train_purchases if day < CUTOFF_DATE else holdout_purchases)[client].add(
            product
        )
    product_recommendations(spark, data_dir, root)
    for client, *rec in sorted(
        to_tuples(spark.read.parquet(f"{root}/recommendations"))
    ):
        recs_by_client[client].append(rec)

    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits, baseline_hits = Counter(), Counter()
    assert recs_by_client.keys() <= train_purchases.keys()
    for client, products in train_purchases.items():
        eligible = [
            product for product in products_by_popularity if product not in products
        ]
        recommended = {rec[1] for rec in recs_by_client[client]}
        scores = [rec[2] for rec in recs_by_client[client]]
        assert [rec[0] for rec in recs_by_client[client]] == list(
            range(1, len(recommended) + 1)
        )
        assert len(recommended) == min(5, len(eligible)) and recommended <= set(
            eligible
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits.update(recommended & holdout_purchases[client])
        baseline_hits.update(holdout_purchases[client].intersection(eligible[:5]))
    if feeds != "awkward_dir":
        assert hits.total() > baseline_hits.total()
        # Any recommender gets hits on the product that covers a third of the rows, so measure lift on the others.
        del hits["everywhere"], baseline_hits["everywhere"]
        assert hits.total() > 2 * baseline_hits.total()


def test_client_who_bought_nearly_every_product_is_recommended_the_remainder(spark):
    rows = [make_order(client_id="reseller", product_id=f"X{n}") for n in range(12_000)]
    rows += [make_order(client_id="loner", product_id="Y")]
    recommendations_df = recommend_products(make_orders_df(spark, rows), CUTOFF_DATE)
    assert_rows_equal(
        recommendations_df.groupBy("client_id").count(), [("reseller", 1), ("loner", 5)]
    )
