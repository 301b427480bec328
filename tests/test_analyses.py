"""Unit tests for the batch analyses on small synthetic inputs, with hand-computed ties, nulls and boundary cases."""

from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.feeds import INF, NAN, utc_timestamp, make_order, write_data_dir
from tillstream.catalog import JOBS


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, orders_v2, orders_v1=()):
        return JOBS[job_name](
            spark, write_data_dir(tmp_path / job_name, orders_v1, orders_v2)
        )

    return run_job


def march_date(day):
    return date(2024, 3, day)


def make_march_order(day, order_id=1, **fields):
    return make_order(order_id, str(march_date(day)), **fields)


def test_outage_requires_gap_strictly_above_three_times_typical_interval(run):
    outages_df = run(
        "feed_outages", [make_march_order(day) for day in (1, 2, 3, 4, 7, 11, 11)]
    )
    assert_rows_equal(
        outages_df,
        [(2, utc_timestamp("2024-03-07"), utc_timestamp("2024-03-11"), 96.0, 24.0, 2)],
    )


def test_correction_reports_old_and_new_values_and_amount_delta_once(run):
    corrected_fields = {"quantity": 2, "total_amount": 20.0, "client_id": None}
    rows = [
        make_march_order(1),
        make_march_order(1, status="Pending"),
        make_march_order(1, **corrected_fields),
        make_march_order(1),
    ]
    assert_rows_equal(
        run("order_corrections", rows).drop(
            "order_id", "file_name", "line_no", "corrected_at"
        ),
        [
            ("client_id", "K1", None, None, None, None),
            ("quantity", None, None, 1.0, 2.0, None),
            ("total_amount", None, None, 10.0, 20.0, 10.0),
        ],
    )


def test_backlog_covers_every_landing_day_and_keeps_precision_after_huge_amounts_clear(
    run,
):
    pending_orders = [
        make_march_order(1, n, status="Pending", total_amount=amount)
        for n, amount in enumerate([0.1, None, 1e300, 3e30])
    ]
    backlog_df = run(
        "pending_backlog",
        [
            *pending_orders,
            make_march_order(2, None),
            make_march_order(4, 2),
            make_march_order(5, 3),
            make_march_order(9, 7),
        ],
    )
    assert_rows_equal(
        backlog_df,
        [
            (march_date(1), 4, 4, 1e300),
            (march_date(2), 0, 4, 1e300),
            (march_date(4), -1, 3, 3e30),
            (march_date(5), -1, 2, 0.1),
            (march_date(9), 0, 2, 0.1),
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "monthly_product_growth",
            ["product_id", "product_sales"],
            [("X1", 50.0), ("X2", 1e30)],
        ),
        (
            "product_abc_classes",
            ["product_id", "abc_class"],
            [("X2", "A"), ("X1", "C")],
        ),
        (
            "top_clients_per_product",
            ["client_id", "total_spent"],
            [("K1", 50.0), ("K1", 1e30), ("K2", 10.0)],
        ),
        ("client_rfm_scores", ["total_spent", "m_score"], [(1e30, 3), (10.0, 1)]),
        ("sliding_product_sales", ["product_sales"], [(50.0,), (1e30,)] * 4),
        ("unusual_order_alerts", ["total_amount", "earlier_mean"], [(1e30, 10.0)]),
    ],
)
def test_amount_that_overflows_cents_is_still_included(run, name, columns, expected):
    extreme_orders = [
        make_march_order(2, product_id="X2", total_amount=amount)
        for amount in (1e30, INF, NAN)
    ]
    rows = [
        *[make_march_order(1) for _ in range(5)],
        *extreme_orders,
        make_march_order(2, product_id="X2", client_id="K2"),
    ]
    assert_rows_equal(run(name, rows).select(*columns), expected)


def test_abc_class_ends_when_preceding_cumulative_share_equals_threshold(run):
    amount_by_product = {
        "a": 0.4,
        "b": 0.4,
        "c": 0.15,
        "d": 0.05,
        "refunded": -1.0,
        None: 9.0,
    }
    classes_df = run(
        "product_abc_classes",
        [
            make_march_order(1, product_id=product_id, total_amount=amount)
            for product_id, amount in amount_by_product.items()
        ],
    )
    assert_rows_equal(
        classes_df.select("product_id", "place", "abc_class"),
        zip("abcd", range(1, 5), "AABC"),
    )


def test_top_clients_rank_by_cents_and_break_ties_by_id(run):
    purchases = [("d", 0.1), ("d", 0.2), ("c", 0.3), ("b", 0.304), ("a", 0.295)]
    top_clients_df = run(
        "top_clients_per_product",
        [
            make_march_order(1, client_id=client_id, total_amount=amount)
            for client_id, amount in purchases
        ],
    )
    assert_rows_equal(
        top_clients_df,
        [("X1", rank, client_id, 0.3, 0.25) for rank, client_id in enumerate("abc", 1)],
    )


def test_growth_compares_calendar_months_and_requires_positive_prior_sales(run):
    sales_by_date = {
        "2023-03-31": 5.0,
        "2024-01-01": 0.0,
        "2024-02-29": 4.0,
        "2024-03-01": 10.0,
        "2024-3-1": 99.0,
    }
    growth_df = run(
        "monthly_product_growth",
        [
            make_order(order_date=day, total_amount=amount)
            for day, amount in sales_by_date.items()
        ],
    )
    ratios_df = growth_df.select("product_sales", "month_ratio", "year_ratio")
    assert_rows_equal(
        ratios_df,
        [(5.0, None, None), (0.0, None, None), (4.0, None, None), (10.0, 2.5, 2.0)],
    )


def test_price_history_uses_highest_modal_price_and_carries_it_forward(run):
    prices = [
        (1, 5.0),
        (1, 6.0),
        (4, 6.0),
        (4, 0.0),
        (4, 0.0),
        (5, 5.0),
        (5, 5.0),
        (5, 9.0),
    ]
    history_df = run(
        "product_price_history",
        [make_march_order(day, unit_price=price) for day, price in prices],
    )
    assert_rows_equal(
        history_df,
        [
            ("X1", march_date(1), march_date(5), 6.0, 2),
            ("X1", march_date(5), None, 5.0, 1),
        ],
    )


def test_top_products_include_all_ties_at_rank_ten(run):
    quantities = [*range(20, 11, -1), 5, 5, 4]
    rows = [
        make_march_order(1, product_id=f"X{n}", quantity=quantity)
        for n, quantity in enumerate(quantities)
    ] + [make_order(order_date="2024-02-01")]
    top_products_df = run("top_products_by_month", rows).filter(
        "sales_rank IN (2, 10) OR sales_rank > 10"
    )
    assert_rows_equal(
        top_products_df.select("sales_rank", "previous_rank"),
        [(2, 1), (10, None), (10, None)],
    )


def test_status_mix_and_revenue_buckets_use_only_current_order_status(run):
    rows = [
        make_march_order(1, status="Pending"),
        make_march_order(2, status=" CANCELLED"),
        make_march_order(3, status="Pending"),
        make_march_order(3, 2, status=None),
    ]
    rows = [
        row | {"order_date": "2024-03-01"} for row in [*rows, make_march_order(3, None)]
    ]
    assert_rows_equal(run("product_status_mix", rows), [("X1", 0, 0, 1, 1, 0.5, 10.0)])
    buckets = ("superseded", "cancelled", "repeated", "other", "no_id")
    assert_rows_equal(
        run("gross_to_net_sales", rows),
        [(march_date(1), bucket, 1, 10.0) for bucket in buckets],
    )
    assert_rows_equal(
        run("status_transitions", rows), [("pending", "cancelled", 1, 1.0, 24.0, 24.0)]
    )
    assert_rows_equal(
        run("redelivered_files", rows),
        [("2024-03-03.csv", 3, 1, 10.0, "2024-03-01.csv", False)],
    )


def test_identity_groups_link_products_by_shared_non_blank_names(run):
    products = [
        ("b", "Saw"),
        ("c", " SAW"),
        (" C", "Big  saw"),
        ("a", "big saw"),
        ("d", " "),
        ("e", " "),
    ]
    groups_df = run(
        "product_identity_groups",
        [
            make_march_order(1, product_id=product_id, product_name=name)
            for product_id, name in products
        ],
    )
    assert_rows_equal(
        groups_df.select("product_id", "group_id", "group_size"),
        zip("ABCDE", "AAADE", [3, 3, 3, 1, 1]),
    )


def test_id_conflicts_compare_normalized_values_and_id_gaps_span_both_layouts(run):
    rows = [
        make_march_order(1),
        make_march_order(2, client_id=" k1"),
        make_march_order(2, client_id=None),
        make_march_order(1, 5),
        make_march_order(3, 5, product_id="X2"),
    ]
    assert_rows_equal(
        run("order_id_conflicts", rows),
        [(5, 1, 2, 2, utc_timestamp("2024-03-01"), utc_timestamp("2024-03-03"))],
    )
    assert_rows_equal(
        run("order_id_gaps", rows, [make_march_order(4, 2)]),
        [(3, 4, utc_timestamp("2024-03-04"), utc_timestamp("2024-03-01"))],
    )


def test_reconciliation_treats_nans_as_equal_and_null_vs_value_as_different(run):
    orders_v1 = [
        make_march_order(1, total_amount=NAN),
        make_march_order(1, 2, quantity=None, status="completed"),
        make_march_order(1, 3),
    ]
    outcomes_df = run(
        "reconcile_layouts",
        [make_march_order(1, total_amount=NAN), make_march_order(1, 2)],
        orders_v1,
    ).drop("amount_v1", "amount_v2")
    assert_rows_equal(
        outcomes_df,
        [(1, "same", None), (2, "different", "quantity,status"), (3, "only_v1", None)],
    )


def test_row_is_late_when_arrival_lag_exceeds_seven_days(run):
    rows = [
        make_march_order(10, order_date=day)
        for day in ("2024-03-11", "2024-03-03", "2024-03-02", "unknown")
    ]
    assert_rows_equal(
        run("arrival_lag_profile", rows), [(2, march_date(1), 3, 1, 1, 7, 8, 8, 8)]
    )


def test_price_at_exactly_four_times_median_is_not_an_outlier(run):
    prices = [2.49, 2.5, 10.0, 10.0, 40.0, 40.01, NAN]
    outliers_df = run(
        "unit_price_outliers",
        [make_march_order(1, unit_price=price) for price in prices],
    )
    assert_rows_equal(
        outliers_df.select("unit_price", "direction"), [(2.49, "low"), (40.01, "high")]
    )


def test_column_profile_counts_nulls_separately_from_distinct_values(run):
    profile_df = run(
        "feed_column_profile",
        [make_march_order(1, status=status) for status in (None, "", "Größe", "Größe")],
    )
    assert_rows_equal(
        profile_df.filter("column_name = 'status'"),
        [(2, march_date(1), "status", 4, 1, 2, 5)],
    )


def test_sales_trend_uses_seven_calendar_day_window_and_prefers_v2_for_shared_orders(
    run,
):
    orders_v1 = [
        make_march_order(7, 2, total_amount=999.0),
        make_order(3, "2024-02-29", total_amount=7.0),
    ]
    trend_df = run(
        "daily_sales_trend",
        [
            make_march_order(1, total_amount=14.0),
            make_march_order(7, 2, total_amount=21.0),
        ],
        orders_v1,
    )
    expected = [
        (date(2024, 2, 29), 7, 1, 7, 7),
        (march_date(1), 14, 3, 14, 21),
        (march_date(7), 21, 5, 35, 42),
    ]
    assert_rows_equal(trend_df, expected, ordered=True)


def test_cohort_retention_counts_each_client_once_per_month(run):
    client_dates = [
        ("A", "2023-12-31"),
        ("A", "2024-01-01"),
        ("A", "2024-01-31"),
        ("B", "2023-12-01"),
        (None, "2023-12-01"),
    ]
    cohorts_df = run(
        "cohort_retention",
        [
            make_order(client_id=client_id, order_date=day)
            for client_id, day in client_dates
        ],
    )
    assert_rows_equal(
        cohorts_df,
        [(date(2023, 12, 1), 0, 2, 2, 1.0), (date(2023, 12, 1), 1, 1, 2, 0.5)],
    )


def test_pairs_and_bundles_require_minimum_support_of_three_baskets(run):
    baskets = {1: "abcc", 2: "abc", 3: "abcd", 4: "ad"}
    rows = [
        make_march_order(day, product_id=product)
        for day, products in baskets.items()
        for product in products
    ]
    expected_pairs = [
        ("a", "b", 3, 0.75, 1.0, 1.0),
        ("a", "c", 3, 0.75, 1.0, 1.0),
        ("b", "c", 3, 1.0, 1.0, 4 / 3),
    ]
    assert_rows_equal(run("products_bought_together", rows), expected_pairs)
    assert_rows_equal(
        run("frequent_product_bundles", rows), [("a", "b", "c", None, 3, 0.75)]
    )
