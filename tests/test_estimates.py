"""Check that sketch estimates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.compare import to_tuples
from tests.crashes import drop_last_commit
from tests.feeds import INF, NAN, StreamSource, make_order, write_data_dir
from tillstream.plans.clients import estimate_active_clients, approx_active_clients
from tillstream.streaming.sketches import (
    AmountQuantiles,
    BuyersPerProduct,
    HeavyHitters,
)


@pytest.fixture(scope="module")
def rows():
    """Generate enough clients and products to saturate the sketches. One product appears only early, another only late."""
    rng = random.Random(1)

    def random_product_id(n):
        seasonal = (
            "early"
            if n < 3_000
            else "late" if n > 57_000 else f"steady{rng.randrange(70)}"
        )
        return rng.choice(
            [
                "hot",
                "hot",
                seasonal,
                f"tail{rng.randrange(20_000)}",
                rng.choice([None, ""]),
            ]
        )

    return [
        make_order(
            rng.choice([n, n, None]),
            product_id=random_product_id(n),
            client_id=rng.choice(
                ["reseller", f"K{rng.randrange(40_000)}", rng.choice([None, "", " "])]
            ),
            total_amount=rng.choice(
                [100.0, rng.lognormvariate(3, 2), rng.choice([-5.0, None, NAN, INF])]
            ),
            status=rng.choice(["Completed", "Pending", None]) if n else "rare",
            order_date=(
                (date(2024, 1, 1) + timedelta(days=rng.randrange(0, 80, 2))).isoformat()
                if n % 50
                else "?"
            ),
        )
        for n in range(60_000)
    ]


def run_in_batches(job, source: StreamSource, rows):
    for start in range(0, len(rows), 15_000):
        job.run(source.deliver(*rows[start : start + 15_000]))
    drop_last_commit(job.root)
    return to_tuples(job.run(source.stream).result())


def assert_counts_within_tolerance(pairs):
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 4) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def test_buyers_per_product(spark, inbox, root, rows):
    buyers, order_counts = defaultdict(set), Counter()
    for row in rows:
        buyers[row["product_id"]] |= {row["client_id"]} - {None}
        order_counts[row["product_id"]] += row["order_id"] is not None

    results = run_in_batches(BuyersPerProduct(spark, root), inbox, rows)
    assert {product: count for product, count, _ in results} == dict(order_counts)
    pairs = [(estimate, len(buyers[product])) for product, _, estimate in results]
    assert all(estimate == exact for estimate, exact in pairs if exact < 5)
    assert_counts_within_tolerance([pair for pair in pairs if pair[1] >= 5])


def test_amount_quantiles(spark, inbox, root, rows):
    amounts = defaultdict(list)
    finite_rows = [
        row
        for row in rows
        if row["total_amount"] is not None and row["total_amount"] < INF
    ]
    for row in sorted(finite_rows, key=lambda row: row["total_amount"]):
        amounts[row["status"]].append(row["total_amount"])

    results = run_in_batches(AmountQuantiles(spark, root), inbox, rows)
    assert {row[:2] for row in results} == {
        (status, pct) for status in amounts for pct in (25, 50, 75, 90, 99)
    }
    for status, pct, count, estimate in results:
        assert count == len(amounts[status])
        assert bisect_left(amounts[status], estimate) <= (pct / 100 + 0.001) * count + 1
        assert (
            bisect_right(amounts[status], estimate) >= (pct / 100 - 0.001) * count - 1
        )


def test_heavy_hitters_with_bounded_summary_size(spark, inbox, root, rows):
    counts = Counter(row["product_id"] for row in rows if row["product_id"] is not None)
    total = counts.total()

    results = run_in_batches(HeavyHitters(spark, root), inbox, rows)
    true_heavy_hitters = {
        product for product, count in counts.items() if count >= 0.005 * total
    }
    assert (
        {"early", "late"}
        <= true_heavy_hitters
        <= {product for product, _, _ in results}
    )
    for product, estimate, total_rows in results:
        assert total_rows == total and counts[product] >= 0.004 * total
        assert 0 <= counts[product] - estimate <= total / 2000

    summary_sizes_df = spark.read.parquet(f"{root}/summary").groupBy("batch").count()
    assert (
        len(counts) > 5000 and summary_sizes_df.agg(F.max("count")).first()[0] <= 2001
    )


def test_active_clients_estimated_from_stored_summaries_only(
    spark, tmp_path, root, rows
):
    data_dir = write_data_dir(
        tmp_path / "data", orders_v1=rows[:40_000], orders_v2=rows[20_000:]
    )
    clients_by_day = defaultdict(list)
    for row in rows[:40_000] + rows[20_000:]:
        if row["client_id"] is not None and row["order_date"] != "?":
            clients_by_day[date.fromisoformat(row["order_date"])].append(
                row["client_id"]
            )

    results = to_tuples(approx_active_clients(spark, data_dir, root))
    assert {row[:2] for row in results} == {
        (day, len(clients)) for day, clients in clients_by_day.items()
    }
    for column_index, window_days in enumerate((1, 7, 30), start=2):
        exact_clients = [
            {
                c
                for day, clients in clients_by_day.items()
                if 0 <= (row[0] - day).days < window_days
                for c in clients
            }
            for row in results
        ]
        assert_counts_within_tolerance(
            [
                (row[column_index], len(clients))
                for row, clients in zip(results, exact_clients)
            ]
        )

    summaries_df = spark.read.parquet(f"{root}/summaries")
    assert summaries_df.agg(F.max(length("clients"))).first()[0] < 10_000
    assert estimate_active_clients(summaries_df).count() == len(results)
