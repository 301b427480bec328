"""Client analytics: RFM scores, cohort retention and active client counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.functions.dates import month_index
from tillstream.functions.money import exact_sum
from tillstream.functions.sketches import distinct_sketch
from tillstream.layouts import V2
from tillstream.operators.ranks import compute_distribution, percentile
from tillstream.operators.selection import select_non_null
from tillstream.sources.feeds import read_orders, read_unified_orders
from tillstream.storage.scratch import resolve_output_folder, materialize, write_table

SCORING_DATE = date(2025, 1, 1)


def compute_client_activity(
    orders: DataFrame, scoring_date: date, amount_col: str
) -> DataFrame:
    """Compute each client's recency in days, distinct order days and total spend before `scoring_date`."""
    return (
        select_non_null(orders, "client_id", "order_day", amount_col)
        .filter(col("order_day") < scoring_date)
        .groupBy("client_id")
        .agg(
            datediff(lit(scoring_date), F.max("order_day")).alias("recency_days"),
            count_distinct("order_day").alias("order_days"),
            (exact_sum if amount_col == "exact_amount" else F.sum)(amount_col).alias(
                "total_spent"
            ),
        )
    )


def compute_rfm_scores(
    orders: DataFrame, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value. Ties get the same score.

    A client gains a point for each full quintile of clients that ranks strictly lower. This is equivalent to
    exceeding the exact 20th, 40th, 60th and 80th percentiles, so twelve thresholds replace three global sorts.
    """

    def make_sort_key(primary: Column, tiebreaker: Column) -> Column:
        return struct(primary, tiebreaker).cast(
            "struct<rough: double, fine: decimal(38,2)>"
        )

    clients = materialize(compute_client_activity(orders, scoring_date, "exact_amount"))
    sort_keys = {
        "r_score": make_sort_key(-col("recency_days"), lit(0)),
        "f_score": make_sort_key(col("order_days"), lit(0)),
        "m_score": make_sort_key(col("total_spent.value"), col("total_spent.cents")),
    }
    unpivoted = clients.unpivot(
        [], [key.alias(name) for name, key in sort_keys.items()], "score", "merit"
    )
    quintiles = array(*[percentile("merit", percent) for percent in (20, 40, 60, 80)])
    cutoffs = dict(
        compute_distribution(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )

    scores = {
        name: sum(
            (
                (key > make_sort_key(*map(lit, cutoff))).cast("int")
                for cutoff in cutoffs.get(name, [])
            ),
            lit(1),
        )
        for name, key in sort_keys.items()
    }
    return clients.withColumns(scores | {"total_spent": col("total_spent.value")})


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every layout 2 client on recency, frequency and spend, relative to all clients."""
    return compute_rfm_scores(read_orders(spark, data_dir, V2))


def retention(orders: DataFrame) -> DataFrame:
    """Group clients into cohorts by first order month and compute each cohort's monthly retention."""
    client_months = select_non_null(orders, "client_id", "order_month").distinct()
    months_since = (month_index("order_month") - month_index("cohort_month")).alias(
        "months_since"
    )
    return (
        client_months.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_clients"))
        .withColumn(
            "cohort_size",
            F.max("active_clients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for monthly client cohorts across both layouts."""
    return retention(read_unified_orders(spark, data_dir))


def build_daily_client_sketches(orders: DataFrame) -> DataFrame:
    """Build a bounded-size summary for each order day: a row count and an HLL sketch of client ids."""
    by_day = select_non_null(orders, "order_day", "client_id").groupBy("order_day")
    return by_day.agg(
        count("*").alias("row_count"), distinct_sketch("client_id").alias("clients")
    )


def estimate_active_clients(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct clients over trailing windows of `window_days` days, using only the daily sketches."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("clients")))).alias(
            "clients_1_day" if days == 1 else f"clients_{days}_days"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("order_day", age).alias("order_day"))
        .agg(F.max(when(age == 0, col("row_count"))).alias("row_count"), *estimates)
        .dropna(subset="row_count")
    )


def approx_active_clients(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active clients in both layouts from sketches written to `out`/summaries."""
    sketches = build_daily_client_sketches(read_unified_orders(spark, data_dir))
    return estimate_active_clients(
        write_table(
            sketches, f"{resolve_output_folder(spark, out, 'active')}/summaries"
        )
    )
