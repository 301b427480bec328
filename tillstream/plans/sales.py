"""Revenue reports: daily sales, trends, gross-to-net breakdown and order status transitions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    stack,
    trunc,
    unix_date,
    when,
)

from tillstream.functions.dates import hours_between, order_day, order_month
from tillstream.functions.money import is_finite
from tillstream.functions.text import classify_status
from tillstream.layouts import V1, V2
from tillstream.operators.ranks import compute_distribution, percentile
from tillstream.operators.reports import order_count
from tillstream.operators.running import next_value, running
from tillstream.operators.skew import aggregate_by_key
from tillstream.operators.unify import to_common_schema
from tillstream.operators.versions import (
    get_order_versions,
    build_status_periods,
    with_arrival,
)
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import resolve_output_folder, materialize
from tillstream.storage.tables import BatchTable


class DailySales:
    """A stored table of layout 2 sales per order day, updated by numbered incremental loads.

    Each load is merged into the previous version without rereading earlier orders. Loads are idempotent.
    """

    _SCHEMA = """
        order_day date, change_kind string, order_count bigint, total_sales double,
        previous_count bigint, previous_sales double
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._versions = BatchTable(
            spark, f"{resolve_output_folder(spark, root, 'daily')}/days", self._SCHEMA
        )

    def load(self, new_orders: DataFrame, load_no: int) -> None:
        new_totals = (
            new_orders.groupBy(order_day().alias("order_day"))
            .agg(
                order_count().alias("added_count"),
                F.sum("total_amount").alias("added_sales"),
            )
            .dropna(subset="order_day")
        )
        previous_totals = self._versions.latest(before=load_no).select(
            "order_day",
            col("order_count").alias("previous_count"),
            col("total_sales").alias("previous_sales"),
        )

        def merge_measure(measure: str) -> Column:
            previous = col(f"previous_{measure}")
            new = col(f"added_{measure}")
            return coalesce(previous + new, previous, new)

        change_kind = (
            when(col("added_count").isNull(), "kept")
            .when(col("previous_count").isNull(), "added")
            .otherwise("restated")
        )
        merged = previous_totals.join(new_totals, "order_day", "full").withColumns(
            {
                "change_kind": change_kind,
                "order_count": merge_measure("count"),
                "total_sales": merge_measure("sales"),
            }
        )
        self._versions.write(merged, load_no)

    def read(self) -> DataFrame:
        """Return each day's sales before and after the latest load."""
        return self._versions.latest()


def restate_daily_sales(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    second_load_from: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the daily sales table in two loads, and show which days were restated by late rows in the second."""
    orders = read_orders(spark, data_dir, V2)
    table = DailySales(spark, out)
    table.load(orders.filter(col("landed_at") < second_load_from), load_no=1)
    table.load(orders.filter(col("landed_at") >= second_load_from), load_no=2)
    return table.read()


def compute_revenue_buckets(orders: DataFrame) -> DataFrame:
    """Aggregate layout 2 row counts and amounts by order month and revenue bucket.

    A row's bucket is `no_id`, `repeated` (a duplicate), `superseded` (its order has a later version) or, for the
    current version, `completed`, `pending`, `cancelled` or `other`. The buckets sum to the reported totals.
    """
    has_id = col("order_id").isNotNull()
    amount = col("total_amount")
    copies = col("copies")
    month = order_month().alias("order_month")

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*V2.fields)
            .agg(F.min("arrival").alias("arrival"), count("*").alias("copies"))
            .select(
                "order_id",
                "arrival",
                month,
                classify_status("status").alias("status"),
                amount,
                copies,
            )
        )

    versions = materialize(
        aggregate_by_key(
            with_arrival(orders.filter(has_id)), ["order_id"], deduplicate_with_counts
        )
    )
    with_next_version = running(
        versions, ["order_id"], ["arrival"], next_version=next_value("copies")
    )
    version_bucket = when(col("next_version").isNull(), col("status")).otherwise(
        "superseded"
    )
    bucket_counts = stack(
        lit(2), version_bucket, lit(1).cast("long"), lit("repeated"), copies - 1
    )

    with_id = with_next_version.select(
        "order_month", amount, bucket_counts.alias("bucket", "rows")
    )
    without_id = orders.filter(~has_id).select(
        month, amount, lit("no_id").alias("bucket"), lit(1).alias("rows")
    )
    return (
        with_id.unionByName(without_id)
        .filter(col("rows") > 0)
        .groupBy("order_month", "bucket")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(amount * col("rows")).alias("amount"),
        )
    )


def gross_to_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's reported revenue into duplicate, superseded, unsettled and completed amounts."""
    return compute_revenue_buckets(read_orders(spark, data_dir, V2))


def compute_sales_trend(v1_orders: DataFrame, v2_orders: DataFrame) -> DataFrame:
    """Compute sales per order day with a seven-day moving average and running totals.

    Layout 2 takes precedence for orders in both feeds. The windows process one row per day, so their
    size depends on the date range rather than on order volume.
    """

    def select_finite_amounts(orders: DataFrame) -> DataFrame:
        return orders.filter(is_finite("total_amount")).select(
            "order_id", "order_date", "total_amount"
        )

    def sum_amounts(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("total_amount").alias("total_amount"))

    # Pre-aggregate both sides so that a hot order id or many null ids cannot skew the join.
    v1_totals = sum_amounts(
        select_finite_amounts(to_common_schema(v1_orders, V1)), "order_id", "order_date"
    )
    v1_only = v1_totals.join(
        v2_orders.select("order_id").distinct(), "order_id", "anti"
    )
    sales_by_raw_date = sum_amounts(
        select_finite_amounts(v2_orders).unionByName(v1_only), "order_date"
    )
    daily_sales = sum_amounts(sales_by_raw_date, order_day().alias("order_day")).dropna(
        subset="order_day"
    )

    sales_sum = F.sum("total_amount")
    day_window = Window.orderBy(unix_date("order_day"))
    return daily_sales.select(
        "order_day",
        col("total_amount").alias("day_sales"),
        (sales_sum.over(day_window.rangeBetween(-6, 0)) / 7).alias("mean_7_days"),
        sales_sum.over(day_window.partitionBy(trunc("order_day", "month"))).alias(
            "month_to_date"
        ),
        sales_sum.over(day_window).alias("running_total"),
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily revenue across both layouts, with its moving average and running totals."""
    return compute_sales_trend(
        read_orders(spark, data_dir, V1), read_orders(spark, data_dir, V2)
    )


def compute_status_transitions(orders: DataFrame) -> DataFrame:
    """Count layout 2 transitions between each pair of statuses, with their mean and median duration in hours."""
    transitions = build_status_periods(get_order_versions(orders, V2)).select(
        col("status").alias("from_status"),
        col("next_status").alias("to_status"),
        hours_between("valid_from", "valid_to").alias("hours"),
    )
    group_keys = ["from_status", "to_status"]
    transition_count = F.sum("equal")
    return (
        compute_distribution(transitions.dropna(), group_keys, "hours")
        .groupBy(*group_keys)
        .agg(
            transition_count.alias("move_count"),
            (
                transition_count
                / F.sum(transition_count).over(Window.partitionBy("from_status"))
            ).alias("move_share"),
            (F.sum(col("hours") * col("equal")) / transition_count).alias("mean_hours"),
            percentile("hours", 50).alias("median_hours"),
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of each order status transition."""
    return compute_status_transitions(read_orders(spark, data_dir, V2))
