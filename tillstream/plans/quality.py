"""Data quality checks for the typed feeds: rule violations, drift, missing and reused ids, late data and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    length,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from tillstream.functions.dates import order_day, utc_day, utc_period_start
from tillstream.functions.money import is_finite, is_positive
from tillstream.functions.text import normalize_text, trimmed
from tillstream.layouts import COMMON_FIELDS, LAYOUTS, V1, V2, Layout, get_field_type
from tillstream.operators.ranks import compute_distribution, percentile
from tillstream.operators.running import last_preceding, running
from tillstream.operators.skew import lookup_join
from tillstream.operators.unify import union_layouts, to_common_schema
from tillstream.operators.versions import get_current_orders
from tillstream.session import session_settings
from tillstream.sources.feeds import read_orders, read_unified_orders
from tillstream.storage.scratch import resolve_output_folder, write_table

# Maximum allowed difference between an amount and quantity times price (half a cent).
AMOUNT_TOLERANCE = 0.005

_VALUE_TYPES = ("string", "double", "long")

# Spark sorts all of a task's rows by partition unless the open file limit exceeds the number of partitions.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 3}


def broken_rules(layout: Layout) -> Column:
    """Return an array of the names of all rules that a row violates. It is empty for a valid row."""
    quantity = "quantity"
    price = layout.price
    amount = layout.amount
    exceeds_tolerance = (
        F.abs(col(amount) - col(quantity) * col(price)) > AMOUNT_TOLERANCE
    )

    def is_null_or_not_positive(name: str) -> Column:
        return col(name).isNull() | ~is_positive(name)

    rules = {
        "missing_order_id": col("order_id").isNull(),
        "missing_client": trimmed("client_id").isNull(),
        "missing_product": trimmed(layout.product_keys[0]).isNull(),
        "missing_status": trimmed("status").isNull(),
        "bad_quantity": is_null_or_not_positive(quantity),
        "bad_price": is_null_or_not_positive(price),
        "bad_amount": is_null_or_not_positive(amount),
        "amount_mismatch": is_finite(price) & is_finite(amount) & exceeds_tolerance,
        "bad_date": order_day().isNull(),
    }
    violations = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return array_remove(split(violations, ","), "")


def order_rule_violations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate the orders of both layouts and return one row per rule violation.

    Writes the `orders` table under `out` in a single pass, partitioned into `clean` and `quarantined`.
    """

    def validate_orders(layout: Layout) -> DataFrame:
        orders = read_orders(spark, data_dir, layout).withColumn(
            "broken_rules", broken_rules(layout)
        )
        return to_common_schema(orders, layout)

    outcome = when(size("broken_rules") == 0, "clean").otherwise("quarantined")
    path = f"{resolve_output_folder(spark, out, 'rules')}/orders"
    with session_settings(spark, _CONCURRENT_WRITER_CONF):
        stored = write_table(
            union_layouts(validate_orders).withColumn("outcome", outcome),
            path,
            "outcome",
        )
    return stored.filter(col("outcome") == "quarantined").select(
        "layout",
        "file_name",
        "line_no",
        explode("broken_rules").alias("rule_name"),
        "order_id",
    )


def profile_columns(orders: DataFrame, layout: Layout) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum string length per order field and landing month."""

    def to_value_struct(name: str) -> Column:
        # Keep numbers numeric. As strings they would be more expensive, and 0.0 would differ from -0.0.
        value_type = {StringType(): "string", DoubleType(): "double"}.get(
            get_field_type(name), "long"
        )
        typed_values = [
            (col(name) if dtype == value_type else lit(None)).cast(dtype).alias(dtype)
            for dtype in _VALUE_TYPES
        ]
        return struct(lit(name).alias("column_name"), *typed_values)

    month = utc_period_start("landed_at", "month").alias("landing_month")
    unpivoted = orders.select(month, *layout.fields).select(
        "landing_month", inline(array(*map(to_value_struct, layout.fields)))
    )
    is_null = col("string").isNull() & col("double").isNull() & col("long").isNull()
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("landing_month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("string")).alias("max_length"),
        )
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every order field of both layouts by month, to detect drift in a sender's data."""
    return union_layouts(
        lambda layout: profile_columns(read_orders(spark, data_dir, layout), layout)
    )


def reused_order_ids(orders: DataFrame) -> DataFrame:
    """Find order ids with more than one client or product, ignoring case, surrounding spaces and blank values.

    Two distinct counts triple the shuffled rows, so they are computed only for ids already known to conflict.
    """
    normalized = orders.dropna(subset="order_id").select(
        "order_id",
        "landed_at",
        normalize_text("client_id").alias("client"),
        normalize_text("product_id").alias("product"),
    )
    has_conflict = (F.min("client") < F.max("client")) | (
        F.min("product") < F.max("product")
    )
    reused_ids = (
        normalized.groupBy("order_id")
        .agg(has_conflict.alias("varies"))
        .filter("varies")
    )
    return (
        lookup_join(normalized, reused_ids, ["order_id"], "semi")
        .groupBy("order_id")
        .agg(
            count_distinct("client").alias("client_count"),
            count_distinct("product").alias("product_count"),
            count("*").alias("row_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each layout 2 order id identifies a single order, and return those that don't."""
    return reused_order_ids(read_orders(spark, data_dir, V2))


def find_missing_id_ranges(orders: DataFrame) -> DataFrame:
    """Return each gap in the order id sequence, with the first landing time of the ids on either side."""
    ids = (
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.min("landed_at").alias("landed_after"))
    )
    with_previous = running(
        ids,
        [],
        ["order_id"],
        previous=last_preceding("order_id"),
        landed_before=last_preceding("landed_after"),
    )
    return with_previous.filter(col("previous") + 1 < col("order_id")).select(
        (col("previous") + 1).alias("gap_start"),
        (col("order_id") - 1).alias("gap_end"),
        "landed_before",
        "landed_after",
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order id ranges missing from both layouts, which may indicate lost rows or files."""
    return find_missing_id_ranges(read_unified_orders(spark, data_dir))


def compare_feeds(v1_orders: DataFrame, v2_orders: DataFrame) -> DataFrame:
    """Report which feeds contain each order id and which fields differ between its current versions."""
    shared_fields = [
        name
        for name in COMMON_FIELDS[1:]
        if all(layout.own_name(name) for layout in LAYOUTS)
    ]

    def prepare_feed(orders: DataFrame, layout: Layout) -> DataFrame:
        current = to_common_schema(get_current_orders(orders, layout), layout)
        return current.select(
            "order_id", struct(*shared_fields).alias(f"v{layout.number}")
        )

    v1, v2 = col("v1"), col("v2")
    outcome = (
        when(v2.isNull(), "only_v1")
        .when(v1.isNull(), "only_v2")
        .when(v1 == v2, "same")
        .otherwise("different")
    )
    differing_fields = concat_ws(
        ",", *[when(~v1[name].eqNullSafe(v2[name]), name) for name in shared_fields]
    )
    return (
        prepare_feed(v1_orders, V1)
        .join(prepare_feed(v2_orders, V2), "order_id", "full")
        .select(
            "order_id",
            outcome.alias("outcome"),
            when(v1 != v2, differing_fields).alias("differing_fields"),
            v1["total_amount"].alias("amount_v1"),
            v2["total_amount"].alias("amount_v2"),
        )
    )


def reconcile_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two feeds by order id."""
    return compare_feeds(
        read_orders(spark, data_dir, V1), read_orders(spark, data_dir, V2)
    )


def profile_landing_lag(orders: DataFrame, grace_days: int = 7) -> DataFrame:
    """Compute exact percentiles of the days from order date to landing, per `layout` and landing month."""
    month = utc_period_start("landed_at", "month").alias("landing_month")
    lag = col("lag")
    lags = orders.select(
        "layout", month, datediff(utc_day("landed_at"), order_day()).alias("lag")
    ).dropna()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("equal")).otherwise(0))

    group_keys = ["layout", "landing_month"]
    return (
        compute_distribution(lags, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum("equal").alias("row_count"),
            count_rows_where(lag < 0).alias("future_rows"),
            count_rows_where(lag > grace_days).alias("late_rows"),
            *[
                percentile("lag", percent).alias(f"lag_p{percent}")
                for percent in (50, 95, 99)
            ],
            F.max(lag).alias("lag_max"),
        )
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag by layout and month, to decide how long daily reports should wait for late data."""
    return profile_landing_lag(read_unified_orders(spark, data_dir))


def price_slips(orders: DataFrame, factor: float = 4, min_rows: int = 5) -> DataFrame:
    """Return rows whose unit price is more than `factor` times above or below the product's exact median.

    Only products with at least `min_rows` finite prices and a positive median are checked.
    """
    priced_orders = orders.filter(
        col("product_id").isNotNull() & is_finite("unit_price")
    )
    price = col("unit_price")
    median = col("median_price")
    medians = (
        compute_distribution(priced_orders, ["product_id"], "unit_price")
        .filter(col("total") >= min_rows)
        .groupBy("product_id")
        .agg(percentile("unit_price", 50).alias("median_price"))
        .filter(median > 0)
    )
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(priced_orders, medians, ["product_id"])
        .select(
            "file_name",
            "line_no",
            "order_id",
            "product_id",
            price,
            median,
            direction.alias("direction"),
        )
        .dropna(subset="direction")
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout 2 rows with outlier unit prices, which distort revenue and mean prices."""
    return price_slips(read_orders(spark, data_dir, V2))
