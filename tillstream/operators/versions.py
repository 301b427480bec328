"""Deduplicate delivered rows into order versions and build each order's status history.

An order is redelivered when it changes, and rows can also be redelivered by mistake. A *version* is a distinct
combination of the nine order fields. It takes effect at its first arrival, so a duplicate file never
reverts an update.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, row_number, struct
from pyspark.sql.types import DoubleType

from tillstream.functions.text import normalize_text
from tillstream.layouts import ARRIVAL_COLUMNS, Layout
from tillstream.operators.running import (
    AddMeasuresFn,
    apply_window_steps,
    last_preceding,
    next_value,
    sum_preceding,
)
from tillstream.operators.skew import repartition_by_key, aggregate_by_key
from tillstream.storage.scratch import materialize

ARRIVAL_TYPE = "struct<landed_at: timestamp, file_name: string, line_no: bigint>"


def with_arrival(df: DataFrame) -> DataFrame:
    """Replace the arrival columns with a single `arrival` struct that sorts in arrival order."""
    return df.withColumn("arrival", struct(*ARRIVAL_COLUMNS)).drop(*ARRIVAL_COLUMNS)


def get_first_arrivals(deliveries: DataFrame, layout: Layout) -> DataFrame:
    """Return each version's earliest `arrival`. Partial aggregation combines duplicates before the shuffle."""
    return deliveries.groupBy(*layout.fields).agg(F.min("arrival").alias("arrival"))


def get_order_versions(orders: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct versions of each order, dropping rows with a null order id."""
    regular_df, skewed_df = repartition_by_key(_get_deliveries(orders), ["order_id"])
    versions = _deduplicate_colocated(regular_df, layout)
    return (
        versions
        if skewed_df is None
        else versions.unionByName(get_first_arrivals(skewed_df, layout))
    )


def _deduplicate_colocated(df: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate rows already partitioned by order id. Matches `get_first_arrivals` with one sort instead of two."""
    row_num = row_number().over(Window.partitionBy(*layout.fields).orderBy("arrival"))
    deduped = (
        df.withColumn("copy_no", row_num)
        .filter(col("copy_no") == 1)
        .select(*layout.fields, "arrival")
    )
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    return deduped.withColumns(
        {f.name: col(f.name) + 0.0 for f in layout.schema if f.dataType == DoubleType()}
    )


def _get_deliveries(orders: DataFrame) -> DataFrame:
    return with_arrival(orders.filter(col("order_id").isNotNull()))


def get_current_versions(versions: DataFrame, layout: Layout) -> DataFrame:
    """Return each order's latest version, its version count and the landing times of its first and last versions."""
    payload = struct(*[name for name in layout.fields if name != "order_id"])
    return (
        versions.groupBy("order_id")
        .agg(
            max_by(payload, "arrival").alias("current"),
            count("*").alias("version_count"),
            F.min("arrival.landed_at").alias("first_landed_at"),
            F.max("arrival.landed_at").alias("updated_at"),
        )
        .select(
            "order_id", "current.*", "version_count", "first_landed_at", "updated_at"
        )
    )


def get_current_orders(orders: DataFrame, layout: Layout) -> DataFrame:
    """Return the latest version for each order id in a feed.

    Most ids have one or two rows, so partial aggregation saves nothing: they are shuffled once for both
    aggregations. Rows with a skewed id are instead aggregated map-side and partitioned by version.
    """
    deliveries = _get_deliveries(orders)
    return aggregate_by_key(
        deliveries,
        ["order_id"],
        lambda df: get_current_versions(get_first_arrivals(df, layout), layout),
    )


def build_status_periods(versions: DataFrame) -> DataFrame:
    """Build each order's status history as numbered periods. Statuses are trimmed and lowercased for comparison.

    Blank statuses are ignored. The last period is open-ended, so its `valid_to` and `next_status` are null.
    """

    def build_periods(df: DataFrame, add_measures: AddMeasuresFn) -> DataFrame:
        with_previous = add_measures(df, previous=last_preceding("status"))
        changes = with_previous.filter(~col("status").eqNullSafe(col("previous")))
        period_starts = changes.withColumns(
            {"valid_from": col("arrival.landed_at"), "one": lit(1)}
        )
        periods = add_measures(
            period_starts,
            earlier=sum_preceding("one"),
            valid_to=next_value("valid_from"),
            next_status=next_value("status"),
        )
        period_no = (col("earlier") + 1).cast("int").alias("period_no")
        return periods.select(
            "order_id", period_no, "status", "valid_from", "valid_to", "next_status"
        )

    statuses = versions.select(
        "order_id", "arrival", normalize_text("status").alias("status")
    ).dropna(subset="status")
    return apply_window_steps(
        materialize(statuses), ["order_id"], ["arrival"], build_periods
    )
