"""Operational reports: feed outages, order corrections and the pending order backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    stack,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tillstream.functions.dates import hours_between, utc_day
from tillstream.functions.money import to_exact_amount, make_exact_amount
from tillstream.functions.text import normalize_text
from tillstream.layouts import V2, get_field_type
from tillstream.operators.ranks import compute_distribution, percentile
from tillstream.operators.running import last_preceding, next_value, running
from tillstream.operators.skew import lookup_join
from tillstream.operators.versions import get_order_versions
from tillstream.sources.feeds import read_orders, read_unified_orders
from tillstream.storage.scratch import materialize


def find_landing_gaps(orders: DataFrame, factor: int = 3) -> DataFrame:
    """Return the gaps between landing times that exceed `factor` times the median gap for their `layout`."""
    landings = materialize(
        orders.groupBy("layout", "landed_at").agg(count("*").alias("rows_on_resuming"))
    )
    gaps = running(
        landings, ["layout"], ["landed_at"], silent_since=last_preceding("landed_at")
    ).dropna()
    gaps = gaps.withColumn("silent_hours", hours_between("silent_since", "landed_at"))
    gap_distribution = compute_distribution(gaps, ["layout"], "silent_hours")
    median_gaps = gap_distribution.groupBy("layout").agg(
        percentile("silent_hours", 50).alias("usual_hours")
    )
    return (
        lookup_join(
            gaps.withColumnRenamed("landed_at", "resumed_at"), median_gaps, ["layout"]
        )
        .filter(col("silent_hours") > col("usual_hours") * factor)
        .select(
            "layout",
            "silent_since",
            "resumed_at",
            "silent_hours",
            "usual_hours",
            "rows_on_resuming",
        )
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a feed delivered no data for over three times its median gap, leaving live reports stale."""
    return find_landing_gaps(read_unified_orders(spark, data_dir))


def get_field_changes(orders: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive versions of a layout 2 order, excluding status.

    Old and new values go in the text or number columns, depending on the field's type. `amount_change` is set only
    on the amount field's row, so that it can be summed, and only when both amounts are finite.
    """
    tracked_fields = [name for name in V2.fields if name not in ("order_id", "status")]
    versions = materialize(
        get_order_versions(orders, V2).select(
            "order_id", "arrival", struct(*tracked_fields).alias("new")
        )
    )

    def diff_field(name: str) -> Column:
        field_kind = "text" if get_field_type(name) == StringType() else "number"
        values = [
            (col(side)[name] if kind == field_kind else lit(None))
            .cast(data_type)
            .alias(f"{side}_{kind}")
            for kind, data_type in (("text", "string"), ("number", "double"))
            for side in ("old", "new")
        ]
        return when(
            ~col("old")[name].eqNullSafe(col("new")[name]),
            struct(lit(name).alias("field"), *values),
        )

    old = to_exact_amount("old.total_amount")
    new = to_exact_amount("new.total_amount")
    return (
        running(versions, ["order_id"], ["arrival"], old=last_preceding("new"))
        .filter(col("old") != col("new"))
        .select(
            "order_id",
            "arrival.file_name",
            "arrival.line_no",
            col("arrival.landed_at").alias("corrected_at"),
            inline(array_compact(array(*map(diff_field, tracked_fields)))),
            make_exact_amount(new["cents"] - old["cents"], new["vast"] - old["vast"])[
                "value"
            ].alias("amount_change"),
        )
        .withColumn(
            "amount_change", when(col("field") == V2.amount, col("amount_change"))
        )
    )


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """An audit trail of orders that were sent again with another quantity, price, client, product or date."""
    return get_field_changes(read_orders(spark, data_dir, V2))


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute the count and exact value of pending orders at the end of each UTC day on which data landed.

    A pending version emits a positive delta on the day it lands and a negative one on the day the next version lands.
    Cumulative sums then run over days, which avoids exploding each order into one row per pending day. Only amounts
    too large for exact cents are exploded by day, since a cumulative sum of doubles would retain rounding error.
    """
    versions = get_order_versions(orders, V2).select(
        "order_id",
        "arrival",
        utc_day("arrival.landed_at").alias("since"),
        (normalize_text("status") == "pending").alias("is_pending"),
        "total_amount",
    )
    pending = running(
        materialize(versions), ["order_id"], ["arrival"], until=next_value("since")
    ).filter("is_pending")
    signed_events = stack(lit(2), "since", lit(1), "until", lit(-1)).alias(
        "landing_day", "sign"
    )
    amount = to_exact_amount("total_amount")
    deltas = pending.select(
        signed_events, amount["cents"].alias("cents"), amount["vast"].alias("vast")
    )
    landing_days = orders.select(utc_day("landed_at").alias("landing_day")).distinct()
    changes = materialize(
        deltas.dropna(subset="landing_day")
        .unionByName(landing_days, allowMissingColumns=True)
        .fillna(0)
        .groupBy("landing_day", "vast")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("cents") * col("sign")).alias("cents"),
        )
    )
    daily = changes.groupBy("landing_day").agg(
        F.sum("orders").alias("order_change"), F.sum("cents").alias("cents")
    )
    window = Window.orderBy("landing_day")
    return daily.join(
        _sum_extreme_amounts_by_day(changes), "landing_day", "left"
    ).select(
        "landing_day",
        "order_change",
        F.sum("order_change").over(window).alias("pending_orders"),
        make_exact_amount(F.sum("cents").over(window), coalesce("vast", lit(0.0)))[
            "value"
        ].alias("pending_value"),
    )


def _sum_extreme_amounts_by_day(changes: DataFrame) -> DataFrame:
    window = Window.partitionBy("vast").orderBy("landing_day")
    intervals = changes.filter(col("vast") != 0).withColumns(
        {
            "orders": F.sum("orders").over(window),
            "until": lead("landing_day").over(window),
        }
    )
    last_day = coalesce(
        date_sub("until", 1), changes.agg(F.max("landing_day")).scalar()
    )
    return (
        intervals.filter(col("orders") > 0)
        .withColumn("last_day", last_day)
        .withColumn("landing_day", explode(sequence("landing_day", "last_day")))
        .groupBy("landing_day")
        .agg(F.sum(col("vast") * col("orders")).alias("vast"))
    )


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and value of pending layout 2 orders."""
    return compute_daily_backlog(read_orders(spark, data_dir, V2))
