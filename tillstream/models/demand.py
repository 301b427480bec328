"""Per-product demand forecasts and price elasticities. Both use aggregates, so no task collects a product's orders."""

import statistics
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from tillstream.functions.money import is_positive, safe_ratio
from tillstream.layouts import V2
from tillstream.operators.selection import select_non_null
from tillstream.operators.skew import lookup_join
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import materialize

# Baseline demand is the median total of the last five weeks, which ignores one outlier week but follows a three-week trend.
_BASELINE_WEEKS = range(-5, 0)


def forecast_weekly_demand(
    orders: DataFrame, cut_off: date, weeks: int = 4, half_life_weeks: float = 8
) -> DataFrame:
    """Return forecast and actual units per previously ordered product for each of the `weeks` from the cut-off.

    Most products sell too rarely to have a trend of their own, so the forecast is top-down: total baseline demand
    is allocated by each product's smoothed share of weekly units. Quantities are not clipped. Since a share is at
    most 1, the influence of a spike or a mistyped quantity is bounded by the weight of its week.
    """
    week = col("week")
    sales = select_non_null(
        orders.filter(col("quantity") > 0), "product_id", "order_day", "quantity"
    )
    sales = sales.withColumn(
        "week", floor(datediff("order_day", lit(cut_off)) / 7).cast("int")
    )
    weekly_units = materialize(
        sales.filter(week < weeks)
        .groupBy("product_id", "week")
        .agg(F.sum("quantity").alias("units"))
    )

    history = weekly_units.filter(week < 0)
    weekly_totals = history.groupBy("week").agg(F.sum("units").alias("shop_units"))
    recent_totals = dict(weekly_totals.filter(week >= min(_BASELINE_WEEKS)).collect())
    baseline = statistics.median(
        recent_totals.get(week_offset, 0) for week_offset in _BASELINE_WEEKS
    )
    smoothed_shares = materialize(
        _compute_smoothed_shares(
            lookup_join(history, weekly_totals, ["week"]), half_life_weeks
        )
    )
    share = coalesce(
        safe_ratio("rate", smoothed_shares.agg(F.sum("rate")).scalar()), lit(0.0)
    )
    return (
        smoothed_shares.withColumn("week", explode(lit(list(range(weeks)))))
        .join(weekly_units.filter(week >= 0), ["product_id", "week"], "left")
        .select(
            "product_id",
            date_add(lit(cut_off), week * 7).alias("week_start"),
            coalesce("units", lit(0)).alias("actual_units"),
            (share * baseline).alias("forecast_units"),
        )
    )


def _compute_smoothed_shares(history: DataFrame, half_life_weeks: float) -> DataFrame:
    """Compute each product's exponentially weighted mean share of total units, over the weeks since its first order."""
    decay = lit(0.5 ** (1 / half_life_weeks))
    weighted_sum = F.sum(
        col("units") / col("shop_units") * F.pow(decay, -1 - col("week"))
    )
    total_weight = (1 - F.pow(decay, -F.min("week"))) / (1 - decay)
    return history.groupBy("product_id").agg(
        (weighted_sum / total_weight).alias("rate")
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 10, 7)
) -> DataFrame:
    """Return each product's forecast and actual units for the four weeks from the cut-off."""
    return forecast_weekly_demand(read_orders(spark, data_dir, V2), cut_off)


def estimate_price_elasticities(orders: DataFrame, min_rows: int = 20) -> DataFrame:
    """Regress ln(quantity) on ln(unit price) for each product with at least `min_rows` rows and two distinct prices."""
    sales = orders.filter(
        col("product_id").isNotNull()
        & (col("quantity") > 0)
        & is_positive("unit_price")
    )
    log_quantity = log("quantity")
    log_price = log("unit_price")
    slope = regr_slope(log_quantity, log_price)
    intercept = regr_intercept(log_quantity, log_price)
    is_constant_quantity = F.min("quantity") == F.max("quantity")
    return (
        sales.groupBy("product_id")
        .agg(
            count("*").alias("row_count"),
            when(is_constant_quantity, 0.0).otherwise(slope).alias("elasticity"),
            when(is_constant_quantity, F.min(log_quantity))
            .otherwise(intercept)
            .alias("intercept"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
        .filter((col("row_count") >= min_rows) & col("price_varies"))
        .drop("price_varies")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the quantity per order responds to the unit price, for each product."""
    return estimate_price_elasticities(read_orders(spark, data_dir, V2))
