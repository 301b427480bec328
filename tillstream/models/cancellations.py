"""Predict an order's cancellation risk at the time its first row arrives.

A logistic regression uses the order's size and the target-encoded cancellation history of its client and product.
The history is stored in tables rather than coefficients, so the model scales to any number of clients and products.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, struct, when

from tillstream.functions.money import is_positive
from tillstream.functions.text import normalize_text
from tillstream.layouts import ARRIVAL_COLUMNS, V2
from tillstream.models.fitting import fit_and_save_classifier, with_probability
from tillstream.operators.skew import lookup_join
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import (
    resolve_output_folder,
    scratch_scope,
    materialize,
    write_table,
)

_ENTITY_COLUMNS = ("client_id", "product_id")
_NUMERIC_COLUMNS = ("quantity", "unit_price", "total_amount")
_FEATURES = (
    "log_amount",
    "has_amount",
    "log_quantity",
    *[f"{entity_col}_lift" for entity_col in _ENTITY_COLUMNS],
)

# Each entity's rate is smoothed with this many pseudo-orders at the global rate, so a few orders have little effect.
_SMOOTHING_ORDERS = 20


def get_initial_orders(df: DataFrame) -> DataFrame:
    """Return each order's first row, without its status, and its earliest `cancelled_at` (null if never cancelled)."""
    first_row = F.min(
        struct(*ARRIVAL_COLUMNS, *_ENTITY_COLUMNS, *_NUMERIC_COLUMNS)
    ).alias("first")
    cancelled_at = F.min(
        when(normalize_text("status") == "cancelled", col("landed_at"))
    ).alias("cancelled_at")
    orders = (
        df.dropna(subset="order_id").groupBy("order_id").agg(first_row, cancelled_at)
    )
    return orders.select("order_id", "first.*", "cancelled_at").drop(
        "file_name", "line_no"
    )


def train(orders: DataFrame, trained_until: datetime, path: str) -> None:
    """Fit and save the entity statistics and classifier, using `get_initial_orders` data from before `trained_until`."""
    was_cancelled = coalesce(col("cancelled_at") < trained_until, lit(False)).alias(
        "was_cancelled"
    )
    train_df = orders.filter(col("landed_at") < trained_until).select(
        *_ENTITY_COLUMNS, *_NUMERIC_COLUMNS, was_cancelled
    )
    cancelled_count = count_if("was_cancelled")
    global_rate = train_df.agg((cancelled_count + 1) / (count("*") + 2)).first()[0]
    for entity_col in _ENTITY_COLUMNS:
        entity_stats = train_df.dropna(subset=entity_col).groupBy(entity_col)
        entity_stats = entity_stats.agg(
            count("*").alias("orders"), cancelled_count.alias("cancelled")
        )
        write_table(
            entity_stats.withColumn("shop_rate", lit(global_rate)),
            f"{path}/{entity_col}_records",
        )
    fit_and_save_classifier(
        _with_features(train_df, path, in_records=True),
        _FEATURES,
        "was_cancelled",
        f"{path}/classifier",
    )


def score(orders: DataFrame, path: str) -> DataFrame:
    """Add the `risk` predicted by the saved model. Unseen clients and products fall back to the global rate."""
    scored = with_probability(
        _with_features(orders, path, in_records=False), f"{path}/classifier", "risk"
    )
    return scored.select(*orders.columns, "risk")


def _with_features(orders: DataFrame, path: str, in_records: bool) -> DataFrame:
    orders = materialize(_with_lift(orders, "client_id", path, in_records))
    orders = _with_lift(orders, "product_id", path, in_records)
    log_quantity, log_price, log_total = (
        when(is_positive(name), log(name)) for name in _NUMERIC_COLUMNS
    )
    log_amount = coalesce(log_total, log_quantity + log_price)
    return orders.withColumns(
        {
            "log_amount": coalesce(log_amount, lit(0.0)),
            "has_amount": log_amount.isNotNull().cast("double"),
            "log_quantity": coalesce(log_quantity, lit(0.0)),
        }
    )


def _with_lift(
    orders: DataFrame, entity_col: str, path: str, in_records: bool
) -> DataFrame:
    """Add the entity's smoothed log-odds of cancellation minus the global log-odds."""
    order_count = col("orders")
    cancelled_count = col("cancelled")
    global_rate = col("shop_rate")
    if in_records:
        # Leave-one-out encoding: exclude the order itself so that its label does not leak into its features.
        order_count = order_count - 1
        cancelled_count = cancelled_count - col("was_cancelled").cast("int")
    smoothed_rate = (cancelled_count + _SMOOTHING_ORDERS * global_rate) / (
        order_count + _SMOOTHING_ORDERS
    )
    lift = coalesce(_logit(smoothed_rate) - _logit(global_rate), lit(0.0))
    entity_stats = orders.sparkSession.read.parquet(f"{path}/{entity_col}_records")
    return lookup_join(orders, entity_stats, [entity_col], "left").select(
        *orders.columns, lift.alias(f"{entity_col}_lift")
    )


def _logit(rate: Column) -> Column:
    return log(rate / (1 - rate))


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    trained_until: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on rows that landed before `trained_until`, and score all later orders with the saved `model`."""
    path = f"{resolve_output_folder(spark, out, 'cancellations')}/model"
    orders = materialize(get_initial_orders(read_orders(spark, data_dir, V2)))
    with scratch_scope():
        train(orders, trained_until, path)
    scored = score(orders.filter(col("landed_at") >= trained_until), path)
    return scored.select(
        "order_id", col("cancelled_at").isNotNull().alias("was_cancelled"), "risk"
    )
