"""Predict the probability that a client orders again soon, to identify clients at risk of churn.

The model is trained on the last full horizon before the cut-off: features are computed as of its start, and
the label is whether the client ordered during it. It is then applied to features computed as of the cut-off.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, least, lit, log, log1p, when

from tillstream.layouts import V2
from tillstream.models.fitting import fit_and_save_classifier, with_probability
from tillstream.models.history import with_day_weights
from tillstream.operators.selection import select_non_null
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import resolve_output_folder, materialize

_LOOKBACK_DAYS = (90, 365)
_FEATURES = (
    "log_silence",
    "silent_years",
    "log_age",
    "log_days",
    *[f"log_days_{lookback}" for lookback in _LOOKBACK_DAYS],
)


def build_client_features(
    order_days: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Build point-in-time features for clients that ordered before `as_of`, with `did_return` for the next `horizon`.

    Days are counted by their `weight`, and down-weighted days are treated as less recent. `return_weight` is the
    training label: the maximum weight among the days on which the client ordered within the horizon.
    """
    days_ago = datediff(lit(as_of), "order_day")
    weight = col("weight")
    past_days_ago = when(days_ago > 0, days_ago)
    is_return = days_ago.between(1 - horizon.days, 0)
    # Cap recency and tenure so that a mistyped year does not produce values of decades.
    recency = least(F.min(past_days_ago / weight**2), lit(730))
    tenure = least(F.max(past_days_ago), lit(365))

    def log_active_days(condition: Column) -> Column:
        return log1p(F.sum(when(condition, weight).otherwise(0)))

    clients = order_days.groupBy("client_id").agg(
        F.min(past_days_ago).alias("recency_days"),
        bool_or(is_return).alias("did_return"),
        F.max(when(is_return, weight).otherwise(0)).alias("return_weight"),
        log(recency).alias("log_silence"),
        (recency / 365).alias("silent_years"),
        log(tenure).alias("log_age"),
        log_active_days(past_days_ago.isNotNull()).alias("log_days"),
        *[
            log_active_days(past_days_ago <= lookback).alias(f"log_days_{lookback}")
            for lookback in _LOOKBACK_DAYS
        ],
    )
    return clients.dropna(subset="recency_days")


def predict_repeat_purchases(
    orders: DataFrame, cut_off: date, horizon: timedelta, model_path: str
) -> DataFrame:
    """Return each existing client's probability of ordering within `horizon` of the cut-off, and the actual outcome."""
    order_days = with_day_weights(
        materialize(select_non_null(orders, "client_id", "order_day").distinct()),
        cut_off,
    )
    history = order_days.filter(col("order_day") < cut_off)
    fit_and_save_classifier(
        build_client_features(history, cut_off - horizon, horizon),
        _FEATURES,
        "return_weight",
        model_path,
    )
    scored = with_probability(
        build_client_features(order_days, cut_off, horizon),
        model_path,
        "return_probability",
    )
    return scored.select(
        "client_id", "recency_days", "did_return", "return_probability"
    )


def client_return_prediction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cut_off: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict which clients order again within 90 days of the cut-off, and save the `model` under `out`."""
    path = f"{resolve_output_folder(spark, out, 'loyalty')}/model"
    return predict_repeat_purchases(
        read_orders(spark, data_dir, V2), cut_off, timedelta(days=90), path
    )
