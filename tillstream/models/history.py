"""Sample weights that reduce the influence of unusually high-volume days in training data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    median,
    sequence,
    unix_date,
    when,
)

from tillstream.operators.skew import lookup_join

_NEIGHBOUR_WINDOW_DAYS = 7


def with_day_weights(df: DataFrame, cut_off: date, tolerance: float = 2) -> DataFrame:
    """Add a `weight` in (0, 1] to each row, based on the row count of its `order_day` relative to nearby days.

    These are Huber weights: a day's total weight is capped at `tolerance` times the rolling median count (7 days on
    either side) and split evenly among its rows. This bounds the influence of a one-off sale or a misdated batch.
    Sustained growth raises the median and keeps its full weight. Days on or after the cut-off are excluded from the
    median and also keep their full weight.
    """
    daily_counts = (
        df.filter(col("order_day") < cut_off)
        .groupBy(unix_date("order_day").alias("day"))
        .count()
    )
    window_centre = explode(
        sequence(
            col("day") - _NEIGHBOUR_WINDOW_DAYS, col("day") + _NEIGHBOUR_WINDOW_DAYS
        )
    )
    centre_count = F.max(when(col("day") == col("centre"), col("count")))
    weight = (tolerance * median("count") / centre_count).alias("weight")
    weights = (
        daily_counts.withColumn("centre", window_centre).groupBy("centre").agg(weight)
    )
    weighted = lookup_join(
        df.withColumn("centre", unix_date("order_day")),
        weights.dropna(),
        ["centre"],
        "left",
    )
    return weighted.select(*df.columns, least("weight", lit(1.0)).alias("weight"))
