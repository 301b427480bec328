"""Partial aggregates of orders that support exact retraction, for reports that are corrected later.

Amounts are summed as decimals. NaN and out-of-range amounts are counted by value instead, so each group has
one partial aggregate row per `odd_amount`. Non-null counts distinguish an empty sum from a sum of zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

_DECIMAL_TYPE = "decimal(38,10)"
_MAX_DECIMAL_AMOUNT = 1e15
_SUM_COLUMNS = ("orders", "quantities", "quantity", "amounts", "amount")

PARTIAL_AGGREGATE_SCHEMA = f"odd_amount double, orders bigint, quantities bigint, quantity bigint, amounts bigint, amount {_DECIMAL_TYPE}"


def to_partial_aggregates(
    orders: DataFrame, *keys: Column | str, sign: int = 1
) -> DataFrame:
    """Convert each order's `quantity` and `total_amount` to a partial aggregate, or a retraction if `sign` is -1."""
    quantity = col("quantity").cast("long")
    amount = col("total_amount")
    is_out_of_range = F.abs(amount) > _MAX_DECIMAL_AMOUNT
    return orders.select(
        *keys,
        when(is_out_of_range, amount).alias("odd_amount"),
        lit(sign).alias("orders"),
        when(quantity.isNotNull(), sign).otherwise(0).alias("quantities"),
        coalesce(quantity * sign, lit(0)).alias("quantity"),
        when(amount.isNotNull(), sign).otherwise(0).alias("amounts"),
        when(~is_out_of_range, amount * sign)
        .otherwise(0)
        .cast(_DECIMAL_TYPE)
        .alias("amount"),
    )


def merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    """Sum partial aggregates by group. The result is itself a partial aggregate and can be merged again."""
    return partials.groupBy(*keys, "odd_amount").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def finalize_aggregates(merged_partials: DataFrame, *keys: str) -> DataFrame:
    """Compute `orders`, `units` and `sales` per group from the output of `merge_partial_aggregates`.

    Groups with no remaining orders are dropped. A sum with no non-null inputs is null.
    """
    out_of_range_sales = coalesce(F.sum(col("odd_amount") * col("orders")), lit(0.0))
    return (
        merged_partials.filter(col("orders") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("orders").alias("orders"),
            when(F.sum("quantities") > 0, F.sum("quantity")).alias("units"),
            when(
                F.sum("amounts") > 0,
                F.sum("amount").cast("double") + out_of_range_sales,
            ).alias("sales"),
        )
    )
