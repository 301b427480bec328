"""Exact monetary arithmetic. Amounts arrive as doubles, but sums are ranked and compared as exact decimals.

An *exact* amount is a struct of three fields. `cents` is a decimal with enough precision to sum 1e12 amounts.
`vast` is a double that holds overflow amounts (magnitude 1e24 or more) and is otherwise 0. `value` is their sum as
a double. Exact amounts sort by `value` and then by `cents`, which matches their numeric order.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

EXACT_AMOUNT_TYPE = "struct<value: double, cents: decimal(38,2), vast: double>"


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow predicate pushdown."""
    return col(col_name).between(-sys.float_info.max, sys.float_info.max)


def is_positive(col_name: str) -> Column:
    """Check whether a number is finite and greater than zero."""
    return (col(col_name) > 0) & (col(col_name) <= sys.float_info.max)


def to_exact_amount(col_name: str) -> Column:
    """Convert to an exact amount, rounding half away from zero to two decimals. Non-finite values become null."""
    cents = col(col_name).try_cast("decimal(26,2)")
    overflow = when(cents.isNull(), col(col_name)).otherwise(0.0)
    return when(
        is_finite(col_name), make_exact_amount(coalesce(cents, lit(0)), overflow)
    )


def make_exact_amount(cents: Column, overflow: Column) -> Column:
    """Build an exact amount from its decimal and overflow components."""
    return struct(cents.cast("double") + overflow, cents, overflow).cast(
        EXACT_AMOUNT_TYPE
    )


def exact_sum(amounts: Column | str) -> Column:
    """Return the aggregate sum of exact amounts, or null if there are no non-null values."""
    amounts = col(amounts) if isinstance(amounts, str) else amounts
    cents = F.sum(amounts["cents"])
    overflow = F.sum(amounts["vast"])
    return when(overflow.isNotNull(), make_exact_amount(cents, overflow))


def scaled_amount_exceeds(
    left: Column, left_factor: Column | int, right: Column, right_factor: Column | int
) -> Column:
    """Check whether `left * left_factor > right * right_factor` for two exact amounts."""
    cents_exceed, value_exceeds = (
        left[key] * left_factor > right[key] * right_factor
        for key in ("cents", "value")
    )
    return when((left["vast"] == 0) & (right["vast"] == 0), cents_exceed).otherwise(
        value_exceeds
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null unless the denominator is positive."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
