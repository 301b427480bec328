"""Column selection and null filtering for the orders feed, the first step of most analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.functions.dates import order_day, order_month
from tillstream.functions.money import to_exact_amount, is_finite


def select_non_null(orders: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, dropping rows where any of them is null. Duplicates and all statuses are kept.

    Three derived columns are also available: `order_day` and `order_month`, which require a valid order date,
    and `exact_amount`, which requires a finite amount.
    """
    derived_columns = {
        "order_day": order_day(),
        "order_month": order_month(),
        "exact_amount": to_exact_amount("total_amount"),
    }
    for name in columns:
        is_not_null = derived_columns.get(name, col(name)).isNotNull()
        orders = orders.filter(
            is_finite("total_amount") if name == "exact_amount" else is_not_null
        )
    return orders.select(
        *[derived_columns.get(name, col(name)).alias(name) for name in columns]
    )
