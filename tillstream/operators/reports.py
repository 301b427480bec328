"""The shop's standard reports. Each accepts a batch or streaming DataFrame of orders in either layout.

Reports reflect the feed as received. Duplicate rows and all statuses are included, keys are compared
exactly and null is a valid grouping key. Amounts are never recomputed from quantity and price. Order counts
include rows with a non-null order id, while means divide by the number of non-null amounts, so the two
counts may differ.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    isnan,
)

from tillstream.layouts import Layout

HIGH_VALUE_THRESHOLD = 100


def order_count() -> Column:
    """Count the rows with a non-null order id."""
    return count("order_id").alias("order_count")


def raw_orders(orders: DataFrame, layout: Layout) -> DataFrame:
    """Return every order with the layout's nine fields."""
    return orders.select(*layout.fields)


def total_sales(orders: DataFrame, layout: Layout) -> DataFrame:
    """Return a single row with the revenue, order count and mean order value."""
    return orders.agg(
        F.sum(layout.amount).alias("total_sales"),
        order_count().alias("total_orders"),
        avg(layout.amount).alias("avg_order_value"),
    )


def sales_by_product(orders: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate revenue, units and order count per product. Layout 2 adds the unweighted mean unit price."""
    measures = [
        F.sum(layout.amount).alias("product_sales"),
        F.sum("quantity").alias("total_quantity"),
    ]
    mean_price = (
        [avg(layout.price).alias("avg_unit_price")] if layout.reports_mean_price else []
    )
    return orders.groupBy(*layout.product_keys).agg(
        *measures, order_count(), *mean_price
    )


def client_measures(layout: Layout) -> list[Column]:
    """Return the aggregate expressions for a client's spend, order count and mean order value."""
    return [
        F.sum(layout.amount).alias("total_spent"),
        order_count(),
        avg(layout.amount).alias("avg_order_value"),
    ]


def sales_by_client(orders: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate spend, order count and mean order value per client."""
    return orders.groupBy(*layout.client_keys).agg(*client_measures(layout))


def orders_by_status(orders: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate order count and total value per status."""
    return orders.groupBy("status").agg(
        order_count(), F.sum(layout.amount).alias("total_value")
    )


def is_high_value(layout: Layout, above: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Return whether the amount is strictly above the threshold. NaN matches; null does not."""
    # Some writers omit NaN from row group max statistics, so pushing down only the comparison would skip it.
    return (col(layout.amount) > above) | isnan(layout.amount)


def high_value_orders(
    orders: DataFrame, layout: Layout, above: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the id, client, product, amount and status of orders whose amount is above the threshold."""
    output_columns = [
        "order_id",
        layout.client_label,
        layout.product_name,
        layout.amount,
        "status",
    ]
    return orders.filter(is_high_value(layout, above)).select(*output_columns)


def units_sold() -> Column:
    """Return the total quantity aggregate used to rank products."""
    return F.sum("quantity").alias("total_quantity_sold")


def top_products(orders: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate units sold for every product."""
    return orders.groupBy(*layout.product_keys).agg(units_sold())


def summary_measures(layout: Layout) -> list[Column]:
    """Return the min, max, mean and sum aggregate expressions for quantity and amount."""
    columns = {"quantity": "quantity", "amount": layout.amount}
    agg_functions = {"min": F.min, "max": F.max, "avg": avg, "sum": F.sum}
    return [
        agg_fn(column).alias(f"{statistic}_{label}")
        for label, column in columns.items()
        for statistic, agg_fn in agg_functions.items()
    ]


def statistics(orders: DataFrame, layout: Layout) -> DataFrame:
    """Return a single row with the `summary_measures`."""
    return orders.agg(*summary_measures(layout))


@dataclass(frozen=True)
class Report:
    """A report definition and its output settings.

    A report with `is_feed` is append-only. Any other report is an aggregate that is published in full, sorted
    by the `ranked_by` measure in descending order if one is set. `few_groups` marks a low-cardinality report
    whose size does not grow with the data.
    """

    name: str
    compute: Callable[[DataFrame, Layout], DataFrame]
    is_feed: bool = False
    ranked_by: str | None = None
    few_groups: bool = False

    def __call__(self, orders: DataFrame, layout: Layout) -> DataFrame:
        return self.sort(self.compute(orders, layout))

    def query_name(self, layout: Layout) -> str:
        return f"{self.name}_v{layout.number}"

    def ranking(self, df: DataFrame) -> list[Column]:
        """Return the sort order. The key columns, which precede the measure, break ties deterministically."""
        keys = df.columns[: df.columns.index(self.ranked_by)]
        return [desc_nulls_last(self.ranked_by), *map(asc_nulls_last, keys)]

    def sort(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.ranking(df)) if self.ranked_by else df


RAW_ORDERS = Report("raw_orders", raw_orders, is_feed=True)
TOTAL_SALES = Report("total_sales", total_sales, few_groups=True)
SALES_BY_PRODUCT = Report(
    "sales_by_product", sales_by_product, ranked_by="product_sales"
)
SALES_BY_CLIENT = Report("sales_by_client", sales_by_client, ranked_by="total_spent")
ORDERS_BY_STATUS = Report("orders_by_status", orders_by_status, few_groups=True)
HIGH_VALUE_ORDERS = Report("high_value_orders", high_value_orders, is_feed=True)
TOP_PRODUCTS = Report("top_products", top_products, ranked_by="total_quantity_sold")
STATISTICS = Report("order_statistics", statistics, few_groups=True)

STANDING_REPORTS = (
    RAW_ORDERS,
    TOTAL_SALES,
    SALES_BY_PRODUCT,
    SALES_BY_CLIENT,
    ORDERS_BY_STATUS,
    HIGH_VALUE_ORDERS,
    TOP_PRODUCTS,
)
