"""Product sales, customer and pricing reports built from layout 2 orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillstream.functions.dates import month_index
from tillstream.functions.money import (
    make_exact_amount,
    exact_sum,
    scaled_amount_exceeds,
    is_finite,
    is_positive,
    safe_ratio,
)
from tillstream.functions.text import (
    KNOWN_STATUSES,
    code_key,
    name_key,
    classify_status,
)
from tillstream.layouts import V2
from tillstream.operators.components import find_connected_components
from tillstream.operators.ranks import with_rank
from tillstream.operators.reports import units_sold
from tillstream.operators.running import running, sum_preceding, group_sum
from tillstream.operators.selection import select_non_null
from tillstream.operators.skew import lookup_join
from tillstream.operators.versions import get_current_orders
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import resolve_output_folder, materialize, write_table


def _lag_months(column: str, months: int) -> Column:
    """Return a product's value exactly `months` calendar months earlier. Expects one row per product and month."""
    month_window = Window.partitionBy("product_id").orderBy(month_index("order_month"))
    return F.max(column).over(month_window.rangeBetween(-months, -months))


def price_periods(orders: DataFrame) -> DataFrame:
    """Return the periods during which each product's daily price was unchanged.

    The daily price is the most frequent unit price, with ties going to the highest. Days without orders
    don't end a period. The windows process one row per product and day, regardless of order volume.
    """
    prices = select_non_null(
        orders.filter(is_positive("unit_price")),
        "product_id",
        "order_day",
        "unit_price",
    )
    daily_prices = (
        prices.groupBy(*prices.columns)
        .count()
        .groupBy("product_id", "order_day")
        .agg(F.max(struct("count", "unit_price"))["unit_price"].alias("unit_price"))
    )
    day_window = Window.partitionBy("product_id").orderBy("order_day")
    total_days = count("*").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    price_changes = daily_prices.withColumns(
        {
            "previous": lag("unit_price").over(day_window),
            "days_left": total_days - row_number().over(day_window) + 1,
        }
    ).filter(~col("unit_price").eqNullSafe(col("previous")))
    return price_changes.select(
        "product_id",
        col("order_day").alias("valid_from"),
        lead("order_day").over(day_window).alias("valid_to"),
        "unit_price",
        (col("days_left") - lead("days_left", default=0).over(day_window)).alias(
            "sale_days"
        ),
    )


def product_price_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build each product's price history and write it to the `prices` table under `out`."""
    periods = price_periods(read_orders(spark, data_dir, V2))
    return write_table(periods, f"{resolve_output_folder(spark, out, 'prices')}/prices")


def monthly_best_sellers(orders: DataFrame, ranks: int = 10) -> DataFrame:
    """Return each month's top `ranks` products by units sold, including ties, with their previous month's rank."""
    quantities = select_non_null(orders, "order_month", "product_id", "quantity")
    monthly_units = materialize(
        quantities.groupBy("order_month", "product_id").agg(units_sold())
    )
    ranked = with_rank(
        monthly_units, ["order_month"], "total_quantity_sold", "sales_rank"
    )
    return ranked.withColumn("previous_rank", _lag_months("sales_rank", 1)).filter(
        col("sales_rank") <= ranks
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten best-selling products with their previous month's rank."""
    return monthly_best_sellers(read_orders(spark, data_dir, V2))


def get_top_buyers(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the highest-spending clients for each product, with their share of its revenue.

    Spark applies the `top_n` limit within each task before shuffling by product.
    """
    amounts = select_non_null(orders, "product_id", "client_id", "exact_amount")
    client_spend = amounts.groupBy("product_id", "client_id").agg(
        exact_sum("exact_amount").alias("spent")
    )
    product_revenue = client_spend.groupBy("product_id").agg(
        exact_sum("spent").alias("revenue")
    )
    spend_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("spent"), "client_id")
    )
    return (
        client_spend.withColumn("place", spend_rank)
        .filter(col("place") <= top_n)
        .join(product_revenue, "product_id")
        .select(
            "product_id",
            "place",
            "client_id",
            col("spent.value").alias("total_spent"),
            safe_ratio("spent.value", "revenue.value").alias("revenue_share"),
        )
    )


def top_clients_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-spending clients for each product."""
    return get_top_buyers(read_orders(spark, data_dir, V2))


def abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the cumulative share of those ranked above it."""
    amounts = select_non_null(orders, "product_id", "exact_amount")
    sales = (
        amounts.groupBy("product_id")
        .agg(exact_sum("exact_amount").alias("sales"))
        .select("product_id", "sales.*")
    )
    ranked = running(
        sales.filter(col("value") > 0).withColumn("one", lit(1)),
        [],
        [desc("value"), desc("cents"), "product_id"],
        ahead=sum_preceding("one"),
        **{f"{part}_ahead": sum_preceding(part) for part in ("cents", "vast")},
        **{f"all_{part}": group_sum(part) for part in ("cents", "vast")},
    )
    preceding_sales = make_exact_amount(col("cents_ahead"), col("vast_ahead"))
    total_sales = make_exact_amount(col("all_cents"), col("all_vast"))
    abc_class = (
        when(scaled_amount_exceeds(total_sales, a_percent, preceding_sales, 100), "A")
        .when(scaled_amount_exceeds(total_sales, b_percent, preceding_sales, 100), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        col("value").alias("product_sales"),
        (col("ahead") + 1).alias("place"),
        safe_ratio(preceding_sales["value"] + col("value"), total_sales["value"]).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (the top 80% of revenue), B (the next 15%) or C (the rest)."""
    return abc_classes(read_orders(spark, data_dir, V2))


def growth_by_month(orders: DataFrame) -> DataFrame:
    """Compare each product's exact monthly sales with those one and twelve calendar months earlier."""
    amounts = select_non_null(orders, "product_id", "order_month", "exact_amount")
    sales_sum = exact_sum("exact_amount")["value"].alias("product_sales")
    monthly_sales = amounts.groupBy("product_id", "order_month").agg(sales_sum)
    return monthly_sales.withColumns(
        {
            "previous_month_sales": _lag_months("product_sales", 1),
            "previous_year_sales": _lag_months("product_sales", 12),
        }
    ).withColumns(
        {
            "month_ratio": safe_ratio("product_sales", "previous_month_sales"),
            "year_ratio": safe_ratio("product_sales", "previous_year_sales"),
        }
    )


def monthly_product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth for each product."""
    return growth_by_month(read_orders(spark, data_dir, V2))


def compute_status_breakdown(orders: DataFrame) -> DataFrame:
    """Count each product's orders by current status and sum the finite amounts of its cancelled orders."""
    status = col("status")
    status_counts = [
        count_if(status == name).alias(f"{name}_orders")
        for name in (*KNOWN_STATUSES, "other")
    ]
    is_cancelled = status == "cancelled"
    cancelled_amount = when(
        is_cancelled & is_finite("total_amount"), col("total_amount")
    ).otherwise(0.0)
    return (
        get_current_orders(orders, V2)
        .withColumn("status", classify_status(status))
        .groupBy("product_id")
        .agg(
            *status_counts,
            avg(is_cancelled.cast("int")).alias("cancel_rate"),
            F.sum(cancelled_amount).alias("cancelled_value"),
        )
    )


def product_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's orders that are currently completed, pending or cancelled."""
    return compute_status_breakdown(read_orders(spark, data_dir, V2))


def find_product_identity_groups(orders: DataFrame) -> DataFrame:
    """Group product ids that are linked by a shared name, directly or transitively.

    Matching ignores case, whitespace and blank names. Each group is identified by its smallest product id.
    """
    sales_sum = F.sum("sales").alias("sales")
    name_variants = orders.groupBy("product_id", "product_name").agg(
        F.sum("total_amount").alias("sales")
    )
    by_normalized_key = name_variants.groupBy(
        code_key("product_id").alias("node"), name_key("product_name").alias("name")
    )
    product_names = materialize(by_normalized_key.agg(sales_sum).dropna(subset="node"))

    # Link each id to the smallest id with the same name, which connects them all without generating every pair.
    named_products = product_names.dropna(subset="name")
    min_id_per_name = named_products.groupBy("name").agg(F.min("node").alias("hub"))
    components = find_connected_components(
        lookup_join(named_products, min_id_per_name, ["name"]).select("node", "hub")
    )

    products = (
        product_names.groupBy("node").agg(sales_sum).join(components, "node", "left")
    )
    members = materialize(
        products.select("node", coalesce("smallest", "node").alias("group_id"), "sales")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), sales_sum.alias("group_sales")
    )
    return lookup_join(
        members.select(col("node").alias("product_id"), "group_id"),
        groups,
        ["group_id"],
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that reports split across spelling variants, renames and new ids, and total their sales."""
    return find_product_identity_groups(read_orders(spark, data_dir, V2))
