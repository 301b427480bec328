"""Approximate streaming aggregates over layout 2 orders, with state that does not grow with row or client count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    nth_value,
    percentile_approx,
    when,
)

from tillstream.functions.money import is_finite
from tillstream.functions.sketches import distinct_sketch
from tillstream.layouts import V2
from tillstream.operators.reports import order_count
from tillstream.sources.feeds import stream_orders
from tillstream.storage.tables import BatchTable, MergeOnReadTable, upsert_by
from tillstream.streaming.job import RETAINED_VERSIONS, QuerySpec, StreamJob


class BuyersPerProduct(StreamJob):
    """Estimates distinct clients per product with a HyperLogLog sketch, and upserts the products that change."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = "product_id string, order_count bigint, approx_clients bigint"
        self._products = MergeOnReadTable(
            spark, f"{self.root}/products", schema, upsert_by("product_id")
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        approx_clients = hll_sketch_estimate(distinct_sketch("client_id")).alias(
            "approx_clients"
        )
        products_df = stream.groupBy("product_id").agg(order_count(), approx_clients)
        return [
            QuerySpec("buyers_per_product", products_df, self._products.write, "update")
        ]

    def result(self) -> DataFrame:
        return self._products.read()


class AmountQuantiles(StreamJob):
    """Estimates percentiles of the finite amounts per status, with a relative rank error of at most `1 / accuracy`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        percentiles: Sequence[int] = (25, 50, 75, 90, 99),
        accuracy: int = 2_000,
    ):
        super().__init__(spark, root)
        self._percents = list(percentiles)
        self._accuracy = accuracy
        schema = "status string, pct int, amount_count bigint, approx_amount double"
        self._quantiles = BatchTable(
            spark, f"{self.root}/quantiles", schema, keep=RETAINED_VERSIONS
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        estimates = percentile_approx(
            "total_amount", [pct / 100 for pct in self._percents], self._accuracy
        )
        exploded_estimates = explode(map_from_arrays(lit(self._percents), "estimates"))
        quantiles_df = (
            stream.filter(is_finite("total_amount"))
            .groupBy("status")
            .agg(count("*").alias("amount_count"), estimates.alias("estimates"))
            .select(
                "status",
                "amount_count",
                exploded_estimates.alias("pct", "approx_amount"),
            )
        )
        return [
            QuerySpec(
                "amount_quantiles",
                quantiles_df,
                self._quantiles.write,
                "complete",
                few_groups=True,
            )
        ]

    def result(self) -> DataFrame:
        return self._quantiles.latest()


class HeavyHitters(StreamJob):
    """Finds the products with at least `share` of all rows, storing at most `max_counters` counters between batches.

    This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012): add a
    batch's counts, then decrement every counter by the largest evicted count. An estimate never
    overcounts, and undercounts by at most `total_rows / max_counters`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        share: float = 0.005,
        max_counters: int = 2_000,
    ):
        super().__init__(spark, root)
        self._share = share
        self._counters = max_counters
        # The row with a null product_id holds the exact total row count.
        self._summary = BatchTable(
            spark, f"{self.root}/summary", "product_id string, rows bigint", keep=2
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [
            QuerySpec(
                "heavy_hitters", stream.select("product_id").dropna(), self._merge
            )
        ]

    def _merge(self, orders_df: DataFrame, batch_id: int) -> None:
        counts_df = orders_df.rollup("product_id").agg(count("*").alias("rows"))
        merged_df = counts_df.unionByName(self._summary.latest(before=batch_id))
        sort_order = [desc("rows"), asc_nulls_first("product_id")]
        # Select the total row, the retained counters and the largest evicted counter.
        top_n = self._counters + 2
        top_df = (
            merged_df.groupBy("product_id")
            .agg(F.sum("rows").alias("rows"))
            .orderBy(*sort_order)
            .limit(top_n)
        )

        full_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = when(
            col("product_id").isNotNull(), nth_value("rows", top_n).over(full_window)
        )
        decremented_df = top_df.withColumn(
            "rows", col("rows") - coalesce(decrement, lit(0))
        )
        self._summary.write(decremented_df.filter(col("rows") > 0), batch_id)

    def result(self) -> DataFrame:
        summary_df = self._summary.latest()
        total_rows = summary_df.agg(F.max("rows")).scalar().alias("total_rows")
        estimates_df = summary_df.dropna().select(
            "product_id", col("rows").alias("approx_rows"), total_rows
        )
        return estimates_df.filter(
            col("approx_rows") >= col("total_rows") * (self._share - 1 / self._counters)
        )


def approx_clients_per_product(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each product's exact order count and approximate distinct client count."""
    return (
        BuyersPerProduct(spark, root=out)
        .run(stream_orders(spark, data_dir, V2))
        .result()
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return approximate quartiles and upper percentiles of the order value per status."""
    return (
        AmountQuantiles(spark, root=out)
        .run(stream_orders(spark, data_dir, V2))
        .result()
    )


def heavy_hitter_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find the products that account for at least 0.5% of rows, using bounded memory."""
    return (
        HeavyHitters(spark, root=out).run(stream_orders(spark, data_dir, V2)).result()
    )
