"""Reports published as consistent snapshots: a product leaderboard, its history and a sales rollup."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    grouping,
    lit,
    row_number,
    when,
)

from tillstream.functions.dates import utc_period_start
from tillstream.layouts import ARRIVAL_COLUMNS, LAYOUTS, V2, Layout
from tillstream.operators.ranks import with_rank
from tillstream.operators.reports import TOP_PRODUCTS, order_count, units_sold
from tillstream.operators.skew import lookup_join
from tillstream.operators.unify import union_layouts, to_common_schema
from tillstream.sources.feeds import read_orders, stream_orders
from tillstream.storage.tables import BatchTable
from tillstream.streaming.job import (
    RETAINED_VERSIONS,
    QuerySpec,
    StreamJob,
    run_concurrently,
)

_PRODUCT_UNITS_SCHEMA = (
    "product_id string, product_name string, total_quantity_sold bigint"
)


class ProductLeaderboard(StreamJob):
    """Publishes the top `size` products by units sold after each batch.

    Totals for all products stay in streaming state, so a product that re-enters the leaderboard has its full
    total. Each task computes a local top N, which avoids a global sort of the report.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        root: str | None = None,
        size: int = 20,
    ):
        super().__init__(spark, root)
        self._layout = layout
        self._size = size
        self._name = f"product_board_v{layout.number}"
        self._board = BatchTable(
            spark,
            f"{self.root}/{self._name}",
            f"place int, {_PRODUCT_UNITS_SCHEMA}",
            keep=RETAINED_VERSIONS,
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        top_products_df = TOP_PRODUCTS(
            to_common_schema(stream, self._layout), V2
        ).limit(self._size)
        return [QuerySpec(self._name, top_products_df, self._publish, "complete")]

    def _publish(self, top_products_df: DataFrame, batch_id: int) -> None:
        rank = row_number().over(Window.orderBy(*TOP_PRODUCTS.ranking(top_products_df)))
        self._board.write(top_products_df.withColumn("place", rank), batch_id)

    def result(self) -> DataFrame:
        return self._board.latest()


class ProductSnapshots(StreamJob):
    """Stores a full snapshot of the layout 2 top-products report after every batch.

    Use `snapshots.latest()` for the latest committed snapshot and `snapshots.batch(n)` for a specific one.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.snapshots = BatchTable(
            spark,
            f"{self.root}/snapshots",
            f"{_PRODUCT_UNITS_SCHEMA}, last_landed_at timestamp",
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        units_df = stream.groupBy(*V2.product_keys).agg(
            units_sold(), F.max("landed_at").alias("last_landed_at")
        )
        return [
            QuerySpec("product_snapshots", units_df, self.snapshots.write, "complete")
        ]

    def result(self) -> DataFrame:
        """Return all snapshots, with each product's rank and the snapshot's latest landing time (`as_of`)."""
        snapshots_df = self.snapshots.read()
        as_of_df = snapshots_df.groupBy("batch_id").agg(
            F.max("last_landed_at").alias("as_of")
        )
        ranked_df = with_rank(
            snapshots_df, ["batch_id"], "total_quantity_sold", "sales_rank"
        )
        return lookup_join(ranked_df, as_of_df, ["batch_id"]).drop("last_landed_at")


class SalesRollup(StreamJob):
    """Aggregates layout 2 sales at five grains in one query, so that all grains cover the same orders."""

    _KEYS = ("product_id", "client_id", "status")
    _GRAINS = {
        "total": (),
        "status": ("status",),
        "product": ("product_id",),
        "client": ("client_id",),
        "product_status": ("product_id", "status"),
    }
    _SCHEMA = """
        grain string, product_id string, client_id string, status string,
        order_count bigint, total_quantity bigint, total_sales double
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._versions = BatchTable(
            spark, f"{self.root}/rollup", self._SCHEMA, keep=RETAINED_VERSIONS
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        grouping_keys = concat_ws(
            ",", *[when(grouping(key) == 0, key) for key in self._KEYS]
        )
        grain = coalesce(
            *[
                when(grouping_keys == ",".join(keys), name)
                for name, keys in self._GRAINS.items()
            ]
        )
        sales_df = stream.groupingSets(
            [list(keys) for keys in self._GRAINS.values()], *self._KEYS
        ).agg(
            grain.alias("grain"),
            order_count(),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").alias("total_sales"),
        )
        return [QuerySpec("sales_rollup", sales_df, self._versions.write, "complete")]

    def result(self) -> DataFrame:
        rollup_df = self._versions.latest()
        if not rollup_df.isEmpty():
            return rollup_df
        # Grouping sets produce no grand total row for empty input.
        zero_total_df = rollup_df.agg(
            lit("total").alias("grain"), count("*").alias("order_count")
        )
        return rollup_df.unionByName(zero_total_df, allowMissingColumns=True)


def top_products_board(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the current leaderboard of the 20 best-selling products for each layout."""
    boards = {layout: ProductLeaderboard(spark, layout, out) for layout in LAYOUTS}
    run_concurrently(
        (board, stream_orders(spark, data_dir, layout))
        for layout, board in boards.items()
    )
    return union_layouts(lambda layout: boards[layout].result())


def publish_report_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish and return the ranked layout 2 top-products report as of the end of each landing quarter."""
    orders_df = read_orders(spark, data_dir, V2).select(
        *V2.product_keys, "quantity", *ARRIVAL_COLUMNS
    )
    snapshots_df = (
        ProductSnapshots(spark, root=out).backfill(orders_df, "quarter").result()
    )
    quarter = utc_period_start("as_of", "quarter").alias("snapshot_quarter")
    return snapshots_df.select(
        quarter, *V2.product_keys, "total_quantity_sold", "sales_rank"
    )


def sales_rollup_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return one snapshot of layout 2 sales in total and by status, product, client and (product, status)."""
    return SalesRollup(spark, root=out).run(stream_orders(spark, data_dir, V2)).result()
