"""Streaming upserts into keyed tables: orders, status history, net sales and clients.

Each batch writes only the keys it affects, based on the table state before that batch. Replays are
therefore idempotent, and readers only ever see complete batches.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from tillstream.functions.dates import utc_period_start
from tillstream.functions.text import code_key, normalize_text, trimmed
from tillstream.layouts import ARRIVAL_COLUMNS, V1, V2, Layout
from tillstream.operators.reports import client_measures
from tillstream.operators.tallies import (
    PARTIAL_AGGREGATE_SCHEMA,
    merge_partial_aggregates,
    to_partial_aggregates,
    finalize_aggregates,
)
from tillstream.operators.unify import union_all
from tillstream.operators.versions import (
    ARRIVAL_TYPE,
    get_current_versions,
    get_first_arrivals,
    build_status_periods,
    with_arrival,
)
from tillstream.sources.feeds import read_orders, stream_orders
from tillstream.storage.tables import MergeOnReadTable, upsert_by
from tillstream.streaming.job import QuerySpec, StreamJob
from tillstream.streaming.state import KeyedStateStore, aggregate_with_new_flag


class VersionedOrdersJob(StreamJob):
    """Base class for jobs that store every order version and call `update` with the orders each batch affects."""

    name: str

    def __init__(self, spark: SparkSession, layout: Layout, root: str | None):
        super().__init__(spark, root)
        self.layout = layout
        self._versions = KeyedStateStore(
            spark,
            f"{self.root}/versions",
            f"{layout.schema.toDDL()}, arrival {ARRIVAL_TYPE}",
            key="order_id",
            summarise=lambda orders_df: get_first_arrivals(orders_df, layout),
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        orders_df = with_arrival(stream.filter(col("order_id").isNotNull()))
        return [QuerySpec(self.name, orders_df, self._take)]

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update(*self._versions.before_and_after(batch_df, batch_id), batch_id)

    @abstractmethod
    def update(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        """Apply a batch, given all versions of the affected orders before and after it."""


class CurrentOrders(VersionedOrdersJob):
    """Maintains the current version of each order. Batches may arrive out of order."""

    name = "current_orders"

    def __init__(
        self, spark: SparkSession, layout: Layout = V2, root: str | None = None
    ):
        super().__init__(spark, layout, root)
        schema = f"{layout.schema.toDDL()}, version_count bigint, first_landed_at timestamp, updated_at timestamp"
        self._orders = MergeOnReadTable(
            spark, f"{self.root}/orders", schema, upsert_by("order_id")
        )

    def update(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        self._orders.write(get_current_versions(after_df, self.layout), batch_id)

    def result(self) -> DataFrame:
        return self._orders.read()


class OrderStatusHistory(VersionedOrdersJob):
    """Maintains each order's status history (SCD Type 2). A batch closes open periods and inserts new ones.

    Batches must arrive in chronological order, so that no period ever needs to be deleted.
    """

    name = "status_history"

    def __init__(
        self, spark: SparkSession, layout: Layout = V2, root: str | None = None
    ):
        super().__init__(spark, layout, root)
        schema = "order_id bigint, period_no int, status string, valid_from timestamp, valid_to timestamp"
        self._periods = MergeOnReadTable(
            spark, f"{self.root}/periods", schema, upsert_by("order_id", "period_no")
        )

    def update(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        self._periods.write(build_status_periods(after_df), batch_id)

    def result(self) -> DataFrame:
        return self._periods.read()


class NetSales(VersionedOrdersJob):
    """Maintains layout 2 sales per product, counting each order once and only while its status is completed.

    Each batch retracts the previous contribution of its orders and adds their current contribution.
    """

    name = "net_sales"

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, V2, root)
        schema = f"product_id string, {PARTIAL_AGGREGATE_SCHEMA}"
        self._totals = MergeOnReadTable(
            spark,
            f"{self.root}/totals",
            schema,
            lambda df: merge_partial_aggregates(df, "product_id"),
        )

    def update(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        deltas_df = union_all(
            to_partial_aggregates(
                get_current_versions(versions_df, V2).filter(
                    normalize_text("status") == "completed"
                ),
                "product_id",
                sign=sign,
            )
            for versions_df, sign in ((before_df, -1), (after_df, 1))
        )
        self._totals.write(merge_partial_aggregates(deltas_df, "product_id"), batch_id)

    def result(self) -> DataFrame:
        return finalize_aggregates(self._totals.read(), "product_id").toDF(
            "product_id", "order_count", "net_quantity", "net_sales"
        )


class ClientTotals(StreamJob):
    """Maintains running layout 2 totals per client, emitting and upserting only the clients that a batch changes.

    Use this when there are too many clients for the client report, which rewrites and sorts them all after each batch.
    """

    _SCHEMA = """
        client_id string, change_kind string,
        total_spent double, order_count bigint, avg_order_value double, last_landed_at timestamp
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._clients = MergeOnReadTable(
            spark,
            f"{self.root}/clients",
            self._SCHEMA,
            upsert_by("client_id"),
            keep_changes=True,
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        last_landed_at = F.max("landed_at").alias("last_landed_at")
        totals_df = aggregate_with_new_flag(
            stream, V2.client_keys, *client_measures(V2), last_landed_at
        )
        changes_df = totals_df.withColumn(
            "change_kind", when(col("is_new"), "insert").otherwise("update")
        )
        return [QuerySpec("client_totals", changes_df, self._clients.write, "update")]

    def changes(self) -> DataFrame:
        """Return the change log: every emitted row with its `batch_id`."""
        return self._clients.changes.read()

    def result(self) -> DataFrame:
        """Return one row per client, with the same columns as the client report."""
        return self._clients.read().drop("change_kind", "last_landed_at")


class ClientDimension(StreamJob):
    """Maintains one row per layout 1 client with its latest name (SCD Type 1). Batches may arrive out of order.

    Client ids are trimmed and uppercased before matching. A blank name never overwrites an existing one.
    """

    _SEEN = "first_seen_at timestamp, last_seen_at timestamp"

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._names = KeyedStateStore(
            spark,
            f"{self.root}/names",
            f"client_id string, client_name string, first_seen_at timestamp, arrival {ARRIVAL_TYPE}",
            key="client_id",
            summarise=self._first_and_last_use,
        )
        self._clients = MergeOnReadTable(
            spark,
            f"{self.root}/clients",
            f"client_id string, client_name string, name_count bigint, {self._SEEN}",
            upsert_by("client_id"),
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        client_records_df = stream.select(
            code_key("client_id").alias("client_id"),
            trimmed("client_name").alias("client_name"),
            col("landed_at").alias("first_seen_at"),
            *ARRIVAL_COLUMNS,
        )
        return [
            QuerySpec(
                "client_directory",
                with_arrival(client_records_df).dropna(subset="client_id"),
                self._merge,
            )
        ]

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        _, names_df = self._names.before_and_after(batch_df, batch_id)
        name_arrival = when(col("client_name").isNotNull(), col("arrival"))
        clients_df = names_df.groupBy("client_id").agg(
            max_by("client_name", name_arrival).alias("client_name"),
            count("client_name").alias("name_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("arrival.landed_at").alias("last_seen_at"),
        )
        self._clients.write(clients_df, batch_id)

    @staticmethod
    def _first_and_last_use(client_records_df: DataFrame) -> DataFrame:
        return client_records_df.groupBy("client_id", "client_name").agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("arrival").alias("arrival"),
        )

    def result(self) -> DataFrame:
        return self._clients.read()


def current_orders_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert each batch into the orders table and return the current version of every layout 2 order."""
    return (
        CurrentOrders(spark, root=out).run(stream_orders(spark, data_dir, V2)).result()
    )


def order_status_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the periods that every layout 2 order spent in each status."""
    return (
        OrderStatusHistory(spark, root=out)
        .run(stream_orders(spark, data_dir, V2))
        .result()
    )


def net_sales_by_product(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return sales per product for currently completed orders, net of duplicates, corrections and returns."""
    return NetSales(spark, root=out).run(stream_orders(spark, data_dir, V2)).result()


def client_totals_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the running totals of the clients inserted or updated in each landing quarter."""
    orders_df = read_orders(spark, data_dir, V2).select(
        "client_id", "order_id", "total_amount", *ARRIVAL_COLUMNS
    )
    changes_df = ClientTotals(spark, root=out).backfill(orders_df, "quarter").changes()
    quarter = utc_period_start("last_landed_at", "quarter").alias("batch_quarter")
    return changes_df.select(
        quarter,
        "client_id",
        "change_kind",
        "total_spent",
        "order_count",
        "avg_order_value",
    )


def client_directory_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return one row per layout 1 client, with its latest name."""
    return (
        ClientDimension(spark, root=out)
        .run(stream_orders(spark, data_dir, V1))
        .result()
    )
