"""Alerts on layout 2 orders. Alerts are appended once and never retracted, so batches must arrive oldest first."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, when

from tillstream.functions.dates import shift_timestamp
from tillstream.functions.money import (
    to_exact_amount,
    make_exact_amount,
    scaled_amount_exceeds,
    is_positive,
    safe_ratio,
)
from tillstream.functions.text import normalize_text
from tillstream.layouts import ARRIVAL_COLUMNS, V2
from tillstream.operators.running import running, sum_preceding
from tillstream.operators.unify import union_all
from tillstream.sources.feeds import stream_orders
from tillstream.storage.scratch import materialize
from tillstream.storage.tables import BatchTable
from tillstream.streaming.job import QuerySpec, StreamJob
from tillstream.streaming.state import KeyedStateStore


class UnusualOrderAlerts(StreamJob):
    """Alerts on orders whose amount exceeds `factor` times the mean of the client's previous amounts.

    A client must have at least `min_history` previous rows. Only finite, positive amounts count, in exact cents.
    The only state kept between batches is a count and a sum per client.
    """

    _SCHEMA = """
        file_name string, line_no bigint, order_id bigint, client_id string,
        total_amount double, earlier_rows bigint, earlier_mean double
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        factor: int = 5,
        min_history: int = 5,
    ):
        super().__init__(spark, root)
        self._factor = factor
        self._min_history = min_history
        self._histories = KeyedStateStore(
            spark,
            f"{self.root}/histories",
            "client_id string, rows bigint, cents decimal(38,2), vast double",
            key="client_id",
            summarise=self._add_up,
        )
        self._alerts = BatchTable(spark, f"{self.root}/alerts", self._SCHEMA)

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        valid_df = stream.filter(
            col("client_id").isNotNull() & is_positive("total_amount")
        )
        orders_df = valid_df.select(
            *ARRIVAL_COLUMNS, "order_id", "client_id", "total_amount"
        )
        return [QuerySpec("unusual_orders", orders_df, self._alert)]

    def _alert(self, batch_df: DataFrame, batch_id: int) -> None:
        amount = to_exact_amount("total_amount")
        orders_df = batch_df.withColumns(
            {"rows": lit(1), "cents": amount["cents"], "vast": amount["vast"]}
        )
        history_df = self._histories.earlier(
            self._histories.record(orders_df, batch_id), batch_id
        )
        # State rows have null arrival columns, so they sort before the client's new orders and seed the running sums.
        running_totals_df = running(
            orders_df.unionByName(history_df, allowMissingColumns=True),
            ["client_id"],
            ARRIVAL_COLUMNS,
            earlier_rows=sum_preceding("rows"),
            earlier_cents=sum_preceding("cents"),
            earlier_vast=sum_preceding("vast"),
        )
        order_amount = make_exact_amount(col("cents"), col("vast"))
        prior_total = make_exact_amount(col("earlier_cents"), col("earlier_vast"))
        alerts_df = running_totals_df.filter(
            col("landed_at").isNotNull()
            & (col("earlier_rows") >= self._min_history)
            & scaled_amount_exceeds(
                order_amount, col("earlier_rows"), prior_total, self._factor
            )
        )
        cols = {
            "total_amount": order_amount["value"],
            "earlier_mean": safe_ratio(prior_total["value"], "earlier_rows"),
        }
        self._alerts.write(alerts_df.withColumns(cols), batch_id)

    @staticmethod
    def _add_up(orders_df: DataFrame) -> DataFrame:
        return orders_df.groupBy("client_id").agg(
            *[F.sum(name).alias(name) for name in ("rows", "cents", "vast")]
        )

    def result(self) -> DataFrame:
        return self._alerts.rows()


class OverdueOrderAlerts(StreamJob):
    """Alerts on orders that are neither completed nor cancelled within `timeout` of first becoming pending.

    The current time is the latest landing time of any row, so an order can become overdue without receiving
    another event. Each batch writes the newly overdue orders and those that are still pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        timeout: timedelta = timedelta(days=14),
    ):
        super().__init__(spark, root)
        self._patience = timeout
        self._milestones = KeyedStateStore(
            spark,
            f"{self.root}/milestones",
            "order_id bigint, pending_since timestamp, settled_at timestamp",
            key="order_id",
            summarise=self._earliest,
        )
        schema = "order_id bigint, pending_since timestamp, due_at timestamp"
        self._waiting = BatchTable(spark, f"{self.root}/waiting", schema, keep=2)
        self._alerts = BatchTable(spark, f"{self.root}/alerts", schema)

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        status = normalize_text("status")
        landed_at = col("landed_at")
        events_df = stream.select(
            "order_id",
            "landed_at",
            when(status == "pending", landed_at).alias("pending_since"),
            when(status.isin("completed", "cancelled"), landed_at).alias("settled_at"),
        )
        return [QuerySpec("overdue_orders", events_df, self._alert)]

    def _alert(self, events_df: DataFrame, batch_id: int) -> None:
        now_micros = events_df.agg(F.max(unix_micros("landed_at"))).first()[0]
        status_events_df = events_df.dropna(subset="order_id").dropna(
            "all", subset=["pending_since", "settled_at"]
        )
        updates_df = self._milestones.record(status_events_df, batch_id)
        prior_state_df = self._milestones.earlier(
            updates_df.dropna(subset="pending_since"), batch_id
        )
        pending_df = self._waiting.latest(before=batch_id)

        state_dfs = [
            updates_df,
            prior_state_df.withColumn("was_pending", col("pending_since").isNotNull()),
            pending_df.select(
                "order_id", "pending_since", lit(True).alias("was_waiting")
            ),
        ]
        orders_df = self._earliest(
            union_all(state_dfs, fill_missing=True),
            # A previously pending order that is no longer in the waiting table was already settled or alerted on.
            ((count_if("was_pending") > 0) & (count_if("was_waiting") == 0)).alias(
                "is_done"
            ),
        ).withColumn("due_at", shift_timestamp("pending_since", self._patience))

        not_settled_in_time = col("settled_at").isNull() | (
            col("settled_at") > col("due_at")
        )
        unsettled_df = materialize(
            orders_df.filter(
                col("due_at").isNotNull() & not_settled_in_time & ~col("is_done")
            )
        )
        is_overdue = (
            unix_micros("due_at") < now_micros if now_micros is not None else lit(False)
        )
        self._alerts.write(unsettled_df.filter(is_overdue), batch_id)
        self._waiting.write(unsettled_df.filter(~is_overdue), batch_id)

    @staticmethod
    def _earliest(events_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return events_df.groupBy("order_id").agg(
            F.min("pending_since").alias("pending_since"),
            F.min("settled_at").alias("settled_at"),
            *extra_aggs,
        )

    def result(self) -> DataFrame:
        return self._alerts.rows()


def unusual_order_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return orders worth more than five times the mean of the client's previous orders."""
    return (
        UnusualOrderAlerts(spark, root=out)
        .run(stream_orders(spark, data_dir, V2))
        .result()
    )


def overdue_pending_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return pending orders that were neither completed nor cancelled within 14 days."""
    return (
        OverdueOrderAlerts(spark, root=out)
        .run(stream_orders(spark, data_dir, V2))
        .result()
    )
