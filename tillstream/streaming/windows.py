"""Windowed aggregates of layout 2 sales by order date: finalized daily totals, sliding windows and client sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    trunc,
    when,
    window,
)

from tillstream.functions.dates import order_day, utc_day
from tillstream.functions.money import EXACT_AMOUNT_TYPE, to_exact_amount, exact_sum
from tillstream.layouts import V2
from tillstream.operators.reports import order_count
from tillstream.sources.feeds import orders_schema, stream_orders
from tillstream.storage.tables import AppendOnlyTable, MergeOnReadTable, upsert_by
from tillstream.streaming.job import QuerySpec, StreamJob


class FinalizedDailySales(StreamJob):
    """Appends each order day's sales once, after `grace_days` of allowed lateness. Batches must arrive oldest first.

    The watermark is based on landing time rather than order date, which can be off by years. A row is on time
    if it lands in the window from the start of its order day to the end of the grace period. The watermark
    closes that window as soon as any row lands after it.
    """

    _SCHEMA = (
        "order_day date, order_count bigint, total_quantity bigint, total_sales double"
    )

    def __init__(
        self, spark: SparkSession, root: str | None = None, grace_days: int = 7
    ):
        super().__init__(spark, root)
        self._grace_days = grace_days
        self._days = AppendOnlyTable(spark, f"{self.root}/days", self._SCHEMA)
        self._set_aside = AppendOnlyTable(
            spark, f"{self.root}/set_aside", orders_schema(V2).add("reason", "string")
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [
            QuerySpec(
                "closed_days", self._daily_sales(stream), self._days, few_groups=True
            ),
            QuerySpec("rows_set_aside", self._not_on_time(stream), self._set_aside),
        ]

    def _daily_sales(self, orders_df: DataFrame) -> DataFrame:
        windowed_df = (
            orders_df.select(
                "landed_at",
                "order_id",
                "quantity",
                "total_amount",
                order_day().alias("order_day"),
            )
            .withWatermark("landed_at", "0 seconds")
            .withColumn(
                "window", window("landed_at", f"{self._grace_days + 1} days", "1 day")
            )
        )
        # Use null-safe equality, or Spark could filter out rows with a null order day before they advance the watermark.
        on_time_df = windowed_df.filter(
            utc_day("window.start").eqNullSafe(col("order_day"))
        )
        sales_df = on_time_df.groupBy("window", "order_day").agg(
            order_count(),
            F.sum("quantity").alias("total_quantity"),
            F.sum("total_amount").alias("total_sales"),
        )
        return sales_df.drop("window")

    def _not_on_time(self, orders_df: DataFrame) -> DataFrame:
        lag_days = datediff(utc_day("landed_at"), order_day())
        reason = (
            when(lag_days.isNull(), "undated")
            .when(lag_days < 0, "future_dated")
            .when(lag_days > self._grace_days, "late")
        )
        return orders_df.withColumn("reason", reason).dropna(subset="reason")

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows excluded from daily sales, with their `reason`: undated, future_dated or late."""
        return self._set_aside.read()

    def result(self) -> DataFrame:
        return self._days.read()


class SlidingWindowSales(StreamJob):
    """Maintains sales per product in sliding windows that span `weeks` weeks and start every Monday.

    There is no watermark, so late rows are accepted and windows never close. The stream upserts the weekly totals
    that a batch changes, and windows are summed from them on read. This needs far less state than overlapping windows.
    """

    _SCHEMA = f"week date, product_id string, order_count bigint, total_quantity bigint, sales {EXACT_AMOUNT_TYPE}"

    def __init__(self, spark: SparkSession, root: str | None = None, weeks: int = 4):
        super().__init__(spark, root)
        self._days_back = [7 * week for week in range(weeks)]
        self._weeks = MergeOnReadTable(
            spark, f"{self.root}/weeks", self._SCHEMA, upsert_by("week", "product_id")
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        sales = exact_sum(to_exact_amount("total_amount")).alias("sales")
        weekly_df = (
            stream.withColumn("week", trunc(order_day(), "week"))
            .dropna(subset="week")
            .groupBy("week", "product_id")
            .agg(order_count(), F.sum("quantity").alias("total_quantity"), sales)
        )
        return [QuerySpec("weekly_sales", weekly_df, self._weeks.write, "update")]

    def result(self) -> DataFrame:
        return (
            self._weeks.read()
            .withColumn(
                "window_start",
                explode(array(*[date_sub("week", days) for days in self._days_back])),
            )
            .groupBy("window_start", "product_id")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("total_quantity").alias("total_quantity"),
                exact_sum("sales")["value"].alias("product_sales"),
            )
        )


class ClientSessions(StreamJob):
    """Groups each client's order days into sessions, starting a new one after a gap longer than `gap_days`.

    Late rows are never dropped, so one can extend a session or merge two. A streaming session window could only
    do that by emitting all sessions after every batch. Instead, each batch writes only the sessions of its own rows,
    and the table merges those that overlap or fall within the gap. Sessions are days apart, so even a hot key has few.
    """

    _SCHEMA = "client_id string, first_day date, last_day date, order_count bigint, total_spent double"

    def __init__(self, spark: SparkSession, root: str | None = None, gap_days: int = 7):
        super().__init__(spark, root)
        self._gap_days = gap_days
        self._sessions = MergeOnReadTable(
            spark, f"{self.root}/sessions", self._SCHEMA, self._join_spells
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        orders_df = stream.select(
            "client_id", order_day().alias("first_day"), "order_id", "total_amount"
        )
        return [
            QuerySpec(
                "client_sessions",
                orders_df.dropna(subset=["client_id", "first_day"]),
                self._add_spells,
            )
        ]

    def _add_spells(self, orders_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day to limit skew: a task gets at most one row per client per day.
        daily_df = orders_df.groupBy("client_id", "first_day").agg(
            order_count(), F.sum("total_amount").alias("total_spent")
        )
        self._sessions.write(
            self._join_spells(daily_df.withColumn("last_day", col("first_day"))),
            batch_id,
        )

    def _join_spells(self, sessions_df: DataFrame) -> DataFrame:
        client_window = Window.partitionBy("client_id").orderBy("first_day")
        max_previous_end = F.max("last_day").over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "opens", datediff("first_day", max_previous_end) > self._gap_days
            )
            .withColumn("spell", count_if("opens").over(client_window))
            .groupBy("client_id", "spell")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                F.sum("order_count").alias("order_count"),
                F.sum("total_spent").alias("total_spent"),
            )
        )

    def result(self) -> DataFrame:
        return self._sessions.read()


def daily_sales_closed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the finalized sales for each order day, counting the rows that landed within seven days."""
    return (
        FinalizedDailySales(spark, root=out)
        .run(stream_orders(spark, data_dir, V2))
        .result()
    )


def sliding_product_sales(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return sales per product in four-week sliding windows that start every Monday."""
    return (
        SlidingWindowSales(spark, root=out)
        .run(stream_orders(spark, data_dir, V2))
        .result()
    )


def client_order_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each client's order sessions. A gap of more than seven days between orders ends a session."""
    return (
        ClientSessions(spark, root=out).run(stream_orders(spark, data_dir, V2)).result()
    )
