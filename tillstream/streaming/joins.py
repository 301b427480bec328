"""Streaming joins between the layout 1 and layout 2 feeds."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from tillstream.functions.dates import to_micros
from tillstream.layouts import ARRIVAL_COLUMNS, LAYOUTS, V1, V2, Layout
from tillstream.operators.reports import is_high_value
from tillstream.operators.running import last_preceding, next_value, running
from tillstream.operators.time_joins import as_of_join, left_join_within
from tillstream.operators.versions import ARRIVAL_TYPE, with_arrival
from tillstream.sources.feeds import stream_unified_orders
from tillstream.storage.scratch import materialize
from tillstream.storage.tables import BatchTable
from tillstream.streaming.job import QuerySpec, StreamJob
from tillstream.streaming.state import KeyedStateStore

# Sentinel in microseconds: later than any arrival time, with enough headroom to avoid long overflow.
_MAX_TIMESTAMP = 2**62


class LayoutMatcher(StreamJob):
    """Left-joins each layout 1 row to the layout 2 rows with the same order ID that arrive within `tolerance` of it.

    The input is the union of both feeds with a `layout` column. Each feed must be in arrival order, but one
    may lag the other. A layout 1 row is emitted once, with all its matches or as unmatched, when both feeds
    have passed the end of its join window. Each batch is stored once, and a small index of batch time ranges
    determines which ones to re-read. While either feed is idle, the watermark stalls and no batches are re-read.

    Spark's stream-stream join never emits the last unmatched rows once the feeds end, and processes all rows
    of a join key in one task. Here `finish` flushes those rows, and skewed keys are spread across tasks.
    """

    _ROWS = "layout int, order_id bigint, file_name string, line_no bigint, landed_at timestamp"
    _SPANS = "stored_in bigint, layout int, oldest bigint, newest bigint"
    _MATCHES = """
        order_id bigint, v1_file_name string, v1_line_no bigint, v1_landed_at timestamp,
        v2_file_name string, v2_line_no bigint, v2_landed_at timestamp
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        tolerance: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, root)
        self._tolerance = tolerance
        self._rows = BatchTable(spark, f"{self.root}/rows", self._ROWS)
        self._spans = BatchTable(spark, f"{self.root}/spans", self._SPANS, keep=2)
        self._matches = BatchTable(spark, f"{self.root}/matches", self._MATCHES)

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [
            QuerySpec(
                "layout_matches", stream.select(*self._rows.schema.names), self._take
            )
        ]

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.write(batch_df, batch_id)
        landed_us = unix_micros("landed_at")
        new_spans = (
            self._rows.batches([batch_id])
            .groupBy("batch_id", "layout")
            .agg(F.min(landed_us), F.max(landed_us))
        )
        previous_spans = self._spans.latest(before=batch_id)
        previous_watermark = self._decided_until(previous_spans.collect())
        can_still_match = col("newest") >= previous_watermark - to_micros(
            self._tolerance
        )
        self._spans.write(
            previous_spans.filter(can_still_match).union(new_spans).repartition(1),
            batch_id,
        )
        spans = self._spans.batch(batch_id).collect()
        self._decide(spans, previous_watermark, self._decided_until(spans), batch_id)

    def finish(self) -> Self:
        """Flush all pending rows once both feeds have ended.

        The output is written under the next batch ID, so it is overwritten if the feeds resume.
        """
        spans = self._spans.latest().collect()
        self._decide(
            spans,
            self._decided_until(spans),
            _MAX_TIMESTAMP,
            max(self._spans.batch_ids(), default=-1) + 1,
        )
        return self

    def _decided_until(self, spans: Sequence[Row]) -> int:
        """Return the watermark in microseconds: layout 1 rows older than this cannot get any more matches."""
        end_times = [
            [span.newest for span in spans if span.layout == layout.number]
            for layout in LAYOUTS
        ]
        return (
            min(map(max, end_times)) - to_micros(self._tolerance)
            if all(end_times)
            else -_MAX_TIMESTAMP
        )

    def _decide(
        self, spans: Sequence[Row], start: int, end: int, batch_id: int
    ) -> None:
        """Join and emit the layout 1 rows that arrived in [`start`, `end`), plus any late rows in this batch."""

        def get_pending_start(span: Row) -> int:
            return (
                span.oldest if span.stored_in == batch_id else max(span.oldest, start)
            )

        landed_us = unix_micros("landed_at")
        tolerance_us = to_micros(self._tolerance)
        v1_spans = [
            span
            for span in spans
            if span.layout == V1.number
            and get_pending_start(span) <= min(span.newest, end - 1)
        ]
        lower = (
            min(map(get_pending_start, v1_spans), default=_MAX_TIMESTAMP) - tolerance_us
        )
        upper = end + tolerance_us
        v2_spans = [
            span
            for span in spans
            if span.layout == V2.number
            and span.newest >= lower
            and span.oldest <= upper
        ]
        left_df, right_df = (
            self._rows.batches({span.stored_in for span in group})
            for group in (v1_spans, v2_spans)
        )
        is_ready = (landed_us < end) & (
            (landed_us >= start) | (col("batch_id") == batch_id)
        )
        self._matches.write(
            self._match(
                left_df.filter(is_ready),
                right_df.filter(landed_us.between(lower, upper)),
            ),
            batch_id,
        )

    def _match(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        def select_layout(df: DataFrame, layout: Layout) -> DataFrame:
            arrival_columns = [
                col(name).alias(f"v{layout.number}_{name}") for name in ARRIVAL_COLUMNS
            ]
            return df.filter(col("layout") == layout.number).select(
                "order_id", *arrival_columns
            )

        return left_join_within(
            select_layout(left_df, V1),
            select_layout(right_df, V2),
            "order_id",
            "v1_landed_at",
            "v2_landed_at",
            self._tolerance,
        )

    def result(self) -> DataFrame:
        return self._matches.rows()


class NamedHighValueOrders(StreamJob):
    """Enriches high-value layout 2 orders, which have no client name, with the name as of their arrival time.

    The input is `stream_unified_orders`, with layout 1 rows in arrival order. A state store holds the history
    of client name changes, and each batch looks up only the clients it contains.
    """

    _SCHEMA = """
        file_name string, line_no bigint, order_id bigint, client_id string, client_name string,
        product_name string, total_amount double, status string
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        schema = f"client_id string, client_name string, arrival {ARRIVAL_TYPE}"
        self._names = KeyedStateStore(
            spark,
            f"{self.root}/names",
            schema,
            key="client_id",
            summarise=self._name_changes,
        )
        self._feed = BatchTable(spark, f"{self.root}/orders", self._SCHEMA)

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        has_id_and_name = col("client_id").isNotNull() & col("client_name").isNotNull()
        filtered_df = stream.filter(
            when(col("layout") == V1.number, has_id_and_name).otherwise(
                is_high_value(V2)
            )
        )
        df = filtered_df.select("layout", "landed_at", *self._feed.schema.names)
        return [QuerySpec("named_high_value_orders", df, self._name_clients)]

    def _name_clients(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        name_records, orders = (
            batch_df.filter(col("layout") == layout.number) for layout in LAYOUTS
        )
        changes = self._names.record(with_arrival(name_records), batch_id).union(
            self._names.earlier(orders, batch_id)
        )
        names = changes.select("client_id", "client_name", "arrival.*")
        enriched_df = as_of_join(
            orders.drop("client_name"),
            names,
            "client_id",
            "landed_at",
            "client_name",
            ARRIVAL_COLUMNS[1:],
        )
        self._feed.write(enriched_df, batch_id)

    @staticmethod
    def _name_changes(name_records: DataFrame) -> DataFrame:
        """Return the name changes plus each client's latest record, as a later batch may tie with its timestamp."""
        latest = F.max(struct("arrival", "client_name")).alias("last")
        history = materialize(
            name_records.groupBy("client_id", "arrival.landed_at")
            .agg(latest)
            .select("client_id", "last.*")
        )
        window_columns = {
            "was": last_preceding("client_name"),
            "later": next_value("arrival"),
        }
        windowed_df = running(history, ["client_id"], ["arrival"], **window_columns)
        is_change = ~col("client_name").eqNullSafe(col("was"))
        return windowed_df.filter(is_change | col("later").isNull()).select(
            *history.columns
        )

    def result(self) -> DataFrame:
        return self._feed.rows()


def match_layout_streams(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Left-join each layout 1 row to the layout 2 rows with the same order ID that arrived within 48 hours of it."""
    return (
        LayoutMatcher(spark, root=out)
        .run(stream_unified_orders(spark, data_dir))
        .finish()
        .result()
    )


def high_value_orders_named(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the layout 2 orders above 100, enriched with the layout 1 client name as of their arrival time."""
    return (
        NamedHighValueOrders(spark, root=out)
        .run(stream_unified_orders(spark, data_dir))
        .result()
    )
