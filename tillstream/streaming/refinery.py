"""Restartable medallion pipeline from landed CSV files to daily net sales, with row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillstream.functions.dates import order_day
from tillstream.functions.money import is_finite
from tillstream.functions.text import normalize_text
from tillstream.layouts import (
    COMMON_FIELDS,
    COMMON_SCHEMA,
    LAYOUTS,
    SOURCE_SCHEMA,
    Layout,
)
from tillstream.operators.lines import with_line_numbers, parse_orders_by_header
from tillstream.operators.tallies import (
    PARTIAL_AGGREGATE_SCHEMA,
    merge_partial_aggregates,
    to_partial_aggregates,
    finalize_aggregates,
)
from tillstream.operators.unify import union_layouts, union_all
from tillstream.sources.folders import watch_text
from tillstream.sources.replay import Landing
from tillstream.storage.scratch import resolve_output_folder, scratch_scope
from tillstream.storage.tables import BatchTable, MergeOnReadTable, upsert_by
from tillstream.streaming.job import RETAINED_VERSIONS, QuerySpec, StreamJob
from tillstream.streaming.state import KeyedStateStore

_ARRIVAL_TYPE = (
    "struct<landed_at: timestamp, layout: int, file_name: string, line_no: bigint>"
)


class MedallionPipeline(StreamJob):
    """Maintains four tables from the files in both landing folders, parsing each file by its own header.

    `raw` holds every row with its source metadata. `rejected` holds rows without an order ID, a finite amount or a
    valid date, with the rejection reason. An accepted row is *repeated* if it duplicates an earlier row, and
    *superseded* if a later, different row from either folder has the same order ID; `current` holds the rest.
    `report` counts the rows in each category and sums the completed current orders per order day. Rows are ordered
    by file arrival time, regardless of batch boundaries.

    The input is `watch_text` of both folders with a `layout` column. When replaying stored files, pass their
    `landings` so that rows keep their original source metadata.
    """

    _REPORT = """
        order_day date, raw_rows bigint, rejected_rows bigint, repeated_rows bigint, superseded_rows bigint,
        current_rows bigint, net_orders bigint, net_quantity bigint, net_sales double
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        landings: Mapping[Layout, Landing] | None = None,
    ):
        super().__init__(spark, root)
        self._landings = landings or {}
        self.raw = BatchTable(
            spark, f"{self.root}/raw", f"{SOURCE_SCHEMA}, {COMMON_SCHEMA}"
        )
        self.rejected = BatchTable(
            spark,
            f"{self.root}/rejected",
            f"{SOURCE_SCHEMA}, {COMMON_SCHEMA}, reason string",
        )
        self.current = MergeOnReadTable(
            spark, f"{self.root}/current", self.raw.schema, upsert_by("order_id")
        )
        self.report = BatchTable(
            spark, f"{self.root}/report", self._REPORT, keep=RETAINED_VERSIONS
        )
        self._versions = KeyedStateStore(
            spark,
            f"{self.root}/versions",
            f"{COMMON_SCHEMA}, arrival {_ARRIVAL_TYPE}",
            "order_id",
            _get_first_arrivals,
        )
        aggregate_schema = f"order_day date, kind string, {PARTIAL_AGGREGATE_SCHEMA}"
        self._tallies = BatchTable(
            spark, f"{self.root}/tallies", aggregate_schema, keep=2
        )

    def outputs(self, stream: DataFrame) -> list[QuerySpec]:
        return [QuerySpec("order_refinery", stream, self._refine)]

    def _refine(self, text_df: DataFrame, batch_id: int) -> None:
        self.raw.write(
            parse_orders_by_header(
                union_layouts(lambda layout: self._lines(text_df, layout))
            ),
            batch_id,
        )
        validated_df = self.raw.batch(batch_id).withColumn(
            "reason", _rejection_reason()
        )
        self.rejected.write(validated_df.dropna(subset="reason"), batch_id)

        accepted_df = validated_df.filter(col("reason").isNull())
        deliveries = accepted_df.withColumn(
            "arrival", struct("landed_at", "layout", "file_name", "line_no")
        )
        versions_before, versions_after = self._versions.before_and_after(
            deliveries, batch_id
        )
        self.current.write(_get_latest_versions(versions_after), batch_id)

        kind = when(col("reason").isNull(), "accepted").otherwise("rejected")
        partial_aggregates = [
            self._tallies.latest(before=batch_id),
            to_partial_aggregates(
                validated_df, order_day().alias("order_day"), kind.alias("kind")
            ),
            _compute_order_aggregates(
                versions_before, _get_latest_versions(versions_before), sign=-1
            ),
            _compute_order_aggregates(
                versions_after, self.current.changes.batch(batch_id), sign=1
            ),
        ]
        self._tallies.write(
            merge_partial_aggregates(
                union_all(partial_aggregates), "order_day", "kind"
            ),
            batch_id,
        )
        self.report.write(_build_daily_report(self._tallies.batch(batch_id)), batch_id)

    def _lines(self, text_df: DataFrame, layout: Layout) -> DataFrame:
        lines = with_line_numbers(text_df.filter(col("layout") == layout.number))
        return (
            self._landings[layout].restore(lines) if layout in self._landings else lines
        )

    def result(self) -> DataFrame:
        """Return the latest version of the daily report."""
        return self.report.latest()


def _rejection_reason() -> Column:
    return (
        when(col("order_id").isNull(), "missing_order_id")
        .when(~coalesce(is_finite("total_amount"), lit(False)), "bad_amount")
        .when(order_day().isNull(), "bad_order_date")
    )


def _get_first_arrivals(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*COMMON_FIELDS).agg(F.min("arrival").alias("arrival"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = max_by(struct("arrival.*", *COMMON_FIELDS), "arrival").alias("last")
    return versions.groupBy("order_id").agg(latest).select("last.*")


def _compute_order_aggregates(
    versions: DataFrame, current_orders: DataFrame, sign: int
) -> DataFrame:
    day = order_day().alias("order_day")
    kind = when(normalize_text("status") == "completed", "net").otherwise("open")
    version_aggregates = to_partial_aggregates(
        versions, day, lit("version").alias("kind"), sign=sign
    )
    return version_aggregates.union(
        to_partial_aggregates(current_orders, day, kind, sign=sign)
    )


def _build_daily_report(aggregates: DataFrame) -> DataFrame:
    def sum_for(*kinds: str, column: str = "orders") -> Column:
        return coalesce(F.sum(when(col("kind").isin(*kinds), col(column))), lit(0))

    return (
        finalize_aggregates(aggregates, "order_day", "kind")
        .groupBy("order_day")
        .agg(
            sum_for("accepted", "rejected").alias("raw_rows"),
            sum_for("rejected").alias("rejected_rows"),
            (sum_for("accepted") - sum_for("version")).alias("repeated_rows"),
            (sum_for("version") - sum_for("net", "open")).alias("superseded_rows"),
            sum_for("net", "open").alias("current_rows"),
            sum_for("net").alias("net_orders"),
            sum_for("net", column="units").alias("net_quantity"),
            sum_for("net", column="sales").alias("net_sales"),
        )
    )


def refine_landed_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay both layouts' stored files through the pipeline and return daily net sales with reconciliation counts."""
    root = resolve_output_folder(spark, out, "refinery")
    with scratch_scope():
        landings = {
            layout: Landing.of_feed(spark, data_dir, layout, out) for layout in LAYOUTS
        }
        text_stream = union_layouts(
            lambda layout: watch_text(spark, landings[layout].land())
        )
        return MedallionPipeline(spark, root, landings).run(text_stream).result()
