"""Erase the PII (ids and names) of inactive clients from stored orders while preserving all sales data."""

import warnings
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64
from pyspark.sql.types import StructType

from tillstream.functions.text import code_key
from tillstream.layouts import COMMON_SCHEMA, SOURCE_SCHEMA
from tillstream.operators.skew import lookup_join, split_by_bloom_filter
from tillstream.sources.feeds import read_unified_orders
from tillstream.storage.scratch import (
    resolve_output_folder,
    scratch_scope,
    materialize_with_size,
)
from tillstream.storage.tables import BatchTable

PII_FIELDS = ("client_id", "client_name")


class OrderStore:
    """A versioned table of orders from both layouts under `root`, with an `audit` record of counts per version.

    Readers see the version with the latest audit record, which is written only after that version is validated.
    Earlier versions are then deleted if this instance wrote them. Versions from other runs are never deleted here:
    `stale_folders` lists them, and each erasure warns until an operator removes them.
    """

    _AUDIT = "active_since timestamp, row_count bigint, erased_rows bigint, client_ids bigint, client_names bigint"

    def __init__(self, spark: SparkSession, root: str):
        self._versions = BatchTable(
            spark, f"{root}/orders", f"{SOURCE_SCHEMA}, {COMMON_SCHEMA}, erased boolean"
        )
        self.audit = BatchTable(spark, f"{root}/audit", self._AUDIT)
        self._published_totals: dict[int, Row] = {}

    def store(self, orders: DataFrame) -> None:
        """Write the orders, with PII intact, as the initial version. Do nothing if a version is already published."""
        if not self.audit.batch_ids():
            observation = Observation()
            self._versions.write(
                orders.withColumn("erased", lit(False)).observe(
                    observation, *self._measures()
                ),
                0,
            )
            self._publish(0, None, Row(**observation.get))

    def read(self) -> DataFrame:
        return self._versions.batch(self._published())

    def erase_inactive(self, active_since: datetime) -> None:
        """Erase the PII of clients with no rows landed at or after `active_since`.

        A row without a client id is treated as a separate client. Ids are trimmed and uppercased for comparison.
        Scratch tables that contain ids are deleted before this method returns.
        """
        orders = self.read()
        version = self._published() + 1
        is_recent = col("landed_at") >= active_since
        with scratch_scope():
            keyed = orders.withColumn("client", code_key("client_id"))
            by_client = keyed.dropna(subset="client").groupBy("client")
            is_inactive = (count_if(is_recent) == 0).alias("is_inactive")
            inactive, size_bytes = materialize_with_size(
                by_client.agg(is_inactive).filter("is_inactive")
            )
            # Most rows belong to active clients, so use a Bloom filter to keep them out of the join's shuffle.
            candidates, unmatched = split_by_bloom_filter(
                keyed, inactive, ["client"], lookup_bytes=size_bytes
            )
            flagged = unmatched.unionByName(
                lookup_join(candidates, inactive, ["client"], "left"),
                allowMissingColumns=True,
            )
            is_active = col("client").isNotNull() & col("is_inactive").isNull()
            is_erased = col("erased") | ~(is_active | is_recent)
            redacted_cols = {
                name: when(~is_erased, col(name)) for name in PII_FIELDS
            } | {"erased": is_erased}
            self._versions.write(flagged.withColumns(redacted_cols), version)
        before = self._published_totals.get(version - 1) or self._totals(version - 1)
        after = self._totals(version)
        if (before.row_count, before.checksum) != (after.row_count, after.checksum):
            self._versions.discard(version)
            raise RuntimeError(
                "The erasure changed rows or sales, so it is not published."
            )
        self._publish(version, active_since, after)

        for old_version in range(version):
            self._versions.discard(old_version)
        if stale := self.stale_folders():
            warnings.warn(
                f"Remove these versions of earlier runs to complete the erasure: {stale}",
                stacklevel=2,
            )

    def stale_folders(self) -> list[str]:
        """Return the folders of earlier versions, which may still contain PII that has since been erased."""
        return [
            folder
            for version in range(self._published())
            for folder in self._versions.folders(version)
        ]

    def _published(self) -> int:
        return max(self.audit.batch_ids(), default=-1)

    def _measures(self) -> list[Column]:
        """Return the aggregates for the audit counts and checksum, so all can be computed in a single pass."""
        return [
            count("*").alias("row_count"),
            count_if("erased").alias("erased_rows"),
            *[count(name).alias(f"{name}s") for name in PII_FIELDS],
            _sales_checksum(self._versions.schema).alias("checksum"),
        ]

    def _totals(self, version: int) -> Row:
        return self._versions.batch(version).agg(*self._measures()).first()

    def _publish(
        self, version: int, active_since: datetime | None, totals: Row
    ) -> None:
        audit_record = self.audit.spark.range(1, numPartitions=1).select(
            lit(active_since).cast("timestamp").alias("active_since"),
            *[
                lit(totals[name]).cast("long").alias(name)
                for name in self.audit.schema.names[1:]
            ],
        )
        self.audit.write(audit_record, version)
        self._published_totals[version] = totals


def _sales_checksum(schema: StructType) -> Column:
    """Return a checksum of the columns an erasure must not change, cast to the types they are read back as."""
    preserved = [field for field in schema if field.name not in (*PII_FIELDS, "erased")]
    return F.sum(
        xxhash64(*[col(field.name).cast(field.dataType) for field in preserved]).cast(
            "decimal(38,0)"
        )
    )


def erase_inactive_clients(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    active_since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Store orders from both layouts, erase the PII of clients not seen since `active_since`, and return the table."""
    store = OrderStore(spark, resolve_output_folder(spark, out, "erasure"))
    store.store(read_unified_orders(spark, data_dir))
    store.erase_inactive(active_since)
    return store.read()
