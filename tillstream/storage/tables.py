"""The three Parquet table types that streaming jobs write.

All of them hide uncommitted batches from readers and are idempotent when a batch is replayed.
"""

import time
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, substring_index
from pyspark.sql.types import StructField, StructType

from tillstream.session import COMPACTION_INTERVAL, get_threshold
from tillstream.storage.files import FileSystem, OwnFolder

# Parquet skips pages using their statistics. Small pages without a dictionary make that effective for point lookups.
_PAGE_SKIPPING_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.row.count.limit": 500,
    "parquet.enable.dictionary": False,
}

# A first batch above this size is treated as a backlog. This only affects compaction, never results.
_BACKLOG_BYTES = 2**20


def _normalize_schema(schema: StructType | str) -> StructType:
    """Reduce a schema or DDL string to its column names and types, with every column nullable."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([StructField(field.name, field.dataType) for field in fields])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


class AppendOnlyTable:
    """An append-only table, written by Spark's built-in exactly-once file sink."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = _normalize_schema(schema)
        self.partition_by = tuple(partition_by)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def follow(self) -> DataFrame:
        """Read the table's committed rows as a stream."""
        FileSystem(self.spark, self.path).make_folder(self.path)
        return self.spark.readStream.schema(self.schema).parquet(self.path)


class BatchTable:
    """A table with one folder per batch ID.

    Each write attempt creates a new folder and then an empty commit marker in `_commits`. Readers use
    the latest marker of each batch, so a replay supersedes the earlier attempt without modifying its files.

    Batches can be increments of one table (`read`) or full snapshots of it (`latest`, `batch`). For snapshots,
    `keep` is how many of those written by this instance are retained; data from earlier runs is never removed.
    With `sorted_by`, each file is sorted by that column. If the input is also range-partitioned on it, a filter
    on that column scans little more of a batch than the matching rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        keep: int | None = None,
        sorted_by: str | None = None,
    ):
        if keep is not None and keep < 2:
            raise ValueError(
                "A replayed batch starts from the version before it, so keep at least two."
            )
        self.spark = spark
        self.path = path
        self.schema = _normalize_schema(schema)
        self._partition_by = tuple(partition_by)
        self._keep = keep
        self._sorted_by = sorted_by
        self._files = FileSystem(spark, path)
        self._written: dict[int, list[OwnFolder]] = {}

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. Can be passed directly to `foreachBatch`."""
        attempt = f"{batch_id:010d}-{time.time_ns()}"
        batch_dir = self._files.claim(f"{self.path}/batch={attempt}")
        created_dirs = self._written.setdefault(batch_id, [])
        created_dirs.append(batch_dir)
        rows = rows.select(*self.schema.names)
        options = {}
        if self._sorted_by:
            rows = rows.sortWithinPartitions(self._sorted_by)
            options = _PAGE_SKIPPING_OPTIONS
        rows.write.options(**options).partitionBy(*self._partition_by).parquet(
            batch_dir.path, "append"
        )
        created_dirs.append(self._files.claim(f"{self.path}/_commits/{attempt}"))
        if self._keep is not None and len(self._written) > self._keep:
            self.discard(min(self._written))

    def discard(self, batch_id: int) -> None:
        """Remove everything this instance wrote for a batch, committed or not."""
        for folder in reversed(self._written.pop(batch_id, [])):
            folder.remove()

    def spare(self, batch_id: int) -> None:
        """Exempt a batch from the `keep` retention limit."""
        self._written.pop(batch_id, None)

    def folders(self, batch_id: int) -> list[str]:
        """Return the folders of all write attempts for a batch, across all runs."""
        return self._files.glob(self.path, f"batch={batch_id:010d}-*")

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        return list(self._attempts(before=before))

    def read(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Read the committed batches strictly between two IDs, with a `batch_id` column."""
        return self._load(list(self._attempts(after, before).values()))

    def rows(self) -> DataFrame:
        """Read all committed batches."""
        return self.read().drop("batch_id")

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        attempts = self._attempts(batch_id - 1, batch_id + 1)
        if not attempts:
            raise LookupError(f"{self.path} has no finished batch {batch_id}")
        return self._load([attempts[batch_id]]).drop("batch_id")

    def batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read the given committed batches, with a `batch_id` column."""
        return self._load(
            [
                attempt
                for batch_id, attempt in self._attempts().items()
                if batch_id in batch_ids
            ]
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        return self._load(list(self._attempts(before=before).values())[-1:]).drop(
            "batch_id"
        )

    def _attempts(self, after: int = -1, before: int | None = None) -> dict[int, str]:
        """Return the latest committed attempt of each batch strictly between two IDs, oldest batch first."""
        latest = {
            int(attempt.partition("-")[0]): attempt
            for attempt in self._files.names(f"{self.path}/_commits")
        }
        return {
            batch_id: attempt
            for batch_id, attempt in latest.items()
            if batch_id > after and (before is None or batch_id < before)
        }

    def _load(self, attempts: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "string")
        if attempts:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(
                *[f"{self.path}/batch={attempt}" for attempt in attempts]
            )
        else:
            df = empty_table(self.spark, schema)
        return df.select(
            *self.schema.names,
            substring_index("batch", "-", 1).cast("long").alias("batch_id"),
        )


class MergeOnReadTable:
    """A table whose batches are merged by key on read, avoiding a full rewrite for each batch.

    Each batch stores only its own rows, in `changes`. `merge` combines the rows of several batches and
    must be associative. Compaction is tiered: `COMPACTION_INTERVAL` batches are compacted into one segment,
    that many segments into one of the next tier, and so on. Both write amplification and the number of
    segments merged on read therefore grow logarithmically with the number of batches.
    A large first batch (the backlog) is excluded from compaction, so that small batches never have to rewrite it.
    Old compacted segments are eventually deleted, but `changes` is retained if `keep_changes` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        keep_changes: bool = False,
        sorted_by: str | None = None,
    ):
        self._compact_every = max(2, get_threshold(spark, COMPACTION_INTERVAL))
        retention_limit = None if keep_changes else 2 * self._compact_every
        self.changes = BatchTable(
            spark, f"{path}/changes", schema, keep=retention_limit, sorted_by=sorted_by
        )
        self._tiers = [self.changes]
        self._tiers_path = f"{path}/tiers"
        self._backlog_path = f"{path}/backlog"
        self._files = FileSystem(spark, path)
        self._merge = merge
        self._sorted_by = sorted_by

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch and compact any full tiers. The batch must have at most one row per key."""
        self.changes.write(rows, batch_id)
        is_first_batch = not self.changes.batch_ids(before=batch_id)
        if is_first_batch and self._files.size(self.changes.path) > _BACKLOG_BYTES:
            self._files.make_folder(f"{self._backlog_path}/{batch_id}")
            self.changes.spare(batch_id)
        full_tiers = []
        for batch_ids in self._cover(batch_id, batch_id + 1, with_backlog=False):
            if len(batch_ids) + bool(full_tiers) < self._compact_every:
                break
            full_tiers.append(batch_ids)
        if full_tiers:
            self._tier(len(full_tiers)).write(
                self._merge(self._pieces(full_tiers)), batch_id
            )

    def unmerged(self, before: int) -> DataFrame:
        """Read the unmerged rows of the table as it was before a batch, so callers can filter before merging."""
        return self._pieces(self._cover(before, before)).drop("batch_id")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the merged table as of its latest committed batch, or as it was before the given batch."""
        end = (
            max(self.changes.batch_ids(), default=-1) + 1 if before is None else before
        )
        ids_by_tier = self._cover(end, end)
        df = self._pieces(ids_by_tier)
        return (self._merge(df) if sum(map(len, ids_by_tier)) > 1 else df).select(
            *self.changes.schema.names
        )

    def _tier(self, level: int) -> BatchTable:
        """Return the table for a tier, where tier 0 is `changes`. A segment is stored under its last batch's ID."""
        spark = self.changes.spark
        schema = self.changes.schema
        while len(self._tiers) <= level:
            path = f"{self._tiers_path}/{len(self._tiers)}"
            self._tiers.append(
                BatchTable(
                    spark,
                    path,
                    schema,
                    keep=2 * self._compact_every,
                    sorted_by=self._sorted_by,
                )
            )
        return self._tiers[level]

    def _cover(
        self, compacted_before: int, changed_before: int, with_backlog: bool = True
    ) -> list[list[int]]:
        """Return, for each tier starting at 0, the IDs of the segments not yet compacted into a higher tier."""
        backlog_ids = [
            id_
            for id_ in map(int, self._files.names(self._backlog_path))
            if id_ < changed_before
        ]
        ids_by_tier, max_covered_id = [], max(backlog_ids, default=-1)
        for level in range(
            max(map(int, self._files.names(self._tiers_path)), default=0), -1, -1
        ):
            batch_ids = self._tier(level).batch_ids(
                compacted_before if level else changed_before
            )
            ids_by_tier.insert(
                0, [batch_id for batch_id in batch_ids if batch_id > max_covered_id]
            )
            max_covered_id = max(ids_by_tier[0], default=max_covered_id)
        return (
            [backlog_ids + ids_by_tier[0], *ids_by_tier[1:]]
            if with_backlog
            else ids_by_tier
        )

    def _pieces(self, ids_by_tier: list[list[int]]) -> DataFrame:
        return reduce(
            DataFrame.union,
            [self._tier(level).batches(ids) for level, ids in enumerate(ids_by_tier)],
        )


def upsert_by(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps each key's row from the latest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key_columns).orderBy(desc("batch_id"))
        )
        return rows.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")

    return merge
