"""Shared infrastructure for streaming jobs: output folders, checkpoints, triggers and query lifecycle."""

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import is_local, session_settings, get_shuffle_partitions
from tillstream.sources.replay import replay
from tillstream.storage.files import FileSystem
from tillstream.storage.scratch import resolve_output_folder, scratch_scope
from tillstream.storage.tables import AppendOnlyTable

# Number of full report snapshots to retain, so that slow readers can finish.
RETAINED_VERSIONS = 10

_POLL_SECONDS = 0.05
_LOW_CARDINALITY_PARTITIONS = 4

# Per-client and per-product aggregation state outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_DISK_DEFAULTS = {
    # Hadoop already writes a checksum for each file on the local file system.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # Local renames are atomic, and the default manager spawns a subprocess for each one.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class QuerySpec:
    """A named streaming query: its DataFrame, output mode and sink (a table or a `foreachBatch` function).

    `few_groups` marks a low-cardinality aggregation whose state stays small regardless of input size.
    """

    name: str
    rows: DataFrame
    sink: AppendOnlyTable | Callable[[DataFrame, int], None]
    mode: str = "append"
    few_groups: bool = False


class StreamJob(ABC):
    """Base class for one or more streaming queries that store their tables and checkpoints under `root`.

    A job created with an existing root resumes from its checkpoints. Without a root, it uses a scratch
    folder that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root, type(self).__name__)

    @abstractmethod
    def outputs(self, stream: DataFrame) -> Iterable[QuerySpec]:
        """Return the queries to run on the input stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Process all available data and stop, or keep running at the trigger interval `every` (e.g. "30 seconds")."""
        with self.running(stream, every) as queries:
            if every is None:
                wait_for_all(queries)
            else:
                wait_for_any(queries)
        return self

    def backfill(self, df: DataFrame, period: str = "year") -> Self:
        """Replay historical rows in arrival order, with one batch for each period not yet processed."""
        for stream in replay(df, period, f"{self.root}/backfill"):
            self.run(stream)
        return self

    @contextmanager
    def running(
        self, stream: DataFrame, every: str | None = None
    ) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries and stop them all when the context exits, including on error."""
        with ExitStack() as stack:
            queries = []
            for output in self.outputs(stream):
                queries.append(self._start(output, self.trigger(output, every)))
                stack.callback(queries[-1].stop)
            yield queries

    def trigger(self, output: QuerySpec, every: str | None) -> dict:
        """Return the `DataStreamWriter.trigger` keyword arguments for the given query."""
        return {"availableNow": True} if every is None else {"processingTime": every}

    def _start(self, output: QuerySpec, trigger_options: dict) -> StreamingQuery:
        writer = output.rows.writeStream.outputMode(output.mode).trigger(
            **trigger_options
        )
        writer = writer.option(
            "checkpointLocation", f"{self.root}/_checkpoints/{output.name}"
        )
        if isinstance(output.sink, AppendOnlyTable):
            writer = writer.format("parquet").partitionBy(*output.sink.partition_by)
            writer = writer.option("path", output.sink.path)
        else:
            writer = writer.foreachBatch(scratch_scope()(output.sink))

        # A query copies the session config on start, so the caller's settings can be restored afterwards.
        with _start_lock, session_settings(self.spark, self._settings(output)):
            name_in_use = any(
                query.name == output.name for query in self.spark.streams.active
            )
            return writer.queryName(
                f"{output.name}_{uuid.uuid4().hex}" if name_in_use else output.name
            ).start()

    def _settings(self, output: QuerySpec) -> dict[str, object]:
        """Return the query's Spark config: its shuffle partition count plus defaults for options not already set."""
        defaults = _STATE_STORE_DEFAULTS | (
            _LOCAL_DISK_DEFAULTS if FileSystem(self.spark, self.root).is_local else {}
        )
        unset_defaults = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        return unset_defaults | {
            "spark.sql.shuffle.partitions": self._partitions(output)
        }

    def _partitions(self, output: QuerySpec) -> int:
        """Return the shuffle partition count, capped because each partition's state store commits on every batch."""
        limits = [get_shuffle_partitions(self.spark)]
        if output.few_groups:
            limits.append(_LOW_CARDINALITY_PARTITIONS)
        if output.mode != "append" and is_local(self.spark):
            limits.append(self.spark.sparkContext.defaultParallelism)
        return min(limits)


def wait_for_any(queries: Sequence[StreamingQuery]) -> StreamingQuery:
    """Block until any query terminates and return it, or raise its exception if it failed."""
    while True:
        for query in queries:
            if query.awaitTermination(max(_POLL_SECONDS / len(queries), 0.002)):
                return query


def wait_for_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate, raising the first failure immediately."""
    active = list(queries)
    while active:
        active.remove(wait_for_any(active))


def run_concurrently(job_streams: Iterable[tuple[StreamJob, DataFrame]]) -> None:
    """Run several jobs concurrently until each has processed all available data on its stream."""
    with ExitStack() as stack:
        wait_for_all(
            [
                query
                for job, stream in job_streams
                for query in stack.enter_context(job.running(stream))
            ]
        )
