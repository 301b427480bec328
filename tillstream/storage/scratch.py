"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local
from tillstream.storage.files import FileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only an application on a single machine may leave it unset, and then gets that machine's temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage, removed when its `scratch_scope` ends or else on application exit."""
    parent = get_shared_folder(spark)
    folder = FileSystem(spark, parent).claim_unique(parent, f"tillstream-{label}")
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders this thread creates in the block on exit. Consume their data inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> str:
    """Return a job's output folder: `path` if given, otherwise a new scratch folder."""
    return path.rstrip("/") if path else create_scratch_folder(spark, label)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.to(df.schema.toNullable()) if partition_by else stored_df


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the stored size in bytes."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stash')}/rows"
    return write_table(df, path), FileSystem(spark, path).size(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession, 'stash')}/rows")
