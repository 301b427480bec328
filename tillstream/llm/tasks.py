"""Utilities for Python tasks: shipping this library to executors and accessing files on shared storage."""

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillstream.storage.files import FileSystem

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "tillstream-tasks.zip"
_upload_lock = threading.Lock()

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_MAX_BATCH_ROWS = 4096
_MAX_BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to all current and future executors, unless it was submitted as a zip.

    Also sets a small byte limit for Arrow batches if the session has not configured one. Spark's default is so high
    that each task would hold several copies of 64 MB of text off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)
    context = spark.sparkContext
    with _upload_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in context.listFiles
        ):
            return
        path = Path(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), _ARCHIVE_NAME)
        with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        context.addPyFile(str(path))


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI. Raises `FileExistsError` if it is not empty."""
    filesystem = FileSystem(spark, path)
    if filesystem.names(path):
        raise FileExistsError(path)
    filesystem.make_folder(path)
    return filesystem.qualified(path)


def resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and a path within it."""
    scheme, separator, rest = address.partition(":/")
    if not separator or "/" in scheme:
        return fs.LocalFileSystem(use_mmap=True), address
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(rest, safe='/:@')}"
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped."""
    filesystem, path = resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `address` on success.

    A failed task leaves no partial output visible to readers, and a task that runs twice publishes the same file twice.
    """
    filesystem, path = resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        yield sink
    filesystem.move(temp_path, path)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow record batches, bounded by row count and byte size."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, data_type)
                for values, data_type in zip(zip(*buffer), schema.types)
            ],
            schema,
        )

    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(buffer) == _MAX_BATCH_ROWS or buffer_size >= _MAX_BATCH_BYTES:
            yield build_batch()
            buffer, buffer_size = [], 0
    if buffer:
        yield build_batch()
