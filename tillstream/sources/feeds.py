"""Readers for stored feeds: Parquet tables of landed data, each a single file or a folder of files.

A data folder holds two tables per layout. `orders_vN.parquet` has typed but uncleaned orders, and
`landing_vN.parquet` has raw file lines. Every row records its source file, line number and landing time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstream.layouts import Layout
from tillstream.operators.unify import union_layouts, to_common_schema
from tillstream.sources.folders import WATCH_OPTIONS
from tillstream.storage.files import FileSystem, escape_glob

_ARRIVAL_FIELDS = [
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("landed_at", TimestampType()),
]

LINES_SCHEMA = StructType([*_ARRIVAL_FIELDS, StructField("line_text", StringType())])


def orders_schema(layout: Layout) -> StructType:
    """Return a layout's order schema followed by the arrival metadata columns."""
    return StructType([*layout.schema, *_ARRIVAL_FIELDS])


def orders_path(data_dir: str, layout: Layout) -> str:
    return f"{data_dir}/orders_v{layout.number}.parquet"


def lines_path(data_dir: str, layout: Layout) -> str:
    return f"{data_dir}/landing_v{layout.number}.parquet"


def read_orders(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a layout's stored orders."""
    return _read_parquet(spark, orders_path(data_dir, layout), orders_schema(layout))


def read_unified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored orders of both layouts into the common schema, with a `layout` column."""
    return union_layouts(
        lambda layout: to_common_schema(read_orders(spark, data_dir, layout), layout)
    )


def read_lines(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the stored raw lines of the files that landed in a layout's folder."""
    return _read_parquet(spark, lines_path(data_dir, layout), LINES_SCHEMA)


def stream_orders(
    spark: SparkSession, data_dir: str, layout: Layout, **options
) -> DataFrame:
    """Stream a layout's stored orders directly from their Parquet table.

    The backlog is read as one micro-batch unless `options` limit its size. New files are read as they are added.
    """
    return _stream_parquet(
        spark, orders_path(data_dir, layout), orders_schema(layout), options
    )


def stream_unified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored orders of both layouts with the same schema as `read_unified_orders`."""
    return union_layouts(
        lambda layout: to_common_schema(stream_orders(spark, data_dir, layout), layout)
    )


def stream_lines(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Stream a layout's stored raw lines directly from their Parquet table."""
    return _stream_parquet(spark, lines_path(data_dir, layout), LINES_SCHEMA, {})


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _stream_parquet(
    spark: SparkSession, path: str, schema: StructType, options: dict
) -> DataFrame:
    if FileSystem(spark, path).is_file(path):
        # The file stream source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(**(WATCH_OPTIONS | options))
    return reader.parquet(path, recursiveFileLookup=True)
