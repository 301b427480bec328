"""File-level jobs: header validation, recovery of misplaced files, duplicate detection and layout migration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from tillstream.functions.text import name_key
from tillstream.layouts import V1, V2
from tillstream.operators.lines import (
    FILE_KEY,
    classify_file_headers,
    parse_orders_by_header,
)
from tillstream.operators.skew import lookup_join
from tillstream.operators.unify import union_layouts, to_common_schema
from tillstream.sources.feeds import read_lines, read_orders
from tillstream.sources.folders import write_folder
from tillstream.storage.scratch import resolve_output_folder, write_table


def _read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_layouts(lambda layout: read_lines(spark, data_dir, layout))


def check_file_headers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate the header of every landed file and quarantine files that would be parsed incorrectly.

    The reports bind fields by position, so a file in the wrong layout silently produces null revenue. Under
    `out`, `passed` contains the lines of valid files and `held_back` lists the quarantined files.
    """
    out = resolve_output_folder(spark, out, "headers")
    lines = _read_all_lines(spark, data_dir)
    results = write_table(
        classify_file_headers(lines).select(*FILE_KEY, "verdict", "data_lines"),
        f"{out}/verdicts",
    )
    is_valid = col("verdict") == "ok"
    write_table(results.filter(~is_valid), f"{out}/held_back")
    write_table(
        lookup_join(
            lines, results.filter(is_valid).select(*FILE_KEY), FILE_KEY, "semi"
        ),
        f"{out}/passed",
    )
    return results


def read_files_by_header(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse each landed file using its own header and write one typed `orders` table under `out`.

    This recovers orders from files that are in the wrong folder, have swapped columns or lack a header.
    """
    orders = parse_orders_by_header(_read_all_lines(spark, data_dir))
    recovered = orders.withColumnRenamed("layout", "folder").drop("landed_at")
    return write_table(
        recovered, f"{resolve_output_folder(spark, out, 'recovered')}/orders"
    )


def find_files_with_duplicates(orders: DataFrame) -> DataFrame:
    """Return the layout 2 files that duplicate rows from earlier files, with the duplicate row count and amount.

    Files are ordered by earliest landing time, then by name. Duplicates are pre-aggregated per file, so a
    window partition has at most one row per file, however often a row is redelivered.
    """
    file_stats = orders.groupBy("file_name").agg(
        F.min("landed_at").alias("since"), count("*").alias("row_count")
    )
    row_counts = orders.groupBy(*V2.fields, "file_name").agg(count("*").alias("copies"))
    first_file = F.min(struct("since", "file_name")).over(
        Window.partitionBy(*V2.fields)
    )
    return (
        lookup_join(row_counts, file_stats, ["file_name"])
        .withColumn("first_file", first_file)
        .filter(col("first_file.file_name") != col("file_name"))
        .groupBy("file_name", "row_count")
        .agg(
            F.sum("copies").alias("repeated_rows"),
            F.sum(col("total_amount") * col("copies")).alias("repeated_amount"),
            F.min("first_file")["file_name"].alias("first_source"),
        )
        .withColumn("is_full_copy", col("repeated_rows") == col("row_count"))
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that duplicate rows from earlier files, with the revenue that each double-counts."""
    return find_files_with_duplicates(read_orders(spark, data_dir, V2))


def convert_to_layout2(
    layout1_orders: DataFrame, layout2_orders: DataFrame
) -> DataFrame:
    """Convert layout 1 orders to layout 2, mapping each product name to its most frequent layout 2 product id.

    Name matching ignores case and spacing, and ties resolve to the smallest id. Orders with a blank or
    unmatched name are kept with a null product id.
    """
    raw_counts = (
        layout2_orders.dropna(subset="product_id")
        .groupBy("product_name", "product_id")
        .count()
    )
    counts = raw_counts.groupBy(
        name_key("product_name").alias("name"), "product_id"
    ).agg(F.sum("count").alias("uses"))
    most_frequent_id = min_by("product_id", struct(-col("uses"), "product_id")).alias(
        "product_id"
    )
    product_lookup = counts.dropna(subset="name").groupBy("name").agg(most_frequent_id)

    keyed = (
        to_common_schema(layout1_orders, V1)
        .drop("product_id")
        .withColumn("name", name_key("product_name"))
    )
    return lookup_join(keyed, product_lookup, ["name"], "left").select(
        "file_name", "line_no", *V2.fields
    )


def migrate_v1_to_v2(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert the layout 1 orders to layout 2 and write them as CSV files to `csv` under `out`."""
    migrated = convert_to_layout2(
        read_orders(spark, data_dir, V1), read_orders(spark, data_dir, V2)
    )
    write_folder(migrated, f"{resolve_output_folder(spark, out, 'migrated')}/csv", V2)
    return migrated
