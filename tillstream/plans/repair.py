"""Incremental repair of a stored sales report, reprocessing only the files that positional parsing misread."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillstream.functions.money import is_finite
from tillstream.layouts import LAYOUTS, Layout
from tillstream.operators.lines import (
    FILE_KEY,
    validate_lines,
    classify_file_headers,
    with_line_numbers,
    parse_orders_by_header,
)
from tillstream.operators.tallies import (
    PARTIAL_AGGREGATE_SCHEMA,
    merge_partial_aggregates,
    to_partial_aggregates,
    finalize_aggregates,
)
from tillstream.operators.unify import union_layouts, to_common_schema, union_all
from tillstream.sources.feeds import read_lines
from tillstream.sources.folders import read_folder, read_text
from tillstream.sources.replay import Landing
from tillstream.storage.scratch import resolve_output_folder, scratch_scope, materialize
from tillstream.storage.tables import BatchTable

MISREAD_VERDICTS = ("other_layout", "reordered", "no_header")

_KEYS = ("layout", "product_name", "status")
_KEYS_SCHEMA = "layout int, product_name string, status string"
_BY_POSITION, _REPAIRED = 0, 1


class ProductStatusReport:
    """Row counts, units and finite sales per folder, product name and status, stored in two versions under `root`.

    Each step is idempotent: it is skipped if its version already exists. Readers see only complete versions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = BatchTable(
            spark, f"{root}/report", f"{_KEYS_SCHEMA}, {PARTIAL_AGGREGATE_SCHEMA}"
        )
        self._moved = BatchTable(
            spark, f"{root}/moved", f"{_KEYS_SCHEMA}, withdrawn bigint, added bigint"
        )
        self.misread_files = BatchTable(
            spark,
            f"{root}/misread_files",
            "layout int, file_name string, verdict string",
        )

    def read(self) -> DataFrame:
        """Return the latest version of the report."""
        return finalize_aggregates(self._versions.latest(), *_KEYS)

    def store(self, folders: Mapping[Layout, str]) -> None:
        """Write the initial report, parsing the landing folders by position as the live reports do."""
        if not self._versions.batch_ids():
            orders = union_layouts(
                lambda layout: to_common_schema(
                    read_folder(self._spark, folders[layout], layout), layout
                )
            )
            self._versions.write(
                merge_partial_aggregates(_tallies(orders), *_KEYS), _BY_POSITION
            )

    def repair(self, misread_files: DataFrame, misread_lines: DataFrame) -> None:
        """Retract the misread files' rows as parsed by position, and add them back as parsed by header."""
        if _REPAIRED in self._versions.batch_ids():
            return
        self.misread_files.write(misread_files, _REPAIRED)
        deltas = materialize(
            _tallies(validate_lines(misread_lines), sign=-1).union(
                _tallies(parse_orders_by_header(misread_lines))
            )
        )
        retracted_count = count_if(col("orders") < 0)
        added_count = count_if(col("orders") > 0)
        self._moved.write(
            deltas.groupBy(*_KEYS).agg(
                retracted_count.alias("withdrawn"), added_count.alias("added")
            ),
            _REPAIRED,
        )
        repaired = merge_partial_aggregates(
            self._versions.batch(_BY_POSITION).union(deltas), *_KEYS
        )
        self._versions.write(repaired.filter(col("orders") != 0), _REPAIRED)

    def comparison(self) -> DataFrame:
        """Return each group's totals before and after the repair, with counts of retracted and added rows."""
        versions = finalize_aggregates(self._versions.read(), *_KEYS, "batch_id")

        def value_at_version(name: str, version: int) -> Column:
            return F.max(when(col("batch_id") == version, col(name)))

        row_counts = {
            "rows_before": value_at_version("orders", _BY_POSITION),
            "rows_withdrawn": F.max("withdrawn"),
            "rows_added": F.max("added"),
            "rows_after": value_at_version("orders", _REPAIRED),
        }
        version_ids = {"before": _BY_POSITION, "after": _REPAIRED}
        return (
            union_all([versions, self._moved.latest()], fill_missing=True)
            .groupBy(*_KEYS)
            .agg(
                *[
                    coalesce(count, lit(0)).alias(name)
                    for name, count in row_counts.items()
                ],
                *[
                    value_at_version(name, version_ids[suffix]).alias(
                        f"{name}_{suffix}"
                    )
                    for name in ("units", "sales")
                    for suffix in version_ids
                ],
            )
        )


def _tallies(orders: DataFrame, sign: int = 1) -> DataFrame:
    finite_amount = when(is_finite("total_amount"), col("total_amount"))
    return to_partial_aggregates(
        orders.withColumn("total_amount", finite_amount), *_KEYS, sign=sign
    )


def repair_misread_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the stored files, build the report by position, repair it and return a before/after comparison."""
    report = ProductStatusReport(spark, resolve_output_folder(spark, out, "repair"))
    with scratch_scope():
        landings = {
            layout: Landing.of_feed(spark, data_dir, layout) for layout in LAYOUTS
        }
        report.store({layout: landing.land() for layout, landing in landings.items()})
        classified_files = classify_file_headers(
            union_layouts(lambda layout: read_lines(spark, data_dir, layout))
        )
        misread_files = materialize(
            classified_files.filter(col("verdict").isin(*MISREAD_VERDICTS)).select(
                *FILE_KEY, "verdict"
            )
        )

        def read_misread_lines(layout: Layout) -> DataFrame:
            landing = landings[layout]
            file_names = landing.landed_names(
                misread_files.filter(col("layout") == layout.number).select("file_name")
            )
            return landing.restore(
                with_line_numbers(read_text(spark, landing.folder, file_names))
            )

        report.repair(misread_files, union_layouts(read_misread_lines))
    return report.comparison().withColumnRenamed("layout", "folder")
