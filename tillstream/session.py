"""SparkSession creation and helpers to read or temporarily override session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tillstream.heavyKeyRows"
PAIRED_KEY_ROWS = "spark.tillstream.pairedKeyRows"
TASK_ROWS = "spark.tillstream.taskRows"
BROADCAST_BYTES = "spark.tillstream.broadcastBytes"
BROADCAST_ROWS = "spark.tillstream.broadcastRows"
WIDE_BASKET_ITEMS = "spark.tillstream.wideBasketItems"
COMPACTION_INTERVAL = "spark.tillstream.compactEvery"

# These thresholds only affect the execution plan, never the results.
_DEFAULTS = {
    HOT_KEY_ROWS: 100_000,
    PAIRED_KEY_ROWS: 2_000,
    TASK_ROWS: 500_000,
    BROADCAST_BYTES: 16 * 2**20,
    BROADCAST_ROWS: 1_000_000,
    WIDE_BASKET_ITEMS: 100,
    COMPACTION_INTERVAL: 8,
}


def create_spark_session(app_name: str = "tillstream") -> SparkSession:
    """Get or create a session for the CLI. The master and resources are configured by `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def get_threshold(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of the library's tuning thresholds, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
