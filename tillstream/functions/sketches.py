"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2**13 buckets: at most 8 KB per sketch, with a standard error of about 1.2%.
_LOG2_BUCKETS = 13


def distinct_sketch(col_name: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first so that empty strings are counted."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _LOG2_BUCKETS
    )
