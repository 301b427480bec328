"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "ÉÀ ß İ 😀 \x00 a\N{NO-BREAK SPACE}b",
    "x" * 70_000,
    "la " * 40_000,
]

# Temporary column names used by the operators, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = [
    "row",
    "_key",
    "key",
    "draw",
    "origin",
    "identity",
    "group",
    "node",
    "one",
    "earlier",
    "a.b`c",
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = DOCUMENT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(partitions)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = [
        "an",
        "be",
        "ko",
        "lu",
        "mi",
        "or",
        "re",
        "sta",
        "thi",
        "vé",
        "wo",
        "zu",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a constant column for each name in `INTERNAL_COLUMN_NAMES` and `extra_names`."""
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in [*INTERNAL_COLUMN_NAMES, *extra_names]],
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    arrow_table = result.toArrow()
    assert arrow_table.num_rows and len(set(arrow_table.column_names)) == len(
        arrow_table.column_names
    )
    assert {
        value
        for name in INTERNAL_COLUMN_NAMES
        for value in arrow_table[name].to_pylist()
    } == {"mine"}
