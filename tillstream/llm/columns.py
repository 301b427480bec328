"""Column expressions and joins shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from tillstream.operators.skew import lookup_join


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string").cast("binary"), lit(b""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Return a 16-byte hash to shuffle in place of the full text. Null is treated as empty."""
    return substring(unhex(sha2(to_utf8_bytes(text), 256)), 1, 16)


def pack_columns(rows: DataFrame, *exclude: str) -> Column:
    """Pack the input columns into a struct named `row` to avoid name collisions with intermediate columns."""
    names = rows.drop(*exclude).columns if exclude else rows.columns
    return struct(*[col("`" + name.replace("`", "``") + "`") for name in names]).alias(
        "row"
    )


def join_decisions(
    rows: DataFrame, decisions: DataFrame, how: str = "left", **join_keys: Column
) -> DataFrame:
    """Join the columns of `decisions`, which must be unique on `join_keys`, onto wide rows.

    Each keyword argument maps a key column of `decisions` to the expression over `rows` that it must equal.
    """
    value_cols = [name for name in decisions.columns if name not in join_keys]
    left_df = rows.select(
        pack_columns(rows, *value_cols),
        *[key.alias(name) for name, key in join_keys.items()]
    )
    return lookup_join(left_df, decisions, list(join_keys), how).select(
        "row.*", *value_cols
    )
