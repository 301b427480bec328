"""Union DataFrames from the two layouts and map them to a common schema."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillstream.layouts import COMMON_FIELDS, LAYOUTS, Layout, get_field_type


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_layouts(get_df: Callable[[Layout], DataFrame]) -> DataFrame:
    """Union the DataFrames for layouts 1 and 2, adding `layout` as the first column."""
    return union_all(
        get_df(layout).select(lit(layout.number).alias("layout"), "*")
        for layout in LAYOUTS
    )


def to_common_schema(orders: DataFrame, layout: Layout) -> DataFrame:
    """Map orders to the common schema, with extra columns first. A field missing from the layout is null."""
    extra_cols = [name for name in orders.columns if name not in layout.fields]
    common_cols = [
        (
            col(source)
            if (source := layout.own_name(name))
            else lit(None).cast(get_field_type(name))
        ).alias(name)
        for name in COMMON_FIELDS
    ]
    return orders.select(*extra_cols, *common_cols)
