"""Market basket analysis. A basket is the set of products that one layout 2 client orders on one day."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, get, sort_array

from tillstream.layouts import V2
from tillstream.operators.itemsets import find_frequent_itemsets
from tillstream.operators.selection import select_non_null
from tillstream.operators.skew import lookup_join
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import materialize

_BASKET_KEY = ("client_id", "order_day")


@dataclass(frozen=True)
class _Baskets:
    """Baskets filtered to the products that appear in at least `min_count` baskets."""

    total: int
    min_count: int
    products: DataFrame
    contents: DataFrame


def _build_baskets(
    orders: DataFrame, min_support: Fraction, min_baskets: int
) -> _Baskets:
    items = materialize(select_non_null(orders, *_BASKET_KEY, "product_id").distinct())
    total_baskets = items.select(*_BASKET_KEY).distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    frequent_products = materialize(
        items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    # At most (mean basket size / min_support) products are frequent, which bounds the size of each collected array.
    sorted_items = sort_array(collect_list("product_id")).alias("items")
    contents = (
        lookup_join(items, frequent_products, ["product_id"], "semi")
        .groupBy(*_BASKET_KEY)
        .agg(sorted_items)
    )
    return _Baskets(total_baskets, min_count, frequent_products, contents)


def find_product_pairs(
    orders: DataFrame, min_support: Fraction = Fraction(1, 10_000), min_baskets: int = 3
) -> DataFrame:
    """Return frequent product pairs with their lift and their confidence in each direction."""
    baskets = _build_baskets(orders, min_support, min_baskets)
    (pairs,) = find_frequent_itemsets(baskets.contents, baskets.min_count, max_size=2)
    for index, suffix in enumerate("ab"):
        product_col = f"product_{suffix}"
        pairs = pairs.withColumn(product_col, col("items")[index])
        pairs = lookup_join(
            pairs, baskets.products.toDF(product_col, f"with_{suffix}"), [product_col]
        )

    pair_count = col("basket_count")
    return pairs.select(
        "product_a",
        "product_b",
        pair_count,
        (pair_count / col("with_a")).alias("confidence_a_b"),
        (pair_count / col("with_b")).alias("confidence_b_a"),
        (pair_count / col("with_a") * baskets.total / col("with_b")).alias("lift"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that clients often order on the same day."""
    return find_product_pairs(read_orders(spark, data_dir, V2))


def find_product_bundles(
    orders: DataFrame, min_support: Fraction = Fraction(1, 1_000), min_baskets: int = 3
) -> DataFrame:
    """Return frequent itemsets of three or four products with their support."""
    baskets = _build_baskets(orders, min_support, min_baskets)
    _, triples, quadruples = find_frequent_itemsets(
        baskets.contents, baskets.min_count, max_size=4
    )
    product_cols = [
        get("items", index).alias(f"product_{suffix}")
        for index, suffix in enumerate("abcd")
    ]
    support = (col("basket_count") / baskets.total).alias("support")
    return triples.unionByName(quadruples).select(
        *product_cols, "basket_count", support
    )


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate bundles: sets of three or four products that clients often order on the same day."""
    return find_product_bundles(read_orders(spark, data_dir, V2))
