"""Exact frequent itemset mining up to a given size, using tree projection (Agarwal, Aggarwal and Prasad, 2001).

Itemsets of each size are found as frequent *pairs* in baskets projected onto a frequent prefix. MLlib's
FP-growth has no size limit, and a reseller's many similar baskets make its output grow exponentially.

A projected basket has a `prefix`, the subsequent `items` that are frequent with that prefix, a `weight`
(the number of original baskets the row represents) and a `basket` id.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from tillstream.operators.skew import (
    lookup_join,
    hint_sort_merge,
    repartition_for_fanout,
)
from tillstream.operators.unify import union_all
from tillstream.session import WIDE_BASKET_ITEMS, get_threshold
from tillstream.storage.scratch import materialize

_PAIR_COLUMNS = ("prefix", "a", "b")


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size from 2 to `max_size`, as sorted `items` and a `basket_count`.

    `baskets` must have a sorted array of distinct `items`, with infrequent items already removed.
    """
    projected = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), "items", lit(1).alias("weight")
    )
    for size in range(2, max_size + 1):
        projected = _deduplicate_baskets(projected)
        frequent_pairs = materialize(
            _count_pairs(projected, min_count).filter(col("weight") >= min_count)
        )
        yield frequent_pairs.select(concat("prefix", array("a", "b")), "weight").toDF(
            "items", "basket_count"
        )
        if size < max_size:
            projected = _project_baskets(projected, frequent_pairs)


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    merged = _sum_weights(baskets.filter(F.size("items") >= 2), "prefix", "items")
    return materialize(
        merged.withColumn("basket", sha2(to_json(struct("prefix", "items")), 256))
    )


def _project_baskets(baskets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Extend each prefix by one basket item and keep the subsequent items that are frequent with the new prefix."""
    extensions = frequent_pairs.groupBy("prefix", "a").agg(
        collect_list("b").alias("followers")
    )
    exploded = repartition_for_fanout(
        baskets.filter(F.size("items") >= 3), "basket"
    ).withColumn("a", explode("items"))
    return lookup_join(exploded, extensions, ["prefix", "a"]).select(
        array_append("prefix", col("a")).alias("prefix"),
        sort_array(array_intersect("items", "followers")).alias("items"),
        "weight",
    )


def _count_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Count item pairs. Counts are exact for pairs that can reach `min_count`; others may be undercounted.

    Pairs are fully enumerated only in narrow baskets, whose size is bounded. A pair absent from all narrow
    baskets must get its entire support from wide ones, so both items must be frequent in wide baskets alone.
    Only those items are paired in wide baskets. Any other pair is already a candidate from the narrow
    baskets, and is looked up in the wide baskets that contain its rarer item.
    """
    max_width = get_threshold(baskets.sparkSession, WIDE_BASKET_ITEMS)
    narrow = baskets.filter(F.size("items") <= max_width)
    wide = baskets.filter(F.size("items") > max_width)
    narrow_counts = _sum_weights(
        _generate_pairs(repartition_for_fanout(narrow, "basket"), max_width),
        *_PAIR_COLUMNS,
    )
    if wide.isEmpty():
        return narrow_counts

    narrow_counts = materialize(narrow_counts)
    wide_items = wide.select(
        "prefix", "basket", "weight", explode("items").alias("item")
    )
    wide_support = materialize(_sum_weights(wide_items, "prefix", "item"))
    frequent_items = wide_support.filter(col("weight") >= min_count).drop("weight")
    wide_pairs = _generate_pairs_in_chunks(
        lookup_join(wide_items, frequent_items, ["prefix", "item"], "semi"), max_width
    )
    return _sum_weights(
        union_all(
            [
                narrow_counts,
                wide_pairs,
                _probe_wide_baskets(narrow_counts, wide_items, wide_support, min_count),
            ]
        ),
        *_PAIR_COLUMNS,
    )


def _generate_pairs(baskets: DataFrame, max_width: int) -> DataFrame:
    """Pair each of a basket's first `max_width` items with every subsequent item."""
    first_items = baskets.select(
        "*", posexplode(F.slice("items", 1, max_width)).alias("position", "a")
    )
    second_item = explode(F.slice("items", col("position") + 2, F.size("items")))
    return first_items.select("prefix", "a", second_item.alias("b"), "weight")


def _generate_pairs_in_chunks(basket_items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate pairs for baskets that may still be wide, splitting each into chunks to spread it across tasks."""
    baskets = basket_items.groupBy("prefix", "basket", "weight").agg(
        sort_array(collect_list("item")).alias("items")
    )
    chunks = baskets.withColumn(
        "start", explode(sequence(lit(1), F.size("items"), lit(chunk_size)))
    )
    chunks = chunks.withColumn("items", F.slice("items", col("start"), F.size("items")))
    return _generate_pairs(
        repartition_for_fanout(chunks, "basket", "start"), chunk_size
    )


def _probe_wide_baskets(
    narrow_counts: DataFrame,
    wide_items: DataFrame,
    wide_support: DataFrame,
    min_count: int,
) -> DataFrame:
    """Find wide-basket occurrences of the candidate pairs that have an item infrequent in wide baskets."""
    candidates = lookup_join(
        narrow_counts, wide_support.toDF("prefix", "a", "wide_a"), ["prefix", "a"]
    )
    candidates = lookup_join(
        candidates, wide_support.toDF("prefix", "b", "wide_b"), ["prefix", "b"]
    )
    upper_bound = least("wide_a", "wide_b")
    a_is_rarer = col("wide_a") < col("wide_b")
    candidates = candidates.filter(
        (upper_bound < min_count) & (col("weight") + upper_bound >= min_count)
    ).select(
        *_PAIR_COLUMNS,
        when(a_is_rarer, col("a")).otherwise(col("b")).alias("item"),
        when(a_is_rarer, col("b")).otherwise(col("a")).alias("other"),
    )
    other_items = wide_items.select("basket", col("item").alias("other"))
    matches = candidates.join(hint_sort_merge(wide_items), ["prefix", "item"]).join(
        hint_sort_merge(other_items), ["basket", "other"], "semi"
    )
    return matches.select(*_PAIR_COLUMNS, "weight")


def _sum_weights(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("weight").alias("weight"))
