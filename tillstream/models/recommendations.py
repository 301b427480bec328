"""Recommend products to each client based on recent orders by clients with the same favourite product.

Clients that share a favourite product form a peer group, and each group's orders produce one ranked candidate list,
keyed by `shelf`. A client is recommended the top products on its list that it has not ordered, with a fallback to
global popularity. No client is scored against every product, so the cost grows linearly with the number of orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sqrt,
    struct,
)

from tillstream.layouts import V2
from tillstream.operators.running import running, sum_preceding
from tillstream.operators.selection import select_non_null
from tillstream.operators.skew import lookup_join, repartition_for_fanout
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import (
    resolve_output_folder,
    scratch_scope,
    materialize,
    write_table,
)

# An order's weight halves after this many days.
_HALF_LIFE_DAYS = 90

# To avoid skew from clients with very many products, candidate ranks are spread across tasks in buckets of this size.
_RANK_BUCKET_SIZE = 10_000


def recommend_products(orders: DataFrame, cut_off: date, k: int = 5) -> DataFrame:
    """For each client with an order before the cut-off, rank the top `k` products it has not yet ordered."""
    history = select_non_null(orders, "client_id", "product_id", "order_day").filter(
        col("order_day") < cut_off
    )
    recency_weight = F.pow(
        lit(0.5), datediff(lit(cut_off), F.max("order_day")) / _HALF_LIFE_DAYS
    )
    purchases = materialize(
        history.groupBy("client_id", "product_id").agg(
            count("*").alias("rows"), recency_weight.alias("weight")
        )
    )
    products = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), F.sum("weight").alias("demand")
    )

    # A favourite is a product the client orders often and that has enough other buyers to form a peer group.
    # Products that nearly everyone orders are penalized because they say nothing about preference.
    buyer_share = col("buyers") / (purchases.select("client_id").distinct().count() + 1)
    affinity = struct(
        col("rows") * sqrt(buyer_share) * (1 - buyer_share) ** 2, "product_id"
    )
    clients = materialize(
        lookup_join(purchases, products.drop("demand"), ["product_id"])
        .groupBy("client_id")
        .agg(
            max_by("product_id", affinity).alias("shelf"),
            (count("*") + k).alias("depth"),
        )
    )

    peer_purchases = lookup_join(
        purchases, clients.drop("depth"), ["client_id"]
    ).groupBy("shelf", "product_id")
    global_list_key = lit(None).cast("string").alias("shelf")
    ranked_candidates = _rank_candidates(
        # Global popularity scores are negative, so they only fill the slots left after peer recommendations.
        peer_purchases.agg(F.sum("weight").alias("score")).unionByName(
            products.select(
                global_list_key, "product_id", (-1 / (1 + col("demand"))).alias("score")
            )
        )
    )

    peer_recs = materialize(
        _select_top_k(_get_unseen_candidates(clients, ranked_candidates, purchases), k)
    )
    fallback_clients = materialize(
        clients.join(peer_recs.filter(col("place") == k), "client_id", "anti")
    )
    if fallback_clients.isEmpty():
        return peer_recs

    def join_fallback_clients(df: DataFrame, how: str = "semi") -> DataFrame:
        return lookup_join(df, fallback_clients.select("client_id"), ["client_id"], how)

    global_recs = _get_unseen_candidates(
        fallback_clients.withColumn("shelf", global_list_key),
        ranked_candidates,
        join_fallback_clients(purchases),
    )
    candidates = join_fallback_clients(peer_recs).drop("place").unionByName(global_recs)
    fallback_recs = _select_top_k(
        candidates.groupBy("client_id", "product_id").agg(
            F.max("score").alias("score")
        ),
        k,
    )
    return join_fallback_clients(peer_recs, "anti").unionByName(fallback_recs)


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    with_ones = materialize(candidates).withColumn("one", lit(1))
    return materialize(
        running(
            with_ones,
            ["shelf"],
            [desc("score"), "product_id"],
            position=sum_preceding("one"),
        ).drop("one")
    )


def _get_unseen_candidates(
    clients: DataFrame, ranked_candidates: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return the products each client has not ordered among the top `depth` of its candidate list.

    `depth` is the number of distinct products the client has ordered plus k, so no lower rank could be selected.
    """
    last_position = col("depth") - 1
    start = col("start")
    buckets = clients.withColumn(
        "start", explode(sequence(lit(0), last_position, lit(_RANK_BUCKET_SIZE)))
    )
    positions = repartition_for_fanout(buckets, "client_id", "start").select(
        "client_id",
        "shelf",
        explode(
            sequence(start, least(start + _RANK_BUCKET_SIZE - 1, last_position))
        ).alias("position"),
    )
    candidates = lookup_join(
        positions, ranked_candidates, ["shelf", "position"]
    ).select("client_id", "product_id", "score")
    return candidates.join(purchases, ["client_id", "product_id"], "anti")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("client_id").orderBy(desc("score"), "product_id")
    )
    return candidates.select(
        "client_id", rank.alias("place"), "product_id", "score"
    ).filter(col("place") <= k)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cut_off: date = date(2024, 10, 1),
) -> DataFrame:
    """Recommend five not-yet-ordered products per client, and write them to `recommendations` under `out`."""
    path = f"{resolve_output_folder(spark, out, 'recommendations')}/recommendations"
    with scratch_scope():
        return write_table(
            recommend_products(read_orders(spark, data_dir, V2), cut_off), path
        )
