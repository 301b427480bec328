"""Client segmentation by purchasing behaviour."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, log

from tillstream.functions.money import is_positive
from tillstream.layouts import V2
from tillstream.plans.clients import SCORING_DATE, compute_client_activity
from tillstream.sources.feeds import read_orders
from tillstream.storage.scratch import resolve_output_folder, materialize


def with_log_activity(clients: DataFrame) -> DataFrame:
    """Add `log_activity`, the input vector of the saved model.

    The log transform keeps an outlier such as the reseller from forming its own segment.
    """
    log_features = array(*map(log, ("recency_days", "order_days", "total_spent")))
    return clients.withColumn("log_activity", array_to_vector(log_features))


def segment_clients(
    orders: DataFrame,
    model_path: str,
    num_segments: int = 5,
    scoring_date: date = SCORING_DATE,
    seed: int = 7,
) -> DataFrame:
    """Cluster clients by k-means on their standardised log recency, frequency and spend.

    The fitted scaler and k-means model are saved as a pipeline at `model_path`. With fewer than two distinct
    feature vectors, no model is saved and every client is assigned segment 0.
    """
    clients = materialize(
        compute_client_activity(
            orders.filter(is_positive("total_amount")), scoring_date, "total_amount"
        )
    )
    features = with_log_activity(clients)
    if features.select("log_activity").distinct().limit(2).count() < 2:
        return clients.withColumn("segment", lit(0))
    stages = [
        StandardScaler(inputCol="log_activity", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=seed
        ),
    ]
    model = Pipeline(stages=stages).fit(features)
    model.save(model_path)
    return model.transform(features).select(*clients.columns, "segment")


def client_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each client to one of five segments and save the model to the `model` folder under `out`."""
    return segment_clients(
        read_orders(spark, data_dir, V2),
        f"{resolve_output_folder(spark, out, 'segments')}/model",
    )
