"""Shared helpers for fitting, saving and applying MLlib models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint, stack

from tillstream.storage.scratch import materialize


def fit_and_save_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Fit and save a logistic regression of `label_col`, boolean or from 0 to 1, on numeric `feature_cols`.

    Features are first binned to the nearest 0.1, so they should be logarithms or on a similar scale.
    The solver then iterates over the weighted bins, whose number does not grow with the data.

    One all-zero example per class acts as a prior. An empty or single-class training set therefore
    gives a conservative model instead of an error or probabilities of 0 or 1.
    """
    binned_features = [(rint(col(name) * 10) / 10).alias(name) for name in feature_cols]
    positive_weight = F.sum(col(label_col).cast("decimal(10,9)"))
    label_weights = stack(
        lit(2),
        lit(1.0),
        col("ones").cast("double"),
        lit(0.0),
        col("zeros").cast("double"),
    )
    weighted_bins = (
        examples.groupBy(*binned_features)
        .agg(
            positive_weight.alias("ones"), (count("*") - positive_weight).alias("zeros")
        )
        .select(label_weights.alias("label", "count"), *feature_cols)
        .filter(col("count") > 0)
        .select("label", *feature_cols, "count")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        "id", *[lit(0.0)] * len(feature_cols), lit(1)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(materialize(weighted_bins.union(prior))).save(path)


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability predicted by the classifier saved at `path`."""
    scored = PipelineModel.load(path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
