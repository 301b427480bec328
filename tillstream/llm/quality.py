"""A document quality classifier that reads every passage and learns from document labels which ones matter.

Each document is modelled as a bag of passages (`passages`) fed to a gated attention network (`attention`). The
network is fitted on a bounded sample of whole labelled documents, with features extracted on the executors. Scoring
is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.llm import passages
from tillstream.llm.attention import GatedAttention
from tillstream.llm.columns import to_utf8_bytes
from tillstream.llm.passages import NUM_STYLE_FEATURES, Passages
from tillstream.llm.tasks import prepare_workers, batches_to_rows
from tillstream.operators.skew import hint_sort_merge
from tillstream.storage.scratch import materialize

MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_PASSAGES = 80_000

_BAG_TYPE = pa.struct(
    {"styles": pa.binary(), "words": pa.binary(), "word_counts": pa.list_(pa.int64())}
)
_PASSAGES_PER_BLOCK = 4096
_MAX_LOG_ODDS = 40.0

# The last bits of a matrix product depend on a row's position in its batch. Rounding masks the difference.
_SCORE_DECIMALS = 10


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Predictions depend only on the text; a null text is treated as one empty passage."""

    network: GatedAttention
    passage_bytes: int

    def assess(self, text_col: Column | str) -> Column:
        """Return a struct of `score`, the probability of label 1, and `attention`, the weight of each passage."""

        @arrow_udf("score double, attention array<double>")
        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                (*self.network.predict(*bags), bags[1])
                for bags in _iter_bag_blocks(texts, self.passage_bytes)
            ]
            scores, attention_weights, bag_sizes = map(
                np.concatenate, zip(*predictions)
            )
            attention = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(bag_sizes)]), attention_weights
            )
            return pa.StructArray.from_arrays(
                [scores.round(_SCORE_DECIMALS), attention], ["score", "attention"]
            )

        return predict_batch(to_utf8_bytes(text_col))

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that a text has label 1."""
        return self.assess(text_col)["score"]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table."""
        arrays = {
            "centre": self.network.centre,
            "passage_bytes": [self.passage_bytes],
            **self.network.weights,
        }
        values = [np.ravel(array).astype(float) for array in arrays.values()]
        table = pa.table(
            {
                "name": list(arrays),
                "shape": list(map(np.shape, arrays.values())),
                "values": values,
            }
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        prepare_workers(spark)
        arrays = {
            name: np.reshape(values, shape)
            for name, shape, values in spark.read.parquet(path).collect()
        }
        centre, (passage_bytes,) = arrays.pop("centre"), arrays.pop("passage_bytes")
        return cls(GatedAttention(centre, arrays), int(passage_bytes))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    passage_bytes: int = passages.PASSAGE_BYTES,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> QualityModel:
    """Fit a classifier on the documents whose ids are labelled 0 or 1 in `labels_df`.

    The training sample has at most `max_documents` whole documents and `max_passages` passages in total. It is
    selected by hash, so the model does not depend on input partitioning. Null ids and other label values are ignored,
    conflicting labels are averaged and duplicate rows count once. With no training examples, every score is 1.
    """
    prepare_workers(docs_df.sparkSession)
    texts_df = docs_df.select(
        col(id_col).alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    targets_df = labels_df.select(
        col(id_col).alias("doc_id"), col(label_col).cast("double").alias("label")
    )
    targets_df = (
        targets_df.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels_df = targets_df.join(
        hint_sort_merge(texts_df.select("doc_id").distinct()), "doc_id", "semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id")).limit(
        max_documents
    )

    @arrow_udf(from_arrow_type(_BAG_TYPE))
    def extract_bags(batch: pa.Array) -> pa.Array:
        bags = (
            passages.extract_features(passages.split(text.as_py(), passage_bytes))
            for text in batch
        )
        return pa.array(
            [
                (bag.styles.tobytes(), bag.words.tobytes(), bag.word_counts)
                for bag in bags
            ],
            _BAG_TYPE,
        )

    labelled_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    examples_df = labelled_df.select(
        xxhash64("doc_id", "text").alias("draw"),
        "label",
        extract_bags("text").alias("bag"),
    )
    examples_df = materialize(
        examples_df.dropDuplicates(["draw"]).select("draw", "label", "bag.*")
    )
    sample = sorted(
        batches_to_rows(
            _collect_bounded_sample(
                examples_df, max_documents, max_passages
            ).to_batches()
        )
    )
    if not sample:
        return QualityModel(
            GatedAttention.untrained(np.zeros(NUM_STYLE_FEATURES), _MAX_LOG_ODDS),
            passage_bytes,
        )
    bags = [
        Passages(
            np.frombuffer(styles, (np.uint8, NUM_STYLE_FEATURES)),
            np.frombuffer(words, np.uint16),
            np.array(word_counts),
        )
        for _, _, styles, words, word_counts in sample
    ]
    return QualityModel(
        GatedAttention.fit(bags, np.array([row[1] for row in sample])), passage_bytes
    )


def _collect_bounded_sample(
    examples_df: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    """Collect the examples that fit the limits, chosen in hash order. Sizes are read first to avoid over-fetching."""
    remaining_passages, sample_keys = max_passages, []
    for sample_key, num_passages in (
        examples_df.select("draw", size("word_counts"))
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    ):
        if num_passages <= remaining_passages:
            remaining_passages -= num_passages
            sample_keys.append(sample_key)
    sample_keys_df = examples_df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sample_keys, pa.int64())})
    )
    return examples_df.join(broadcast(sample_keys_df), "draw", "semi").toArrow()


def _iter_bag_blocks(
    texts: pa.Array, passage_bytes: int
) -> Iterator[tuple[Passages, np.ndarray]]:
    """Yield (passage features, passage count per document) for blocks of whole documents."""
    buffer, bag_sizes = [], []
    for doc_number, text in enumerate(texts, 1):
        doc_passages = passages.split(text.as_py(), passage_bytes)
        buffer += doc_passages
        bag_sizes.append(len(doc_passages))
        if len(buffer) >= _PASSAGES_PER_BLOCK or doc_number == len(texts):
            yield passages.extract_features(buffer), np.array(bag_sizes)
            buffer, bag_sizes = [], []
