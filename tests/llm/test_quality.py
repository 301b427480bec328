"""Tests for the attention-based quality classifier: gradients, attention weights and held-out accuracy, using synthetic text."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillstream.llm import passages
from tillstream.llm.attention import GatedAttention
from tillstream.llm.passages import Passages
from tillstream.llm.quality import QualityModel, fit_quality_model
from tillstream.llm.queries import is_held_out, quality_scores, read_table

LABEL_SCHEMA = "doc_id long, quality int"
SPAM_TEXT = "BUY!! NOW!! $$$ " * 40


def generate_text_with_spam(rng, spam_index, num_passages):
    """Generate a text of about `num_passages` passages with spam at `spam_index`."""
    parts = [generate_text(rng, 70) for _ in range(num_passages)]
    parts[spam_index] = SPAM_TEXT
    return " ".join(parts)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(4)
    return [
        (
            n,
            (
                generate_text(rng, 420)
                if n % 2
                else generate_text_with_spam(rng, rng.randrange(6), 6)
            ),
        )
        for n in range(120)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(n, n % 2) for n in range(130)] + [(1, 1), (None, 0), (2, None), (3, 7)]
    docs_df = with_conflicting_columns(
        table(spark, [*examples, examples[0], (None, "no id"), (121, None)]),
        "label",
        "quality",
    )
    return fit_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA))


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.binary(max_size=90) | st.text("ab \n", max_size=90).map(str.encode),
        min_size=1,
        max_size=4,
    )
)
def test_split_is_lossless_and_features_are_independent_of_batching(texts):
    assert all(b"".join(passages.split(text, 16)) == text for text in texts)
    unbatched_features = Passages.joined(
        passages.extract_features([text]) for text in texts
    )
    assert all(
        map(np.array_equal, passages.extract_features(texts), unbatched_features)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = Passages(
        rng.integers(0, 256, (9, 5)), rng.integers(0, 12, 36), np.arange(9)
    )
    bag_sizes = np.array([4, 1, 4])
    labels = np.array([1.0, 0.0, 0.5])
    network = GatedAttention.untrained(np.full(5, 0.5), 0.3)
    for name in ("output", "embedding"):
        network.weights[name] += rng.normal(size=network.weights[name].shape)

    def compute_loss():
        probs, _ = network.predict(instances, bag_sizes)
        return -np.mean(labels * np.log(probs) + (1 - labels) * np.log(1 - probs))

    for name, gradient in network.gradients(instances, bag_sizes, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )
        network.weights[name] -= delta


def test_attention_locates_spam_in_documents_longer_than_training_examples(
    spark, model
):
    rng = random.Random(5)
    docs_df = table(
        spark,
        [
            (0, generate_text_with_spam(rng, 0, 20)),
            (1, generate_text_with_spam(rng, 19, 20)),
            (2, generate_text(rng, 1400)),
        ],
    )
    spam_first, spam_last, clean = (
        row[0]
        for row in docs_df.orderBy("doc_id").select(model.assess("text")).collect()
    )
    assert max(spam_first.score, spam_last.score) < 0.3 and clean.score > 0.7
    assert sum(spam_first.attention[:2]) > 0.5 and sum(spam_last.attention[-2:]) > 0.5
    assert sum(clean.attention) == pytest.approx(1)


def test_learns_labels_that_depend_only_on_vocabulary():
    rng = random.Random(6)
    anagrams = ["listen", "silent"]
    labels = np.arange(400) % 2
    texts = [
        " ".join(f"{generate_text(rng, 12)} {anagrams[label]}" for _ in range(4))
        for label in labels
    ]
    bags = [passages.extract_features([text.encode()]) for text in texts]
    probs, _ = GatedAttention.fit(bags[:300], labels[:300]).predict(
        Passages.joined(bags[300:]), np.ones(100, int)
    )
    assert np.mean((probs > 0.5) == labels[300:]) >= 0.95


def test_edge_case_scores_are_valid_and_unchanged_after_save_and_load(
    spark, model, root
):
    docs_df = table(spark, [*enumerate(EDGE_CASE_TEXTS), (8, "very long " * 400_000)])
    scores = dict(to_tuples(docs_df.select("doc_id", model.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]
    model.save(spark, root)
    assert_rows_equal(
        docs_df.select("doc_id", QualityModel.load(spark, root).score("text")),
        scores.items(),
    )
    assert table(spark, []).select(model.score("text")).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 1, 1), ([(0, 1), (1, 1)], 0.9, 1), ([(0, 0)], 0, 0.1)],
)
def test_empty_or_single_class_labels_predict_one_class(
    spark, examples, labels, low, high
):
    docs_df = table(spark, examples[:6])
    model = fit_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert all(
        low <= score <= high
        for (score,) in to_tuples(docs_df.select(model.score("text")))
    )


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    spark, examples, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        GatedAttention,
        "fit",
        lambda bags, _: samples.append([[*bag.word_counts] for bag in bags]),
    )
    labels_df = table(spark, [(n, n % 2) for n in range(120)], LABEL_SCHEMA)
    fit_quality_model(table(spark, examples), labels_df, max_documents=10)
    fit_quality_model(
        table(spark, examples[::-1], partitions=1), labels_df, max_documents=10
    )
    fit_quality_model(table(spark, examples), labels_df, max_passages=30)
    assert len(samples[0]) == 10 and samples[0] == samples[1]
    assert 20 < sum(map(len, samples[2])) <= 30


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, sample_dir, root):
    scores_pdf = quality_scores(spark, sample_dir).toPandas()
    labels_df = read_table(spark, sample_dir, "labels")
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_df.toPandas())
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.94

    read_table(spark, sample_dir, "documents").select("doc_id", "text").write.parquet(
        f"{root}/documents.parquet"
    )
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{root}/labels.parquet"
    )
    assert_rows_equal(
        quality_scores(spark, root), scores_pdf.itertuples(index=False, name=None)
    )
