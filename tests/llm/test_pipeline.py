"""Test each stage of the corpus pipeline. The injected duplicates, benchmark leaks and spam are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_token_files import whole
from tillstream.llm.queries import read_table
from tillstream.llm.token_files import TokenSequences

SCHEMA = "doc_id long, text string, source string"


def write_data_dir(spark, folder, documents, labels, benchmark_items):
    with_conflicting_columns(
        table(spark, documents, SCHEMA), "score", "slot"
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents_and_tokens_follow_mix_order(
    either_spark, tmp_path, root
):
    rng = random.Random(9)
    question = generate_text(rng, 25)
    original = generate_text(rng, 3000)
    clean = [
        (n, generate_text(rng, 120), "big" if n % 4 else f"small {n % 8}")
        for n in range(160)
    ]
    clean.append((160, original, None))
    spam = [(n, "CLICK!! HERE!! " * (n - 190), "big") for n in range(200, 240)]
    duplicates = [
        clean[0],
        (300, original.upper().replace("É", "é").capitalize(), "big"),
        (301, f"{original} more", "big"),
    ]
    contaminated = [
        (400, f"{generate_text(rng, 2000)} {question.replace(' ', ', ')}", "big")
    ]
    labels = [(row[0], 1) for row in clean[::2]] + [(row[0], 0) for row in spam[::2]]
    data_dir = write_data_dir(
        either_spark,
        tmp_path,
        clean + spam + duplicates + contaminated,
        labels,
        [(1, question)],
    )

    positions_df = corpus_pipeline.run(either_spark, data_dir, root)
    filtered, deduplicated, decontaminated, mixed = (
        pq.read_table(f"{root}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage_output, expected in [
        (filtered, clean + duplicates + contaminated),
        (deduplicated, clean + contaminated),
        (decontaminated, clean),
    ]:
        assert sorted(stage_output["doc_id"].to_pylist()) == sorted(
            row[0] for row in expected
        )
    columns = read_table(either_spark, data_dir, "documents").columns
    assert all(
        stage_output.column_names == columns
        for stage_output in (filtered, deduplicated, decontaminated, mixed)
    )

    sources = mixed["source"].to_pylist()
    assert [sources.count(name) for name in ("big", "small 0", "small 4", None)] == [
        104,
        20,
        20,
        1,
    ]
    assert [row.doc_id for row in positions_df.orderBy("start").collect()] == mixed[
        "doc_id"
    ].to_pylist()
    token_stream = np.concatenate(
        [ids[np.array(mask)] for ids, mask in TokenSequences(f"{root}/tokens")]
    )
    assert token_stream.tolist() == [
        token_id for text in mixed["text"].to_pylist() for token_id in (*whole(text), 0)
    ]


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], 0), (EDGE_CASE_TEXTS * 2, len(EDGE_CASE_TEXTS) - 2)],
    ids=["empty", "odd"],
)
def test_handles_empty_input_and_edge_case_documents(spark, tmp_path, texts, kept):
    documents = [(n % 5 or None, text, None) for n, text in enumerate(texts)]
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, documents, [], [])
        ).count()
        == kept
    )
