"""Test benchmark overlap detection against a brute-force search. All questions and documents are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillstream.llm.decontamination import (
    BenchmarkMatcher,
    build_benchmark_windows,
    drop_contaminated,
    find_overlap,
    remove_spans,
)
from tillstream.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

ITEM_SCHEMA = "item_id long, text string"


def find_words(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def build_windows(items, width):
    tokenised_items = [
        (item_id, [word[0] for word in find_words(text)]) for item_id, text in items
    ]
    return [
        (words[start : start + width], None if item_id is None else str(item_id))
        for item_id, words in tokenised_items
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def brute_force_overlap(text, windows):
    word_matches = find_words(text)
    words = [word[0] for word in word_matches]
    hit_positions = set()
    item_ids = set()
    for window, item_id in windows:
        for start in range(len(words)):
            if (
                words[start] == window[0]
                and words[start : start + len(window)] == window
            ):
                hit_positions.update(range(start, start + len(window)))
                item_ids.add(item_id)
    span_starts, span_ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        {
            "start": word_matches[first].start(),
            "end": word_matches[last].end(),
            "first_word": first,
            "end_word": last + 1,
        }
        for first, last in zip(span_starts, span_ends)
    ]
    return len(words), len(hit_positions), sorted(item_ids - {None}), spans


def build_matcher(windows):
    rows = [
        {"window": " ".join(window), "item_id": item_id} for window, item_id in windows
    ]
    return BenchmarkMatcher(
        pa.Table.from_pylist(
            rows, pa.schema({"window": pa.string(), "item_id": pa.string()})
        )
    )


def assert_matches_brute_force(texts, windows):
    overlaps = build_matcher(windows).overlaps([text.encode() for text in texts])
    for text, overlap in zip(texts, overlaps, strict=True):
        *counts, spans = brute_force_overlap(text, windows)
        assert list(overlap.values()) == [
            *counts,
            [tuple(span.values()) for span in spans],
        ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.text("aAéÉ😀 ,_\n", max_size=40),
    st.lists(st.text("aé😀 .", max_size=12), max_size=4),
)
def test_matcher_finds_all_occurrences_with_original_character_offsets(text, items):
    assert_matches_brute_force(
        [text, "", text[::-1]], build_windows(enumerate(items), 3)
    )


@pytest.mark.parametrize("seed", range(20))
def test_nested_and_overlapping_windows_match_at_any_block_offset_but_not_across_texts(
    seed, monkeypatch
):
    monkeypatch.setattr("tillstream.llm.decontamination._BLOCK_BYTES", 2**seed)
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return " ".join(
            rng.choices("abc", [8, 8, 1], k=rng.randint(min_words, max_words))
        )

    windows = build_windows(enumerate(random_text(4, 16) for _ in range(12)), 10)
    assert_matches_brute_force(
        [random_text(0, rng.choice([9, 700])) for _ in range(12)], windows
    )


def test_matches_multi_megabyte_window():
    word = "x" * 2_000_000
    (overlap,) = build_matcher([([word], "1"), (["b"], "2")]).overlaps(
        [f"a {word} {word} {word}x b".encode()]
    )
    assert (overlap["n_hit"], overlap["item_ids"]) == (3, ["1", "2"])


@pytest.mark.parametrize(
    "max_pattern_bytes", [2**20, 1000], ids=["one automaton", "several automata"]
)
def test_find_overlap_matches_brute_force(spark, max_pattern_bytes):
    rng = random.Random(1)
    question = generate_text(rng, 40)
    items = [
        (9, question),
        (10, question[60:200]),
        *[(2, "two words")] * 2,
        (None, "ONE"),
        (3, None),
        (4, "?"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 {generate_text(rng, 30)} {question.replace(' ', ' -- ')} {generate_text(rng, 5)}",
        " ".join(question.split()[:9]),
        " ".join(question.split()[:10]),
        "two wordsmiths, twotwo words",
        generate_text(rng, 20_000) + " two_words",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "one")]
    windows = build_benchmark_windows(table(spark, items, ITEM_SCHEMA))
    actual = find_overlap(
        table(spark, rows), windows, max_pattern_bytes=max_pattern_bytes
    )
    assert_rows_equal(
        actual.drop("text"),
        [
            (doc_id, *brute_force_overlap(text, build_windows(items, 10)))
            for doc_id, text in rows
        ],
    )


def test_matches_questions_and_answers_separately_and_removes_spans(spark):
    items = table(
        spark,
        [("q1", "What is two and two?", "It is four")],
        "name string, question string, answer string",
    )
    windows = build_benchmark_windows(
        items, item_id="name", texts=["question", "answer"]
    )
    docs = table(
        spark,
        [
            (1, "Só: WHAT is two, and two? Well, it is four!"),
            (2, "two it is"),
            (3, None),
        ],
    )
    cleaned_df = find_overlap(docs, windows).select(
        "doc_id", remove_spans(col("text"), col("spans")), "item_ids"
    )
    assert_rows_equal(
        cleaned_df, [(1, "Só: ? Well, !", ["q1"]), (2, "two it is", []), (3, None, [])]
    )


def test_handles_empty_tables_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "a leak"), (2, "clean")]), "n_hit", "overlap"
    )
    windows, empty_windows = (
        build_benchmark_windows(table(spark, items, ITEM_SCHEMA))
        for items in ([(1, "leak")], [])
    )
    assert find_overlap(table(spark, []), windows).collect() == []
    assert_rows_equal(
        find_overlap(docs, empty_windows).select("n_words", "n_hit"), [(2, 0), (1, 0)]
    )
    assert_conflicting_columns_preserved(find_overlap(docs, windows))
    assert (
        drop_contaminated(docs, windows).collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_drop_contaminated_evaluates_udf_once_without_shuffle(
    spark, sample_dir, capsys
):
    windows = build_benchmark_windows(table(spark, [(1, "leak")], ITEM_SCHEMA))
    drop_contaminated(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), windows
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(BENCHMARK_OVERLAP_SQL))
    actual = benchmark_overlap(spark, sample_dir).toArrow()
    assert actual.column_names == expected.column_names and any(
        actual["contaminated"].to_pylist()
    )
    assert_rows_equal(actual, to_tuples(expected))
