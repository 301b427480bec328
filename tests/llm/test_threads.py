"""Tests for quote parsing and quote-based thread reconstruction, using synthetic messages."""

import random
import textwrap
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillstream.llm.quotes import hash_passages, split_by_quote_level
from tillstream.llm.threads import MIN_QUOTED_SHARE, link_conversations

SCHEMA = "message_id long, text string"
QUESTION = "Does the blue kettle fit on the small stove? I measured it twice and I am still not sure."


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def parents(spark, texts):
    linked_df = link_conversations(table(spark, enumerate(texts), SCHEMA))
    return [
        (row.parent_id, row.quote_level)
        for row in linked_df.orderBy("message_id").collect()
    ]


@pytest.mark.parametrize(
    ("text", "levels"),
    [
        (
            "On Monday, Ann wrote:\n\n> Bo wrote:\n>> a\n> > b\n> c\n\nd",
            {2: ["a", "b"], 1: ["c"], 0: ["d"]},
        ),
        (
            "> a\nyes\n> b\n  no, 2 > 1\r\n",
            {1: ["a", "", "b"], 0: ["yes", "", "  no, 2 > 1"]},
        ),
        ("She wrote:\na poem", {0: ["She wrote:", "a poem"]}),
        (
            "ok\n-----Original Message-----\nFrom: Ann\nSubject: Hi\n\na\n> b",
            {0: ["ok"], 1: ["a"], 2: ["b"]},
        ),
        (">\n> \n", {}),
    ],
)
def test_splits_lines_by_quote_level(text, levels):
    assert split_by_quote_level(text) == levels


def test_passage_hashes_ignore_wrapping_case_and_punctuation():
    original_hashes = {
        passage_hash
        for _, passage_hash, _ in hash_passages(split_by_quote_level(QUESTION))
    }
    reformatted = quote_text(
        textwrap.fill(QUESTION.upper().replace(" AND", ", AND"), 20)
    )
    assert (
        len(
            original_hashes
            & {
                passage_hash
                for _, passage_hash, _ in hash_passages(
                    split_by_quote_level(reformatted)
                )
            }
        )
        == 3
    )


@pytest.mark.parametrize("stop", ["。", "！", "？", "?\t", "...\n", "! "])
def test_single_quoted_sentence_matches_for_any_terminator(stop):
    original_hashes = {
        passage_hash
        for _, passage_hash, _ in hash_passages(
            split_by_quote_level(f"明天下雨{stop}«Café» — 3.5 km{stop}后天下雪")
        )
    }
    assert [
        (passage_hash in original_hashes, word_count)
        for _, passage_hash, word_count in hash_passages(
            split_by_quote_level("> CAFÉ, 3.5 km")
        )
    ] == [(True, 4)]


def test_reconstructs_interleaved_threads_and_strips_quotes(either_spark):
    rng = random.Random(8)
    own_text = {}
    texts = {}
    parent = {}
    root = {}
    depth = {}
    for n in range(150):
        parent[n] = None if n % 50 == 0 else n - 1 if n < 20 else rng.randrange(n)
        own_text[n] = texts[n] = generate_text(rng, 30) + "\nSent from my phone."
        root[n], depth[n] = root.get(parent[n], n), depth.get(parent[n], -1) + 1
        if parent[n] is not None:
            quotation = rng.choice(
                [texts[parent[n]], textwrap.fill(own_text[parent[n]], 30)]
            )
            texts[n] = "\n\n".join(
                rng.sample([own_text[n], f"Someone wrote:\n{quote_text(quotation)}"], 2)
            )
    order = sorted(own_text, key=lambda n: (depth[n], n))
    turn = {
        n: [other for other in order if root[other] == root[n]].index(n)
        for n in own_text
    }

    messages_df = table(
        either_spark,
        [(-n, text, n) for n, text in texts.items()],
        f"{SCHEMA}, sent long",
    )
    columns = ("sent", "conversation_id", "turn", "depth", "parent_id", "own_text")
    linked_df = link_conversations(messages_df, sent="sent").select(*columns)
    assert_rows_equal(
        linked_df,
        [
            (n, -root[n], turn[n], depth[n], parent[n] and -parent[n], own_text[n])
            for n in own_text
        ],
    )


def test_nested_quotes_disambiguate_identical_replies_and_skip_missing_messages(spark):
    other_question = "Which bus goes to the old harbour on Sundays?"
    thanks_reply = f"{quote_text(QUESTION)}\nThanks!"
    texts = [
        QUESTION,
        other_question,
        thanks_reply,
        f"{quote_text(other_question)}\nThanks!",
        f"{quote_text(thanks_reply)}\nWelcome.",
        f"{quote_text(quote_text(other_question))}\n> Thanks! This reply never reached the archive and says much more than that.\nTrue.",
        "> Only a later message says this.\nOdd.",
        "Only a later message says this.",
    ]
    no_parent = (None, None)
    assert parents(spark, texts) == [
        no_parent,
        no_parent,
        (0, 1),
        (1, 1),
        (2, 1),
        (1, 2),
        no_parent,
        no_parent,
    ]


def test_quote_of_duplicated_text_links_to_latest_source(strained_spark):
    texts = [QUESTION, f"{quote_text(QUESTION)}\nYes."] * 40
    assert parents(strained_spark, texts) == [
        (n - 1, 1) if n % 2 else (None, None) for n in range(80)
    ]


def test_footer_repeated_in_later_messages_still_counts_toward_parent(spark):
    footer = " ".join(
        " ".join(f"term{n}x{word}" for word in range(20)) + "." for n in range(3)
    )
    first_message = f"Does the blue kettle fit on the small camping stove?\n\n{footer}"
    texts = [
        first_message,
        f"Which bus goes to the harbour?\n\n{footer}",
        f"{quote_text(first_message)}\nYes.",
    ]
    assert parents(spark, texts) == [(None, None), (None, None), (0, 1)]


def test_parent_need_not_be_latest_source_of_any_passage(spark):
    first = "The kettle is blue."
    second = "The stove is small."
    texts = [
        f"{first}\n\n{second}\n\nWill it fit?",
        first,
        second,
        f"> {first}\nNice.\n> {second}\nPity.",
    ]
    assert parents(spark, texts) == [(None, None)] * 3 + [(0, 1)]


@pytest.mark.parametrize("min_share", [MIN_QUOTED_SHARE, 0.5])
def test_parents_match_brute_force(either_spark, min_share):
    rng = random.Random(3)
    sentences = [
        " ".join(f"term{n}x{word}" for word in range(rng.randint(1, 9))) + "."
        for n in range(25)
    ]
    parts = [
        ["\n\n".join(rng.sample(sentences, rng.randint(1, 5))) for _ in range(3)]
        for _ in range(120)
    ]
    texts = [
        f"{quote_text(quote_text(inner))}\n{quote_text(outer)}\n{own_text}"
        for own_text, outer, inner in parts
    ]
    message_passages = [
        list(hash_passages(split_by_quote_level(text))) for text in texts
    ]
    unquoted_hashes = [
        {passage_hash for level, passage_hash, _ in passages if level == 0}
        for passages in message_passages
    ]

    def score_candidates(n):
        doc_freq = Counter(
            passage_hash for hashes in unquoted_hashes[:n] for passage_hash in hashes
        )
        for level in (1, 2):
            word_counts = {
                passage_hash: count
                for depth, passage_hash, count in message_passages[n]
                if depth == level
            }
            for candidate_id in range(n):
                overlap = unquoted_hashes[candidate_id] & word_counts.keys()
                if (
                    sum(map(word_counts.get, overlap)) / sum(word_counts.values())
                    >= min_share
                ):
                    yield -level, sum(
                        1000 * word_counts[passage_hash] // doc_freq[passage_hash]
                        for passage_hash in overlap
                    ), candidate_id

    linked_df = link_conversations(
        table(either_spark, enumerate(texts), SCHEMA), min_share=min_share
    )
    expected = [
        (n, max(score_candidates(n), default=[None])[-1]) for n in range(len(texts))
    ]
    assert_rows_equal(linked_df.select("message_id", "parent_id"), expected)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    reply = f"{quote_text(QUESTION)}\nYes."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, QUESTION),
        (20, reply),
        (20, reply),
        (20, ">" * 5000 + " deep"),
    ]
    linked_df = link_conversations(
        with_conflicting_columns(table(spark, rows, SCHEMA), "turn", "parent", "root")
    )
    unlinked_rows = [
        (n, n, 0, (text or "").strip()) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    expected = [
        *unlinked_rows,
        (None, None, 0, QUESTION),
        *[(20, None, 1, "Yes.")] * 2,
        (20, 20, 0, ""),
    ]
    assert_rows_equal(
        linked_df.select("message_id", "conversation_id", "turn", "own_text"), expected
    )
    assert_conflicting_columns_preserved(linked_df)
    assert parents(spark, []) == []
