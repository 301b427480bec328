"""Tests for URL rules, and for the two n-gram language models against a recursive reference, using synthetic URLs."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tillstream.llm.queries import URL_RULES, read_table, url_verdicts
from tillstream.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlModel, classify_urls

EXAMPLE_SCHEMA = "url string, rejected boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme",
    "http://",
    "http://É😀.invalid/\n😀",
    "http://long.invalid/" + "ab" * 20_000,
]


def generate_labelled_urls(seed, count):
    """Yield (url, rejected) pairs from overlapping vocabularies, so the classes are not perfectly separable."""
    rng = random.Random(seed)
    shared_words = ["home", "page", "shop"]
    vocabularies = {
        False: ["news", "library", "docs", *shared_words],
        True: ["casino", "pills", "xx-win", *shared_words],
    }
    for rejected in rng.choices([False, True], [2, 1], k=count):
        host, path_segment = rng.choices(vocabularies[rejected], k=2)
        yield f"https://{host}.invalid/{path_segment}/{rng.randrange(10**5)}", rejected


def fit_reference_model(urls, alphabet_size):
    next_char_counts = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in char_ngrams(url)):
        for order in range(5):
            next_char_counts[ngram[4 - order : 4]][ngram[4]] += 1

    def smoothed_prob(context, char):
        backoff_prob = (
            smoothed_prob(context[1:], char) if context else 1 / (alphabet_size + 1)
        )
        counts = next_char_counts[context]
        return (
            (counts[char] + len(counts) * backoff_prob) / (counts.total() + len(counts))
            if counts.total() >= 3
            else backoff_prob
        )

    return lambda url: sum(
        math.log(smoothed_prob(ngram[:4], ngram[4])) for ngram in char_ngrams(url)
    ) / (len(url) + 1)


def char_ngrams(url):
    padded = f"\x02\x02\x02\x02{url}\x03"
    return [padded[start : start + 5] for start in range(len(url) + 1)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Blog.EXAMPLE.org/es/1?x=/#y": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/15": ("example.org", "/EN/15", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "a://É.com/fr/b://c.com/de/": ("É.com", "/fr/b://c.com/de/", "com/fr/", ALLOW),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", BLOCK),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    classified_df = classify_urls(table(spark, zip(cases), "url string"), URL_RULES)
    rule_verdicts_df = classified_df.select(
        "url", "host", "path", "rule", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_rows_equal(
        rule_verdicts_df, [(url, *expected) for url, expected in cases.items()]
    )


def test_scores_match_reference_models(either_spark):
    labelled_urls = list(generate_labelled_urls(1, 150))
    examples_df = table(
        either_spark,
        [*labelled_urls, *labelled_urls[:50], (None, True), ("x", None)],
        EXAMPLE_SCHEMA,
    )
    train_rows = set(
        to_tuples(examples_df.dropna().where(pmod(xxhash64("url"), 5) != 0))
    )
    alphabet_size = len({char for url, _ in train_rows for char in url}) + 1
    allow_model, block_model = (
        fit_reference_model(
            [url for url, rejected in train_rows if rejected == label], alphabet_size
        )
        for label in (False, True)
    )

    urls = [*EDGE_CASE_URLS, *EDGE_CASE_URLS, *dict(generate_labelled_urls(2, 30))]
    urls_df = with_conflicting_columns(
        table(either_spark, zip(urls), "url string"), "score", "url_digest", "fit"
    )
    classified_df = classify_urls(urls_df, [], model=UrlModel.fit(examples_df))
    assert_rows_equal(
        classified_df.select("url", "score"),
        [(url, block_model(url or "") - allow_model(url or "")) for url in urls],
    )
    assert_conflicting_columns_preserved(classified_df)


def test_model_is_accurate_and_calibrated_on_unseen_urls(spark):
    model = UrlModel.fit(table(spark, generate_labelled_urls(3, 3000), EXAMPLE_SCHEMA))
    classified_pdf = classify_urls(
        table(spark, generate_labelled_urls(4, 1500), EXAMPLE_SCHEMA), [], model=model
    ).toPandas()
    assert ((classified_pdf.verdict == BLOCK) == classified_pdf.rejected).mean() > 0.87
    for _, bucket in classified_pdf.groupby(
        (classified_pdf.block_chance.rank(method="first") - 1) // 500
    ):
        assert bucket.block_chance.mean() == pytest.approx(
            bucket.rejected.mean(), abs=0.06
        )


@pytest.mark.parametrize(
    "urls", [[], ["http://a.org/", "http://b.net/"]], ids=["empty", "one kind"]
)
def test_falls_back_to_rules_without_examples_of_both_classes(spark, urls):
    classified_df = classify_urls(
        table(spark, zip(urls), "url string"), [UrlRule(BLOCK, "org", "/")]
    )
    assert_rows_equal(
        classified_df.select("url", "verdict", "score"),
        zip(urls, [BLOCK, ALLOW], [None] * 2),
    )


def test_job_generalizes_rules_to_other_hosts_without_python_udfs(
    spark, sample_dir, capsys
):
    verdicts_df = url_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    pages_pdf = verdicts_df.toPandas()
    unmatched_pdf = pages_pdf[pages_pdf.rule.isna()]
    block_rates = (
        (unmatched_pdf.verdict == BLOCK).groupby(unmatched_pdf.path.str[:4]).mean()
    )
    assert len(pages_pdf) == read_table(spark, sample_dir, "pages").count()
    assert block_rates["/es/"] > 0.6 and block_rates["/fr/"] < 0.4
