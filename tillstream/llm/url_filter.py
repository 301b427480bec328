"""Filtering URLs by rules and, where no rule fits, by two character language models. Only built-in functions are used.

One model is counted from accepted URLs and one from rejected ones. Each is a variable-order Markov model: a context
is used only if it was seen often enough, and is blended with the shorter ones by Witten-Bell smoothing. A URL's score
is its log-likelihood under the rejected model less that under the accepted one, per character. Platt scaling on URLs
that were kept out of the counts turns the score into the chance that the URL should be blocked.

Counts stay in tables and are joined through `lookup`, so the models can be of any size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.columns import ascii_lower, join_decisions, digest, pack_columns
from tillstream.operators.skew import lookup_join, repartition_for_fanout
from tillstream.storage.scratch import materialize

MAX_ORDER = 4
MIN_CONTEXT_COUNT = 3
ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
_OUTPUT_COLUMNS = ("host", "path", "rule", "score", "block_chance", "verdict")
_CALIBRATION_FOLDS = 5

# Scores are calibrated in bins of this width. They lie within about 100 of 0, which bounds the number of bins.
_BIN_WIDTH = 0.002

# Log-ratios are summed as integers of this scale, so that the order of the sum cannot change a verdict.
_SCALE = 10**9


class UrlRule(NamedTuple):
    """Fits `host` and all its subdomains, for the paths that start with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to a `/`, `?` or `#`, with A to Z lower-cased. Empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to a `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def find_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; else null. Of equals the longer host wins."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    fitting = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    ):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        named = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        fitting = fitting.when(fits, named)
    return fitting


@dataclass(frozen=True)
class UrlModel:
    """The counts of both models for each `gram` and each `context`, and the line from scores to log-odds."""

    grams: DataFrame
    contexts: DataFrame
    alphabet: int
    max_order: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_order: int = MAX_ORDER,
        min_context_count: int = MIN_CONTEXT_COUNT,
    ) -> "UrlModel | None":
        """Learn from all rows of `url` and `rejected`; None unless both kinds of URL get counted.

        Repeated examples count once and those with a null are ignored. A fifth, chosen by hash, calibrates. If that
        lacks a kind, or its rejected URLs score no higher, the score itself is taken for the log-odds.
        """
        examples = materialize(examples.select("url", "rejected").dropna().distinct())
        calibrates = pmod(xxhash64("url"), _CALIBRATION_FOLDS) == 0
        grams = materialize(_count_ngrams(examples.filter(~calibrates), max_order))
        alphabet, *characters = (
            grams.filter(length("gram") == 1)
            .agg(F.count("*"), *map(F.sum, _CLASSES))
            .first()
        )
        if not all(characters):
            return None
        model = cls(
            grams,
            materialize(_count_contexts(grams, min_context_count)),
            alphabet,
            max_order,
        )

        held_out = examples.filter(calibrates)
        scored = join_decisions(
            held_out, model.scores(held_out), url_digest=digest("url")
        )
        bins = scored.groupBy(
            (F.round(col("score") / _BIN_WIDTH) * _BIN_WIDTH).alias("bin"), "rejected"
        ).count()
        slope, intercept = _fit_platt_scaling(sorted(bins.collect()))
        return replace(model, slope=slope, intercept=intercept) if slope > 0 else model

    def scores(self, urls: DataFrame) -> DataFrame:
        """`url_digest`, `score` and `block_chance` for each distinct `url`. Null counts as empty."""
        distinct = urls.select(coalesce("url", lit("")).alias("url")).distinct()
        digested = materialize(distinct.withColumn("url_digest", digest("url")))
        window = explode(_char_ngrams("url", self.max_order)).alias("window")
        windows = repartition_for_fanout(digested, "url_digest").select(
            "url_digest", window
        )
        weighted = lookup_join(
            windows, self.log_ratios(windows.select("window").distinct()), ["window"]
        )
        scored = weighted.groupBy("url_digest").agg(
            (F.sum("log_ratio") / F.count("*") / _SCALE).alias("score")
        )
        return scored.withColumn(
            "block_chance", 1 / (1 + exp(-self.slope * col("score") - self.intercept))
        )

    def log_ratios(self, windows: DataFrame) -> DataFrame:
        """For each distinct `window`, the scaled `log_ratio` of its last character's chances in the two models."""
        suffixes = windows.select(
            "window",
            posexplode(_ngram_suffixes("window", self.max_order)).alias(
                "order", "gram"
            ),
        )
        suffixes = materialize(suffixes.withColumn("context", _ngram_context("gram")))
        counted = lookup_join(
            lookup_join(suffixes, self.contexts, ["context"]),
            self.grams,
            ["gram"],
            "left",
        )

        def chance(kind: str) -> Column:
            def blend(shorter: Column, level: Column) -> Column:
                seen = level[f"{kind}_seen"]
                types = level[f"{kind}_types"]
                return coalesce(
                    (coalesce(level[kind], lit(0)) + types * shorter) / (seen + types),
                    shorter,
                )

            return aggregate("levels", lit(1 / (self.alphabet + 1)), blend)

        level = struct("order", *_CLASSES, *self.contexts.drop("context").columns)
        levels = counted.groupBy("window").agg(
            sort_array(collect_list(level)).alias("levels")
        )
        log_ratio = log(chance("rejected")) - log(chance("accepted"))
        return levels.select(
            "window", rint(log_ratio * _SCALE).cast("long").alias("log_ratio")
        )


def classify_urls(
    rows: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    model: UrlModel | None = None,
    block_above: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the `rule` that fits, `score`, `block_chance` and the `verdict` to every row.

    The verdict is the rule's; without one, a `block_chance` above `block_above` blocks. Unless a `model` is given, it
    is learnt from the URLs that the rules decide. If they give no model, the scores are null and the others are
    allowed. A null URL counts as empty, and equal URLs get equal verdicts.
    """
    address = coalesce(col(url).cast("string"), lit(""))
    parts = (
        address.alias("url"),
        extract_host(address).alias("host"),
        extract_path(address).alias("path"),
    )
    parsed = rows.select(pack_columns(rows, *_OUTPUT_COLUMNS), *parts)
    ruled = parsed.withColumn(
        "fit", find_matching_rule(col("host"), col("path"), rules)
    )
    model = model or UrlModel.fit(
        ruled.withColumn("rejected", col("fit.verdict") == BLOCK)
    )
    if model is None:
        scored = ruled.withColumns(
            dict.fromkeys(["score", "block_chance"], lit(None).cast("double"))
        )
    else:
        scored = lookup_join(
            ruled.withColumn("url_digest", digest("url")),
            model.scores(ruled),
            ["url_digest"],
        )
    verdict = coalesce(
        "fit.verdict", when(col("block_chance") > block_above, BLOCK), lit(ALLOW)
    )
    return scored.withColumns({"rule": col("fit.rule"), "verdict": verdict}).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def _char_ngrams(url: str, max_order: int) -> Column:
    """Each character of a URL, and its end, together with the `max_order` before it."""
    padded = concat(lit(_START * max_order), url, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)


def _ngram_suffixes(window: str, max_order: int) -> Column:
    return array(*[right(window, lit(order + 1)) for order in range(max_order + 1)])


def _ngram_context(gram: str) -> Column:
    return left(gram, length(gram) - 1)


def _count_ngrams(examples: DataFrame, max_order: int) -> DataFrame:
    """Only the longest grams are counted from the URLs. The shorter ones are sums of those."""
    windows = examples.select(
        "rejected", explode(_char_ngrams("url", max_order)).alias("window")
    )
    longest = windows.groupBy("window").agg(
        count_if(~col("rejected")).alias("accepted"),
        count_if("rejected").alias("rejected"),
    )
    grams = longest.select(
        explode(_ngram_suffixes("window", max_order)).alias("gram"), *_CLASSES
    )
    return grams.groupBy("gram").agg(*[F.sum(kind).alias(kind) for kind in _CLASSES])


def _count_contexts(grams: DataFrame, min_count: int) -> DataFrame:
    """How often each model saw a context, null if too seldom to use it, and how many different characters followed."""
    least = when(col("context") == "", 1).otherwise(max(min_count, 1))
    return (
        grams.withColumn("context", _ngram_context("gram"))
        .groupBy("context")
        .agg(
            *[
                when(F.sum(kind) >= least, F.sum(kind)).alias(f"{kind}_seen")
                for kind in _CLASSES
            ],
            *[count_if(col(kind) > 0).alias(f"{kind}_types") for kind in _CLASSES],
        )
        .dropna("all", subset=[f"{kind}_seen" for kind in _CLASSES])
    )


def _fit_platt_scaling(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """The slope and intercept that fit (score, rejected, count), by Newton's method on Platt's softened labels."""
    accepted, rejected = (
        sum(count for _, kind, count in bins if kind == wanted)
        for wanted in (False, True)
    )
    targets = {False: 1 / (accepted + 2), True: (rejected + 1) / (rejected + 2)}
    slope = intercept = 0.0
    for _ in range(50 if accepted and rejected else 0):
        by_slope = by_intercept = mixed = 0.0
        curve_slope = curve_intercept = 1e-9
        for score, kind, count in bins:
            chance = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            error = count * (chance - targets[kind])
            spread = count * chance * (1 - chance)
            by_slope = by_slope + error * score
            by_intercept = by_intercept + error
            mixed = mixed + spread * score
            curve_slope = curve_slope + spread * score**2
            curve_intercept = curve_intercept + spread
        if abs(by_slope) + abs(by_intercept) < 1e-9 * (accepted + rejected):
            break
        determinant = max(curve_slope * curve_intercept - mixed**2, 1e-12)
        slope -= (curve_intercept * by_slope - mixed * by_intercept) / determinant
        intercept -= (curve_slope * by_intercept - mixed * by_slope) / determinant
    return slope, intercept
