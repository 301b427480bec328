"""Reconstruct conversation threads from quoted text, for email or forum messages without reply headers.

Quoted passages are joined by hash to their source messages. An as-of join selects the latest earlier source of each as
a candidate parent, so a phrase shared by a million messages yields one candidate instead of a million. Candidates are
scored on all the quoted passages they wrote, and other sources are looked up only where they could still rank higher.
Threads are then resolved by pointer jumping, in a number of passes logarithmic in the longest reply chain.
Texts are scanned twice and only hashes are materialized in between.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.llm import quotes
from tillstream.llm.columns import pack_columns, to_utf8_bytes
from tillstream.llm.tasks import prepare_workers
from tillstream.operators.running import last_preceding, running, sum_preceding
from tillstream.operators.skew import lookup_join, hint_sort_merge
from tillstream.storage.scratch import materialize

MIN_QUOTED_SHARE = 0.15

_PASSAGES_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "hash": pa.int64(), "words": pa.int32()})
)
_TEXTS_PER_BLOCK = 256
_OUTPUT_COLUMNS = (
    "conversation_id",
    "turn",
    "depth",
    "parent_id",
    "quote_level",
    "own_text",
)


def link_conversations(
    messages: DataFrame,
    message_id: str = "message_id",
    text: str = "text",
    sent: str | None = None,
    min_share: float = MIN_QUOTED_SHARE,
) -> DataFrame:
    """Add each message's position in its conversation and `own_text`, its text with quotations removed.

    `parent_id` is the earlier message quoted at `quote_level`, the shallowest level with a known source, so a thread
    stays connected when a message is missing. A source must account for at least `min_share` of that level's words.
    Candidates are ranked by rarity-weighted word count and then by recency. Messages are ordered by the `sent` column
    and then by id, nulls first. `conversation_id` is the id of the thread's root message, `depth` the number of replies
    from the root, and `turn` the zero-based position by depth and then time, so a reply always follows its parent.

    A message with no matching quotation, such as a null or empty text, starts a new conversation. Rows with the same
    id, time and text are treated as one message and get the same position. Other rows with a duplicate or null id are
    separate messages.
    """
    prepare_workers(messages.sparkSession)

    @arrow_udf(from_arrow_type(_PASSAGES_TYPE))
    def extract_passages(texts: pa.Array) -> pa.Array:
        blocks = (
            _parse_quote_levels(texts[start : start + _TEXTS_PER_BLOCK])
            for start in range(0, len(texts), _TEXTS_PER_BLOCK)
        )
        hashed_blocks = (
            [list(quotes.hash_passages(levels)) for levels in block] for block in blocks
        )
        return pa.concat_arrays(
            [pa.array(block, _PASSAGES_TYPE) for block in hashed_blocks]
        )

    @arrow_udf("string")
    def strip_quotes(texts: pa.Array) -> pa.Array:
        return pa.array(
            ["\n".join(levels.get(0, [])) for levels in _parse_quote_levels(texts)],
            pa.string(),
        )

    sent_at = col(sent) if sent else lit(0)
    node = struct(
        sent_at.alias("sent"),
        col(message_id).alias("id"),
        xxhash64(to_utf8_bytes(text)).alias("variant"),
    )
    parsed = materialize(
        messages.select(
            node.alias("node"), extract_passages(to_utf8_bytes(text)).alias("passages")
        )
    )
    parents = _find_parents(parsed.select("node", inline("passages")), min_share)
    replies = _with_roots(parents).withColumn("one", lit(1))
    positions = running(
        replies, ["root"], ["depth", "node"], earlier=sum_preceding("one")
    )

    rows = messages.select(
        node.alias("node"),
        pack_columns(messages, *_OUTPUT_COLUMNS),
        strip_quotes(to_utf8_bytes(text)).alias("own_text"),
    )
    return lookup_join(rows, positions, ["node"], "left").select(
        "row.*",
        coalesce("root", "node")["id"].alias("conversation_id"),
        coalesce(col("earlier") + 1, lit(0)).alias("turn"),
        coalesce("depth", lit(0)).alias("depth"),
        col("parent.id").alias("parent_id"),
        "quote_level",
        "own_text",
    )


def _parse_quote_levels(texts: pa.Array) -> Iterator[dict[int, list[str]]]:
    return (
        quotes.split_by_quote_level(text.as_py().decode(errors="replace"))
        for text in texts
    )


def _find_parents(passages: DataFrame, min_share: float) -> DataFrame:
    """Return `node`, `parent` and `quote_level` for each message that has a parent."""
    is_original = col("level") == 0
    flagged = passages.withColumns(
        {"author": when(is_original, col("node")), "own": is_original.cast("int")}
    )
    matched = running(
        flagged,
        ["hash"],
        ["node", "own"],
        latest=last_preceding("author"),
        writers=sum_preceding("own"),
    )
    sources = passages.where(is_original).select(col("node").alias("parent"), "hash")

    rarity_score = expr("greatest(1000L * words div greatest(writers, 1), 1)").alias(
        "rare"
    )
    passage = when(
        col("writers") > 0, struct("hash", "words", "writers", "latest", rarity_score)
    )
    quotations = (
        matched.where(~is_original).repartition("node").groupBy("node", "level")
    )
    quotations = quotations.agg(
        F.sum("words").alias("total"),
        collect_list(passage).alias("quoted"),
        collect_set("latest").alias("proposed"),
    )
    quotations = materialize(quotations.where(size("proposed") > 0))

    best = materialize(
        _select_best_candidates(
            _score_candidates(
                quotations.withColumn("parent", explode("proposed")), sources, min_share
            )
        )
    )
    contested = materialize(_find_contested_passages(quotations, best, min_share))
    if not contested.isEmpty():
        extra_candidates = contested.join(hint_sort_merge(sources), "hash").where(
            col("parent") < col("latest")
        )
        extra_candidates = (
            extra_candidates.select("node", "level", "parent")
            .distinct()
            .join(hint_sort_merge(quotations), ["node", "level"])
        )
        best = materialize(
            _select_best_candidates(
                best.unionByName(
                    _score_candidates(extra_candidates, sources, min_share)
                )
            )
        )
    return best.select("node", "parent", col("level").alias("quote_level"))


def _score_candidates(
    candidates: DataFrame, sources: DataFrame, min_share: float
) -> DataFrame:
    """Return candidates that meet `min_share`, with their rarity score (`rare`) and multi-source hashes (`shared`)."""
    pairs = candidates.select("node", "level", "total", "parent", inline("quoted"))
    is_shared = col("writers") > 1
    older_pairs = pairs.where(is_shared & (col("parent") < col("latest")))
    shared_hashes = collect_list(when(is_shared, col("hash"))).alias("shared")
    return (
        pairs.where(col("parent") == col("latest"))
        .unionByName(
            older_pairs.join(hint_sort_merge(sources), ["hash", "parent"], "semi")
        )
        .groupBy("node", "level", "total", "parent")
        .agg(F.sum("words").alias("words"), F.sum("rare").alias("rare"), shared_hashes)
        .where(col("words") / col("total") >= min_share)
        .drop("words", "total")
    )


def _select_best_candidates(scored: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("node").orderBy("level", desc("rare"), desc("parent"))
    )
    return scored.withColumn("rank", rank).where(col("rank") == 1).drop("rank")


def _find_contested_passages(
    quotations: DataFrame, best: DataFrame, min_share: float
) -> DataFrame:
    """Return the quoted passages whose other sources could outrank the current `best` candidate.

    A better candidate must have written a passage that the current best did not. It must also have written one outside
    the most common passages that together fall short of `min_share` or of the best rarity score. Either set is enough
    to find it, so the one with fewer sources is used.
    """
    best_scores = best.select("node", struct("level", "rare", "shared").alias("best"))
    shared_passages = (
        quotations.where(size("proposed") > 1)
        .select(
            "node",
            "level",
            "total",
            F.filter("quoted", lambda passage: passage.writers > 1).alias("quoted"),
        )
        .join(hint_sort_merge(best_scores), "node", "left")
        .where(col("best").isNull() | (col("level") <= col("best.level")))
        .withColumn("best", when(col("level") == col("best.level"), col("best")))
        .where(col("best").isNull() | (size("best.shared") < size("quoted")))
        .select("node", "level", "total", "best", inline("quoted"))
        .withColumn(
            "lacked", coalesce(~array_contains("best.shared", col("hash")), lit(True))
        )
        .withColumn("bar", coalesce("best.rare", lit(0)))
        .drop("best")
    )
    quotation_window = Window.partitionBy("node", "level")
    cumulative_window = quotation_window.orderBy(desc("writers"), "hash")
    meets_min_share = F.sum("words").over(cumulative_window) / col("total") >= min_share
    shared_passages = shared_passages.withColumn(
        "needed",
        meets_min_share & (F.sum("rare").over(cumulative_window) >= col("bar")),
    )
    lacked_cost, needed_cost = (
        F.sum(expr(f"if({name}, writers, 0)")).over(quotation_window)
        for name in ("lacked", "needed")
    )
    is_selected = when(lacked_cost < needed_cost, col("lacked")).otherwise(
        col("needed")
    )
    return (
        shared_passages.withColumn("taken", is_selected)
        .where("taken")
        .select("node", "level", "hash", "latest")
    )


def _with_roots(parents: DataFrame) -> DataFrame:
    """Add `root` and `depth` by pointer jumping. Each pass doubles the distance covered by unresolved replies."""
    pending = parents.withColumns(
        {"root": col("parent"), "depth": lit(1).cast("long"), "arrived": lit(False)}
    )
    resolved = pending.limit(0)
    while not pending.isEmpty():
        ancestor = struct("root", "depth", "arrived").alias("up")
        pointers = resolved.union(pending).select(col("node").alias("root"), ancestor)
        updated = lookup_join(pending, pointers, ["root"], "left").withColumns(
            {
                "root": coalesce("up.root", "root"),
                "depth": col("depth") + coalesce("up.depth", lit(0)),
                "arrived": coalesce("up.arrived", lit(True)),
            }
        )
        updated = materialize(updated.select(*pending.columns))
        resolved = resolved.union(updated.where("arrived"))
        pending = updated.where(~col("arrived"))
    return resolved.drop("arrived")
