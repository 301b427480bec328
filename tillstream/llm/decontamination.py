"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Questions, answers and documents share one normalisation: ASCII letters are lowercased, and a word is a run of ASCII
letters, digits and non-ASCII characters. Each benchmark window (word n-gram) is one pattern of the automaton.
Documents are scanned in a single pass, without a shuffle, and matches are mapped back to original character offsets.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.llm.automaton import UNKNOWN_SYMBOL, AhoCorasickAutomaton
from tillstream.llm.columns import (
    ascii_lower,
    join_decisions,
    digest,
    pack_columns,
    to_utf8_bytes,
)
from tillstream.llm.tasks import prepare_workers
from tillstream.storage.scratch import materialize

WINDOW_WORDS = 10

# About a million windows. For prose, the automaton uses two to three bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 64 * 2**20

# Texts are scanned in blocks of this size to bound the intermediate arrays. A longer text is never split.
_BLOCK_BYTES = 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


def build_benchmark_windows(
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_id: str = "item_id",
    texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Return a benchmark's distinct (`window`, `item_id`) pairs. `texts` names its question and answer columns.

    A text with fewer than `window_words` words produces a single window. Null texts and texts without words produce none.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    texts_df = items.select(
        col(item_id).cast("string").alias("item_id"),
        explode(array(*[col(name).cast("string") for name in texts])).alias("text"),
    )
    words_df = texts_df.select(
        "item_id",
        regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return (
        words_df.select(explode(windows).alias("window"), "item_id")
        .where(col("window") != "")
        .distinct()
    )


def find_overlap(
    docs: DataFrame,
    windows: DataFrame,
    text: str = "text",
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add columns describing each row's overlap with the output of `build_benchmark_windows`.

    `n_words` is the word count and `n_hit` the number of words covered by a matching window. `item_ids` lists the
    items of those windows, sorted as strings. `spans` holds the runs of matched words as 0-based, end-exclusive
    character offsets into the original text (`start`, `end`) and word offsets (`first_word`, `end_word`).

    Null and empty texts have no words, and duplicate rows get identical results. An item with a null ID produces hits
    but is not listed. An empty benchmark matches nothing. A benchmark over `max_pattern_bytes` is not broadcast whole:
    it is hash-partitioned across several automata that each need one scan, which gives the same result.
    """
    return _scan_documents(
        docs, pack_columns(docs, *_OVERLAP_TYPE.names), windows, text, max_pattern_bytes
    ).select("row.*", "overlap.*")


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    text: str = "text",
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Return, unchanged, the rows for which `find_overlap` reports no hits."""
    scanned_df = _scan_documents(
        docs, pack_columns(docs), windows, text, max_pattern_bytes
    )
    return scanned_df.where(col("overlap.n_hit") == 0).select("row.*")


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the `spans` reported by `find_overlap` from a text, so that the rest of a long document can be kept."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    return when(text.isNotNull(), array_join(clean_segments, ""))


def _scan_documents(
    docs: DataFrame,
    row_struct: Column,
    windows: DataFrame,
    text: str,
    max_pattern_bytes: int,
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    windows = materialize(windows.select("window", "item_id"))
    total_bytes = (
        windows.agg(F.sum(octet_length(concat_ws(" ", "window", "item_id")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / max_pattern_bytes)
    final_shard, *other_shards = (
        windows.where(pmod(xxhash64("window", "item_id"), num_shards) == i)
        for i in range(num_shards)
    )

    df = docs.select(row_struct, to_utf8_bytes(text).alias("text"))
    if other_shards:
        df = join_decisions(
            df, _find_hits_by_text(df, other_shards), text_digest=digest("text")
        )
    else:
        df = df.withColumn(
            "earlier", lit(None).cast(from_arrow_type(pa.list_(_OVERLAP_TYPE)))
        )
    return df.select(
        "row", _compute_overlap(final_shard, col("earlier")).alias("overlap")
    )


def _find_hits_by_text(df: DataFrame, shards: Sequence[DataFrame]) -> DataFrame:
    """Collect the overlaps with each benchmark shard by text digest, omitting texts without hits."""
    null_overlaps = lit(None).cast(from_arrow_type(pa.list_(_OVERLAP_TYPE)))
    scans = (
        df.select(
            digest("text").alias("text_digest"),
            _compute_overlap(shard, null_overlaps).alias("hit"),
        )
        for shard in shards
    )
    hits_df = reduce(
        DataFrame.union,
        [materialize(scan.where(col("hit.n_hit") > 0).distinct()) for scan in scans],
    )
    return hits_df.groupBy("text_digest").agg(collect_list("hit").alias("earlier"))


def _compute_overlap(windows: DataFrame, prior_overlaps: Column) -> Column:
    matcher = windows.sparkSession.sparkContext.broadcast(
        BenchmarkMatcher(windows.toArrow())
    )

    def scan(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
        return pa.array(
            matcher.value.overlaps(texts.to_pylist(), prior_batch.to_pylist()),
            _OVERLAP_TYPE,
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it a second time for a filter on its result.
    scan_udf = arrow_udf(scan, from_arrow_type(_OVERLAP_TYPE)).asNondeterministic()
    return scan_udf("text", prior_overlaps)


class BenchmarkMatcher:
    """Matcher for the output of `build_benchmark_windows`. Holds the automaton, vocabulary and item IDs per window."""

    def __init__(self, windows: pa.Table):
        words, boundaries = _tokenize_words(
            windows["window"].cast(pa.binary()).to_pylist()
        )
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._automaton = AhoCorasickAutomaton(
            encoded.indices.to_numpy(), boundaries, len(encoded.dictionary)
        )
        items = (
            pa.table({"final": self._automaton.finals, "item_id": windows["item_id"]})
            .drop_null()
            .sort_by("final")
        )
        self._finals = items["final"].to_numpy()
        self._item_ids = items["item_id"].combine_chunks()

    def overlaps(
        self,
        texts: Sequence[bytes],
        prior_overlaps: Sequence[list[dict] | None] | None = None,
    ) -> Iterator[dict]:
        """Yield the overlap for each UTF-8 text, merged with its `prior_overlaps` from other automata."""
        prior_overlaps = prior_overlaps or [None] * len(texts)
        # Arrow rehashes the vocabulary for every block, so the block size grows with the vocabulary.
        block_ids = np.cumsum(list(map(len, texts))) // max(
            _BLOCK_BYTES, 4 * self._vocabulary.nbytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(texts)]
        ):
            yield from self._overlaps_in_block(
                texts[start:end], prior_overlaps[start:end]
            )

    def _overlaps_in_block(
        self, texts: Sequence[bytes], prior_overlaps: Sequence[list[dict] | None]
    ) -> Iterator[dict]:
        words, boundaries = _tokenize_words(texts)
        ends, final_states = self._automaton.matches(
            pc.index_in(words, self._vocabulary).fill_null(UNKNOWN_SYMBOL).to_numpy()
        )
        starts = ends - self._automaton.depths(final_states)
        in_single_text = starts >= boundaries[np.searchsorted(boundaries, ends) - 1]
        starts, ends, final_states = (
            starts[in_single_text],
            ends[in_single_text],
            final_states[in_single_text],
        )

        match_offsets = np.searchsorted(ends, boundaries, side="right").tolist()
        for i, (start, end) in enumerate(pairwise(boundaries.tolist())):
            match_slice, text_overlaps = (
                slice(match_offsets[i], match_offsets[i + 1]),
                prior_overlaps[i] or (),
            )
            if match_slice.start == match_slice.stop and not text_overlaps:
                yield {"n_words": end - start, "n_hit": 0, "item_ids": [], "spans": []}
                continue
            start_counts, end_counts = (
                np.bincount(pos[match_slice] - start, minlength=end - start + 1)
                for pos in (starts, ends)
            )
            is_hit = np.cumsum(start_counts - end_counts) > 0
            item_ids = self._items_of(np.unique(final_states[match_slice]))
            for overlap in text_overlaps:
                item_ids.update(overlap["item_ids"])
                for span in overlap["spans"]:
                    is_hit[span["first_word"] : span["end_word"]] = True
            spans = _find_original_spans(
                texts[i].translate(_NORMALIZATION_TABLE), is_hit
            )
            yield {
                "n_words": end - start,
                "n_hit": int(is_hit.sum()),
                "item_ids": sorted(item_ids),
                "spans": spans,
            }

    def _items_of(self, final_states: np.ndarray) -> set[str]:
        starts, ends = (
            np.searchsorted(self._finals, final_states, side)
            for side in ("left", "right")
        )
        counts = ends - starts
        indices = np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
        return set(self._item_ids.take(indices).unique().to_pylist())


def _tokenize_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised words of all texts as a flat array, and the word offsets of the text boundaries."""
    normalized = b" ".join(texts).translate(_NORMALIZATION_TABLE)
    starts, ends = _find_runs(np.frombuffer(normalized, np.uint8) != _SPACE)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    boundaries = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), boundaries


def _find_original_spans(normalized: bytes, is_hit: np.ndarray) -> list[tuple]:
    """Return the character and word offsets of each run of matched words. Normalisation preserves all offsets."""
    data = np.frombuffer(normalized, np.uint8)
    leading_bytes = data[data & 0xC0 != 0x80]
    word_starts, word_ends = _find_runs(leading_bytes != _SPACE)
    hit_starts, hit_ends = _find_runs(is_hit)
    return list(
        zip(
            word_starts[hit_starts].tolist(),
            word_ends[hit_ends - 1].tolist(),
            hit_starts.tolist(),
            hit_ends.tolist(),
        )
    )


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
