"""Split texts into passages and extract language-independent style features and hashed words from each."""

import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

PASSAGE_BYTES = 512

_REST_OF_WORD_PATTERN = re.compile(rb"\S{0,32}")
_SPACE, _LINE_END, _LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL, _NON_ASCII = range(8)
_KINDS = 8
_SYMBOLS = 129
_WORD_LENGTHS = 16
_RATES = 4
NUM_STYLE_FEATURES = _SYMBOLS + _KINDS**2 + _WORD_LENGTHS + _RATES
WORD_BUCKETS = 2**16

_PASSAGES_PER_BLOCK = 256
_HASH_BITS = 40


class Passages(NamedTuple):
    """Passage features: one row of `styles` per passage, all hashed `words` in order, and per-passage `word_counts`.

    A style row holds the square roots of these ratios, quantized to bytes: the relative frequencies of characters,
    character class bigrams and word lengths; the repetition rates of the previous word, any word and word bigrams;
    and an inverse word count.
    """

    styles: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Passages"]) -> "Passages":
        return cls(*map(np.concatenate, zip(*parts)))


def split(text: bytes, passage_bytes: int = PASSAGE_BYTES) -> list[bytes]:
    """Split a text at word boundaries into passages of roughly equal length. Empty text gives one empty passage."""
    num_passages = -(-len(text) // passage_bytes)
    boundaries = [
        _REST_OF_WORD_PATTERN.match(text, len(text) * i // num_passages).end()
        for i in range(1, num_passages)
    ]
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def extract_features(passages: Sequence[bytes]) -> Passages:
    """Extract features from one or more passages, one block at a time."""
    starts = range(0, len(passages), _PASSAGES_PER_BLOCK)
    return Passages.joined(
        _extract_block_features(passages[start : start + _PASSAGES_PER_BLOCK])
        for start in starts
    )


def _extract_block_features(passages: Sequence[bytes]) -> Passages:
    num_passages = len(passages)

    def compute_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_repeat_rate(
        passage_ids: np.ndarray, hashes: np.ndarray, any_position: bool
    ) -> np.ndarray:
        keys = (passage_ids << _HASH_BITS) | (hashes & ((1 << _HASH_BITS) - 1))
        is_repeat = np.diff(np.sort(keys) if any_position else keys, prepend=-1) == 0
        return compute_frequencies(passage_ids, is_repeat, 2)[:, 1:]

    data = np.frombuffer(b" ".join([*passages, b""]), np.uint8)
    byte_passage_ids = np.repeat(
        np.arange(num_passages), [len(passage) + 1 for passage in passages]
    )
    byte_classes = _build_byte_class_table()[data]
    in_word = byte_classes > _LINE_END
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_bytes = (data * in_word).astype(np.uint16)
    prefix_sums = np.cumsum(
        _build_bigram_hash_table()[(np.roll(word_bytes, 1) << 8) | word_bytes]
    )
    word_hashes = np.diff(prefix_sums[ends], prepend=0)
    word_passage_ids = byte_passage_ids[starts]
    in_same_passage = word_passage_ids[1:] == word_passage_ids[:-1]
    word_counts = np.bincount(word_passage_ids, minlength=num_passages)

    features = [
        compute_frequencies(byte_passage_ids, np.minimum(data, _SYMBOLS - 1), _SYMBOLS),
        compute_frequencies(
            byte_passage_ids,
            np.roll(byte_classes, 1) * _KINDS + byte_classes,
            _KINDS**2,
        ),
        compute_frequencies(
            word_passage_ids,
            np.minimum(ends - starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        compute_repeat_rate(word_passage_ids, word_hashes, any_position=False),
        compute_repeat_rate(word_passage_ids, word_hashes, any_position=True),
        compute_repeat_rate(
            word_passage_ids[1:][in_same_passage],
            (31 * word_hashes[:-1] + word_hashes[1:])[in_same_passage],
            any_position=True,
        ),
        1 / (1 + word_counts)[:, None],
    ]
    styles = np.rint(255 * np.sqrt(np.hstack(features))).astype(np.uint8)
    return Passages(styles, (word_hashes % WORD_BUCKETS).astype(np.uint16), word_counts)


@cache
def _build_byte_class_table() -> np.ndarray:
    patterns = {
        _SPACE: rb"[ \t\f\v]",
        _LINE_END: rb"[\n\r]",
        _LOWER: rb"[a-z]",
        _UPPER: rb"[A-Z]",
        _DIGIT: rb"[0-9]",
        _STOP: rb"[.,;:]",
        _NON_ASCII: rb"[\x80-\xff]",
    }
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    for byte_class, pattern in patterns.items():
        byte_classes[
            [match.start() for match in re.finditer(pattern, bytes(range(256)))]
        ] = byte_class
    return byte_classes


@cache
def _build_bigram_hash_table() -> np.ndarray:
    """Build the table of byte bigram hashes, which are summed to hash a word. Two whitespace bytes contribute 0."""
    hashes = [
        xxh64_intdigest(bigram.to_bytes(2, "big")) >> (64 - _HASH_BITS)
        for bigram in range(1, 2**16)
    ]
    return np.array([0, *hashes], np.int64)
