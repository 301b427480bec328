"""Encode texts with a `tokenizers` definition, caching the token ids of each distinct word.

A byte-level tokenizer never merges across a word boundary. Texts are split at those boundaries with vectorized
operations and the ids of each piece are cached, which gives the same ids as encoding the full text, several times
faster. Other tokenizer types fall back to encoding full texts.
"""

import json
import os
import string
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_BLOCK_BYTES = 2 * 2**20
_REMEMBERED_BYTES = 32 * 2**20
_MAX_CACHED_BLOCKS = 256
_PIECES_PER_TEXT = 200

_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,;:!?"


class TextEncoder:
    """Encodes UTF-8 texts as token ids, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, special_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text end offsets of each block of texts. Texts must be valid UTF-8, not null."""
        data, offsets = _to_buffers(texts.cast(pa.large_binary()))
        encode_block = self._whole if self._token_bytes is None else self._by_pieces
        block_starts = np.flatnonzero(np.diff(offsets[:-1] // _BLOCK_BYTES, prepend=-1))
        for start, end in pairwise([*block_starts, len(texts)]):
            yield encode_block(
                data[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )

    def _whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            str(data[start:end], "utf-8") for start, end in pairwise(offsets.tolist())
        ]
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.cumsum(
            list(map(len, id_lists))
        )

    def _by_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = _find_word_ends(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = _from_buffers(data, boundaries).dictionary_encode()
        ids, ends = _to_buffers(self._ids_of(pieces.dictionary).take(pieces.indices))
        return ids.view(np.uint32), ends[np.searchsorted(boundaries, offsets[1:])] // 4

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the 32-bit token ids of each piece, encoding only cache misses. Pieces must be distinct."""
        cache = pa.Table.from_batches(self._known, _CACHE_SCHEMA)
        if cache.nbytes > _REMEMBERED_BYTES or len(self._known) > _MAX_CACHED_BLOCKS:
            # Frequent words are cached early, so evict the newer half.
            del self._known[len(self._known) // 2 :]
        indices = pc.index_in(cache["piece"], pieces)
        cached_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(pieces), bool)
        is_new[cached_indices] = False
        ids = cache["ids"].filter(indices.is_valid()).chunks
        if len(new_pieces := pieces.filter(is_new)):
            ids.append(self._learnt(new_pieces))
            self._known.append(pa.record_batch([new_pieces, ids[-1]], _CACHE_SCHEMA))
        order = np.argsort(np.concatenate([cached_indices, np.flatnonzero(is_new)]))
        return pa.chunked_array(ids, pa.large_binary()).combine_chunks().take(order)

    def _learnt(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating them where they meet at a word boundary, then split the ids by byte length."""
        data, offsets = _to_buffers(pieces)
        is_text_boundary = ~_find_word_ends(data)[offsets]
        is_text_boundary[::_PIECES_PER_TEXT] = True
        ids, _ = self._whole(data, offsets[is_text_boundary])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return _from_buffers(ids.view(np.uint8), 4 * token_offsets)


_encoder_cache: WeakKeyDictionary[Broadcast, TextEncoder] = WeakKeyDictionary()


def get_worker_encoder(definition: Broadcast, special_as_text: bool) -> TextEncoder:
    """Return the Python worker's encoder, so a job's tasks share its word cache. It lives as long as the broadcast."""
    if definition not in _encoder_cache:
        _encoder_cache[definition] = TextEncoder(definition.value, special_as_text)
    return _encoder_cache[definition]


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if encoding piece by piece could change a text's ids."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    respects_word_boundaries = (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"].encode()) & set(_WHITESPACE_BYTES + _PUNCTUATION_BYTES)
            for token in added_tokens
        )
    )
    if not respects_word_boundaries:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of word ends: a space or newline after non-whitespace, or punctuation after ASCII alphanumerics."""
    is_whitespace, is_punctuation, is_alphanumeric, is_whitespace_suffix = (
        _build_byte_classes()
    )
    positions = np.flatnonzero((is_whitespace | is_punctuation)[data[2:]]) + 2
    current = data[positions]
    previous = data[positions - 1]
    after_whitespace = is_whitespace_suffix[data[positions - 2], previous]
    mask = np.zeros(len(data) + 1, bool)
    mask[positions] = (is_whitespace[current] & ~after_whitespace) | (
        is_punctuation[current] & is_alphanumeric[previous]
    )
    return mask


@lru_cache(maxsize=1)
def _build_byte_classes() -> tuple[np.ndarray, ...]:
    classes = (
        _WHITESPACE_BYTES,
        _PUNCTUATION_BYTES,
        (string.ascii_letters + string.digits).encode(),
    )
    is_whitespace_suffix = np.zeros((256, 256), bool)
    spaces = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    # The Mongolian vowel separator was whitespace in earlier Unicode versions.
    for space in map(str.encode, [*spaces, "\N{MONGOLIAN VOWEL SEPARATOR}"]):
        is_whitespace_suffix[
            space[-2] if len(space) > 1 else slice(None), space[-1]
        ] = True
    return (
        *[np.isin(np.arange(256), list(members)) for members in classes],
        is_whitespace_suffix,
    )


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and value offsets as NumPy arrays."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a data buffer and value offsets. The inverse of `_to_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
