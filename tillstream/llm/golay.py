"""Join keys for 64-bit fingerprints within Hamming distance 3, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords, its nearest
codeword. A word one bit away is within distance 4 of that codeword, and no word has more than six codewords within
distance 4. Probing those few codewords therefore covers the nearest codewords of all one-bit neighbours.

A fingerprint is split into three segments, across which three bit errors can be distributed in only two ways:

- One segment has no errors, so one of the others has at most one. The key combines the exact value of the first
  segment with a codeword of the second, for each of the six ordered pairs of segments.
- Each segment has exactly one error, so all three parities flip. The key combines one codeword from each of two
  segments with the differences between the parities.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3
KEY_BITS = 37

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and its dimensions.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# (bit offset, width) of each segment. Segments are zero-padded to the word length.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_TABLE_SHIFT = 34


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices within distance 4 of each 23-bit word: the nearest, then five more or five -1s."""
    errors = _build_syndrome_table()[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def generate_fuzzy_keys(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate about 34 entries per fingerprint, as parallel arrays of fingerprint index, join key and build-side flag.

    Entries without the flag are probe-only. Any two distinct fingerprints within `MAX_DISTANCE` bits share a key
    for which at least one of them is on the build side.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    tables = [
        _build_exact_and_fuzzy_keys(segments[exact], codewords[fuzzy])
        for exact, fuzzy in permutations(range(3), 2)
    ]
    tables.append(_build_all_fuzzy_keys(segments, codewords))
    indices, keys, is_build_side = zip(*tables)
    keys = [
        table_keys | (table_id << _TABLE_SHIFT)
        for table_id, table_keys in enumerate(keys)
    ]
    return np.concatenate(indices), np.concatenate(keys), np.concatenate(is_build_side)


def _build_exact_and_fuzzy_keys(
    exact_segment: np.ndarray, codewords: np.ndarray
) -> tuple[np.ndarray, ...]:
    # Each neighbour's list includes the other's nearest codeword, so only the one with the lower index needs to probe.
    indices, ranks = np.nonzero(codewords >= codewords[:, :1])
    return (
        indices,
        (exact_segment[indices] << _INDEX_BITS) | codewords[indices, ranks],
        ranks == 0,
    )


def _build_all_fuzzy_keys(
    segments: list[np.ndarray], codewords: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    # Exactly one fingerprint of a pair has odd parity in its first segment. It is the build side, and the other probes.
    parity0, parity1, parity2 = (
        np.bitwise_count(segment).astype(np.int64) & 1 for segment in segments
    )
    emit_mask = (
        (codewords[0][:, :, None] >= 0)
        & (codewords[1][:, None, :] >= 0)
        & (parity0 == 0)[:, None, None]
    )
    emit_mask[:, 0, 0] = True
    indices, ranks0, ranks1 = np.nonzero(emit_mask)
    parity_diffs = ((parity0 ^ parity1) << 1) | (parity0 ^ parity2)
    keys = (
        ((parity_diffs[indices] << _INDEX_BITS) | codewords[0][indices, ranks0])
        << _INDEX_BITS
    ) | codewords[1][indices, ranks1]
    return indices, keys, parity0[indices] == 1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word after division by the generator polynomial."""
    remainders = words.copy()
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        remainders ^= ((remainders >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return remainders


@cache
def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, sorted by Hamming weight and padded with -1."""
    positions = range(_WORD_BITS)
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(positions, weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, 6), -1)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table
