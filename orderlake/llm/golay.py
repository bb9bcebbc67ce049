"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding is thus a 12-bit locality-sensitive hash, and decoding a word's 23 neighbours as well
yields at most six codewords, including that of every word one bit away.

A fingerprint is split into three segments. If two fingerprints differ in three bits or fewer, then by the pigeonhole
principle either one segment is equal and another differs in at most one bit, or each differs in exactly one.
Keys of 33 to 36 bits cover these cases, so unrelated fingerprints collide about once in 10^8 pairs.
"""

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3
SEGMENT_BITS = (22, 21, 21)

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator polynomial of the code.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword, which is that codeword's upper 12 bits."""
    return (words ^ _SYNDROME_TABLE[_syndromes(words)]) >> _CHECK_BITS


def nearby_codewords(segments: np.ndarray, n_bits: int) -> np.ndarray:
    """Return up to six codeword indexes per segment, padded with -1. Segments within one bit share an index.

    Of two segments one bit apart, exactly one has odd parity, so only odd-parity segments need neighbours decoded.
    """
    bit_masks = 1 << np.arange(n_bits)
    syndromes = _syndromes(segments)[:, None] ^ _syndromes(bit_masks)
    neighbours = (
        segments[:, None] ^ bit_masks ^ _SYNDROME_TABLE[syndromes]
    ) >> _CHECK_BITS
    indexes = np.sort(
        np.where(
            np.bitwise_count(segments)[:, None] & 1,
            neighbours,
            decode(segments)[:, None],
        )
    )
    indexes[:, 1:][indexes[:, 1:] == indexes[:, :-1]] = -1
    return np.sort(indexes)[:, -6:]


def generate_blocking_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indexes and blocking keys, about 50 per fingerprint. Fingerprints within three bits share a key."""
    shifts = np.cumsum((0, *SEGMENT_BITS[:-1]))
    segments = [
        fingerprints >> shift & (1 << n_bits) - 1
        for shift, n_bits in zip(shifts, SEGMENT_BITS)
    ]
    codewords = [
        nearby_codewords(segment, n_bits)
        for segment, n_bits in zip(segments, SEGMENT_BITS)
    ]
    cases = [
        (segments[exact_idx], [codewords[fuzzy_idx]])
        for exact_idx, fuzzy_idx in permutations(range(len(segments)), 2)
    ]
    for case_id, (exact_segment, fuzzy_codewords) in enumerate(
        [*cases, (np.zeros_like(fingerprints), codewords)]
    ):
        rows = np.arange(len(fingerprints))
        keys = exact_segment
        for indexes in fuzzy_codewords:
            valid_rows, valid_cols = np.nonzero(indexes[rows] >= 0)
            rows = rows[valid_rows]
            keys = keys[valid_rows] << _INDEX_BITS | indexes[rows, valid_cols]
        yield rows, keys << 3 | case_id
