"""Suffix, LCP and longest-previous-factor arrays over short strings (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start : start + length]``.

    Returns the suffix array, as indexes into ``starts``, and the LCP array: the length in bytes of the longest
    common prefix of each sorted suffix and its predecessor.
    """
    width = int(lengths.max())
    sort_keys = sliding_window_view(np.pad(data, (0, width + 2)), width + 2)[starts]
    sort_keys *= (
        np.arange(width + 2, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    )
    # Append the length as a tiebreaker, so a suffix sorts before one that extends it with zero bytes.
    sort_keys[:, width:] = lengths.astype(">u2").view(np.uint8).reshape(-1, 2)
    suffix_array = np.argsort(sort_keys.view(f"S{width + 2}").ravel(), kind="stable")
    sort_keys = sort_keys[suffix_array]
    lengths = lengths[suffix_array]
    mismatches = sort_keys[1:] != sort_keys[:-1]
    mismatches[:, width] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return suffix_array, np.concatenate([[0], lcp])


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix of smaller position, or 0 if below ``min_length``.

    Uses vectorised pointer jumping: until a suffix points to a smaller position, it takes its target's pointer and
    the minimum of their two LCP values.
    """
    pointers = np.arange(-1, len(positions) - 1)
    prefix_lengths = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(prefix_lengths)
    while len(active):
        active = active[positions[pointers[active]] >= positions[active]]
        targets = pointers[active]
        prefix_lengths[active] = np.minimum(
            prefix_lengths[active], prefix_lengths[targets]
        )
        pointers[active] = pointers[targets]
        active = active[prefix_lengths[active] > 0]
    return prefix_lengths


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    positions: np.ndarray,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP with any suffix of smaller position, or 0 if below ``min_length``.

    The LCP never increases with distance in the suffix array, so the best earlier match is the previous or next
    smaller position in that order. Suffixes of equal position, such as those of one document, do not match.
    """
    suffix_array, lcp = build_suffix_array(data, starts, lengths)
    positions = positions[suffix_array]
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.append(lcp[1:], 0)[::-1], min_length
    )[::-1]
    lpf = np.empty(len(suffix_array), np.int64)
    lpf[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return lpf
