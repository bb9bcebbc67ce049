"""Content-defined anchors, used to co-locate identical substrings without enumerating every substring.

A window's anchor is its half-length substring with the smallest hash (a minimizer; Roberts et al., 2004).
Identical windows have identical anchors, and adjacent windows usually share one.
"""

from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import run_offsets, splitmix64

_CHUNK_SIZE = 1 << 15
_POSITION_BITS = 16


class Stretches(NamedTuple):
    """Spans of consecutive windows that share an anchor, each with a start offset, window count and anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Stretches":
        return Stretches(*(column[indices] for column in self))


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substrings at ``starts``. ``length`` must be at least 8."""
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _word_offsets(length):
        hashes = splitmix64(hashes + words[starts + offset])
    return hashes


def _anchor_positions(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the anchor's start offset for each window of ``data``. Ties resolve to the leftmost candidate."""
    words = _sliding_uint64_view(data).copy()
    n_candidates = len(data) - anchor_size + 1
    hashes = np.zeros(n_candidates, np.uint64)
    for offset in _word_offsets(anchor_size):
        hashes += words[offset : offset + n_candidates]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        n_candidates, dtype=np.uint64
    )
    covered = 1
    candidates_per_window = window_size - anchor_size + 1
    while covered < candidates_per_window:
        step = min(covered, candidates_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    return min_keys.astype(np.uint16)


def find_anchored_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Stretches:
    """Return spans covering every window that lies within a single text. ``offsets`` delimits the texts in ``data``."""
    anchor_size = window_size // 2
    n_windows = len(data) - window_size + 1
    starts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        chunk_positions = _anchor_positions(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
            window_size,
            anchor_size,
        )
        run_starts = run_offsets(chunk_positions)[:-1]
        starts.append(chunk_start + run_starts)
        positions.append(chunk_start + chunk_positions[run_starts].astype(np.int64))
    starts = np.concatenate(starts)
    positions = np.concatenate(positions)

    # A window inside a text has its anchor in the same text, so clip each span to the text containing its anchor.
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    ends = np.minimum(
        np.append(starts, n_windows)[1:], offsets[text_indices + 1] - window_size + 1
    )
    starts = np.maximum(starts, offsets[text_indices])
    is_valid = starts < ends
    return Stretches(
        starts[is_valid],
        (ends - starts)[is_valid],
        hash_substrings(data, positions[is_valid], anchor_size),
    )
