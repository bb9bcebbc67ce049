"""Split texts into passages and extract language-independent word-shape features for each."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import sizes_to_offsets, flatten_bytes, concat_ranges
from orderlake.llm.texts import Words, in_repeated_window, split_words

_LENGTH_BIN_EDGES = (2, 4, 7, 11, 21)
_GAP_BIN_EDGES = (2, 3, 9, 65)
# Non-letter byte classes: digits, full stops, exclamation and question marks, separators, brackets and quotes, symbols.
_BYTE_CLASSES = (
    b"0123456789",
    b".",
    b"!?",
    b",;:-",
    b"()[]{}\"'`",
    b"#$%&*+/<=>@\\^_|~",
)
_N_CASE_CLASSES = 4
_N_PUNCTUATION_BINS = 4

N_FEATURES = (
    len(_LENGTH_BIN_EDGES)
    + 1
    + 2 * (len(_BYTE_CLASSES) + 1)
    + _N_CASE_CLASSES
    + _N_PUNCTUATION_BINS
    + len(_GAP_BIN_EDGES)
    + 1
    + 2
)


class Bags(NamedTuple):
    """One row of features per passage. Text ``i`` spans rows ``bounds[i] : bounds[i + 1]`` and has at least one."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, text_indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.bounds)[text_indices]
        return Bags(
            self.features[concat_ranges(self.bounds[text_indices], sizes)],
            sizes_to_offsets(sizes),
        )


def _distance_to_previous_occurrence(words: Words) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in its text, or a large sentinel if none."""
    order = np.sort(words.codes << 32 | np.arange(len(words.codes))) & 0xFFFFFFFF
    is_repeat = (np.diff(words.codes[order]) == 0) & (np.diff(words.rows[order]) == 0)
    distances = np.full(len(order), _GAP_BIN_EDGES[-1])
    distances[order[1:][is_repeat]] = np.diff(order)[is_repeat]
    return distances


def _categorical_word_features(words: Words) -> list[tuple[np.ndarray, int]]:
    """Return the per-word class indices and the number of classes for each categorical feature."""
    class_lookup = np.zeros(256, np.int8)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        class_lookup[list(members)] = class_id
    data, offsets = flatten_bytes(words.vocabulary)
    byte_classes = np.append(class_lookup[data], np.int8(0))
    punctuation_counts = np.diff(sizes_to_offsets(byte_classes > 1)[offsets])
    case_checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case_classes = np.select(
        [
            check(words.vocabulary).to_numpy(zero_copy_only=False)
            for check in case_checks
        ],
        [0, 1, 2],
        3,
    )
    length_classes = np.digitize(
        pc.utf8_length(words.vocabulary).to_numpy(), _LENGTH_BIN_EDGES
    )
    gap_classes = np.digitize(np.arange(_GAP_BIN_EDGES[-1] + 1), _GAP_BIN_EDGES)
    return [
        (length_classes[words.codes], len(_LENGTH_BIN_EDGES) + 1),
        (byte_classes[offsets[:-1]][words.codes], len(_BYTE_CLASSES) + 1),
        (byte_classes[offsets[1:] - 1][words.codes], len(_BYTE_CLASSES) + 1),
        (case_classes[words.codes], _N_CASE_CLASSES),
        (
            np.minimum(punctuation_counts, _N_PUNCTUATION_BINS - 1)[words.codes],
            _N_PUNCTUATION_BINS,
        ),
        (
            gap_classes.take(_distance_to_previous_occurrence(words), mode="clip"),
            len(_GAP_BIN_EDGES) + 1,
        ),
        (in_repeated_window(words, 8), 2),
    ]


def build_passage_bags(texts: pa.Array, passage_words: int) -> Bags:
    """Split each text into evenly sized passages and compute the relative frequency of each word class per passage.

    Passages have at most ``passage_words`` words. A text without words has one passage with all-zero features.
    """
    words = split_words(texts)
    n_words = words.total()
    n_passages = np.maximum(1, -(-n_words // passage_words))
    offsets = sizes_to_offsets(n_passages)
    positions = np.arange(len(words.rows)) - np.repeat(
        sizes_to_offsets(n_words)[:-1], n_words
    )
    passage_ids = np.repeat(offsets[:-1], n_words) + positions * np.repeat(
        n_passages, n_words
    ) // np.repeat(n_words, n_words)
    counts = [
        np.bincount(
            passage_ids * n_classes + classes, minlength=offsets[-1] * n_classes
        ).reshape(-1, n_classes)
        for classes, n_classes in _categorical_word_features(words)
    ]
    passage_sizes = np.maximum(1, counts[0].sum(axis=1, keepdims=True))
    return Bags((np.hstack(counts) / passage_sizes).astype(np.float32), offsets)
