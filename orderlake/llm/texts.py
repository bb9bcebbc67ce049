"""Helpers for vectorised processing of whole texts in batches of a few megabytes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.arrays import slice_by_size, splitmix64

SLICE_BYTES = 2 * 1024 * 1024


def sanitised_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to ``text`` as a scalar Arrow UDF. Each call receives at most ``max_bytes``, or one longer text."""

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return apply.asNondeterministic()(sanitised_text())


class Words(NamedTuple):
    """Dictionary-encoded words of a batch, in text order: word ``i`` is ``vocabulary[codes[i]]`` in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word ``weights`` for each text, or count its words if no weights are given."""
        return np.bincount(self.rows, weights, self.n_texts).astype(np.int64)

    def distinct(self) -> "Words":
        """Deduplicate the words within each text."""
        pairs = np.sort(self.rows << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return Words(self.vocabulary, pairs & 0xFFFFFFFF, pairs >> 32, self.n_texts)


def encode_parts(token_lists: pa.ListArray) -> Words:
    """Dictionary-encode tokenised texts, dropping empty and whitespace-only tokens."""
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    rows = np.repeat(
        np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
    )
    return Words(
        encoded.dictionary, codes[is_non_blank], rows[is_non_blank], len(token_lists)
    )


def split_words(texts: pa.Array) -> Words:
    return encode_parts(pc.ascii_split_whitespace(texts))


def in_repeated_window(words: Words, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    Candidate n-grams are found by hash, then verified word by word.
    """
    covered = np.zeros(len(words.codes), bool)
    n_ngrams = len(words.codes) - ngram_size + 1
    if n_ngrams < 2:
        return covered
    hashes = splitmix64(np.arange(words.n_texts))[words.rows[:n_ngrams]]
    codes = words.codes.view(np.uint64)
    for shift in range(ngram_size):
        hashes += codes[shift : shift + n_ngrams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    # Pack each n-gram's position into the low bits, so a plain sort groups candidate duplicates.
    position_bits = n_ngrams.bit_length()
    sort_keys = np.sort(
        hashes >> position_bits << position_bits | np.arange(n_ngrams, dtype=np.uint64)
    )
    candidate_idx = np.flatnonzero(np.diff(sort_keys >> position_bits) == 0)
    starts = (
        sort_keys[np.union1d(candidate_idx, candidate_idx + 1)]
        & ((1 << position_bits) - 1)
    ).astype(np.int64)
    starts = starts[words.rows[starts] == words.rows[starts + ngram_size - 1]]

    ngrams = np.column_stack(
        [words.rows[starts], sliding_window_view(words.codes, ngram_size)[starts]]
    ).astype(np.int32)
    _, inverse, counts = np.unique(
        ngrams.view(f"S{4 * (ngram_size + 1)}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    covered[(starts[counts[inverse] > 1, None] + np.arange(ngram_size)).ravel()] = True
    return covered
