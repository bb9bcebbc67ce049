"""Document-level word, line and character statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from orderlake.llm.arrays import sizes_to_offsets, flatten_bytes
from orderlake.llm.texts import (
    encode_parts,
    in_repeated_window,
    apply_text_udf,
    split_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_marks",
    "n_shouted",
)


def _count_characters(words: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each word."""
    data, bounds = flatten_bytes(words)
    return np.diff(
        sizes_to_offsets(np.isin(np.arange(256), list(characters.encode()))[data])[
            bounds
        ]
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    lines = encode_parts(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_all_caps = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        lengths > 1
    )
    counts = {
        "n_words": words.total(),
        "word_chars": words.total(lengths[words.codes]),
        "n_symbols": words.total(
            _count_characters(words.vocabulary, SYMBOLS)[words.codes]
        ),
        "n_dup_lines": lines.total() - lines.distinct().total(),
        "n_repeat_words": words.total(in_repeated_window(words, REPEAT_WINDOW)),
        "n_lines": lines.total(),
        "n_marks": words.total(
            _count_characters(words.vocabulary, string.punctuation)[words.codes]
        ),
        "n_shouted": words.total(is_all_caps[words.codes]),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def text_statistics() -> Column:
    """Return a struct of counts for ``text``, all zero for null. Words are split on ASCII whitespace.

    ==================  ==========================================================================
    ``n_words``         words
    ``word_chars``      code points in words
    ``n_symbols``       characters in ``SYMBOLS``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a repeated n-gram of ``REPEAT_WINDOW`` words
    ``n_lines``         non-blank lines
    ``n_marks``         ASCII punctuation characters
    ``n_shouted``       all-caps words of two or more characters
    ==================  ==========================================================================
    """
    return apply_text_udf(
        _compute_statistics,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_FIELDS)}>",
    )
