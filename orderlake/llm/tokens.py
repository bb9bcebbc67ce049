"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from orderlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    slice_by_size,
)
from orderlake.llm.texts import apply_text_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 6 * 1024 * 1024

_BYTES_PER_CALL = 64 * 1024
_MAX_CACHED_PIECES = 400_000
# Matches pieces the pre-tokenizer does not split: an optional space followed by Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+$"
# Byte-level alphabet: visible bytes map to themselves, and the rest map to code points starting at 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte).isspace()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_INVISIBLE_BYTES] = 256 + np.arange(len(_INVISIBLE_BYTES))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# UTF-8 lead bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, unsplit_rows: np.ndarray
) -> np.ndarray:
    """Return the offsets at which texts can be split without changing byte-level pre-tokenization.

    The pre-tokenizer always splits before the last whitespace character preceding a word, and also after it
    unless it is a space. It also splits between a letter and a full stop or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[:-1] <= 0x20)
    spaces = spaces[
        _IS_SPACE[data[spaces]]
        & _IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]
        & ~is_boundary[spaces + 1]
    ]
    is_boundary[spaces] = is_boundary[spaces[data[spaces] != 0x20] + 1] = True
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    for row in unsplit_rows:
        is_boundary[offsets[row] + 1 : offsets[row + 1]] = False
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each.

    The vocabulary file is read once on the driver and serialised with the tasks. The path defaults to
    ``DEFAULT_VOCABULARY`` in the directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, path: str | Path | None = None, end_id: int = 0):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self._end_id = end_id
        self._loaded: Tokenizer | None = None
        self._known_pieces = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._splits_at_words = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token.strip().isalpha() or token == " " for token in self._added_tokens
            )
        )

    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def _encode_any(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each string independently with the full tokenizer pipeline."""
        ids = [np.empty(0, np.int32)]
        sizes = [np.empty(0, np.int64)]
        for span in slice_by_size(pc.binary_length(pieces).to_numpy(), _BYTES_PER_CALL):
            encoded = self._tokenizer().encode(
                pieces[span].to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            sizes.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64),
                    minlength=span.stop - span.start,
                )
            )
        return to_list_array(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the tokenizer's model. The full pipeline would double the cost."""
        data, offsets = flatten_bytes(words)
        chars = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer().model.tokenize
        ids, token_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(chars[start:end])]
            token_offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), token_offsets)

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = (
            np.asarray(pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN))
            & self._splits_at_words
        )
        ids = [
            self._encode_any(pieces.filter(~is_plain)),
            self._encode_plain(pieces.filter(is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece, caching the first ones a task sees since they tend to be the most frequent."""
        n_cached = len(self._known_pieces)
        indexed = pa.concat_arrays([self._known_pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(indexed.dictionary[n_cached:])]
        )
        if (
            self._splits_at_words
            and n_cached < _MAX_CACHED_PIECES
            and indexed.dictionary.nbytes < 4 * SLICE_BYTES
        ):
            self._known_pieces, self._known_ids = indexed.dictionary, ids
        return ids.take(indexed.indices[n_cached:])

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        if not self._splits_at_words:
            return np.unique(offsets)
        # Leave texts with added tokens unsplit: an added token changes how the preceding whitespace is split.
        matches = [
            pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist()
            for token in self._added_tokens
        ]
        return _find_word_boundaries(
            data, offsets, np.array(sum(matches, []), np.int64)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once if the vocabulary allows it."""
        data, offsets = flatten_bytes(texts)
        piece_offsets = self._cuts(texts, data, offsets)
        ids = self._encode_pieces(
            to_binary_array(data, piece_offsets).view(pa.string())
        )
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)]
        terminated_ids = np.insert(flatten_lists(ids), token_offsets[1:], self._end_id)
        return to_list_array(
            terminated_ids, token_offsets + np.arange(len(token_offsets))
        )

    def _column(
        self, transform: Callable[[pa.ListArray], pa.Array], result_type: str
    ) -> Column:
        return apply_text_udf(
            lambda texts: transform(self.encode(texts)), result_type, SLICE_BYTES
        )

    def token_ids(self) -> Column:
        """Return the token ids of the ``text`` column. Null text yields only the end token."""
        return self._column(lambda ids: ids, "array<int>")

    def token_count(self) -> Column:
        return self._column(pc.list_value_length, "int")
