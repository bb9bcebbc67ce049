"""Term matching and selection. Terms are lowercased words without punctuation, and their stems.

A stem is a language-independent wildcard pattern covering many forms of a word. ``idiot*`` matches any suffix,
including compounds, while ``idiot??`` matches exactly two more characters, as in an inflection.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import to_binary_array, flatten_bytes
from orderlake.llm.texts import Words, split_words, text_slices, sanitised_text

STEM_LENGTHS = range(4, 9)
SUFFIX_LENGTHS = range(1, 5)

_MIN_INFLECTED_LENGTH = 3
_MAX_SLICE_END = 2**31 - 1
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"


def _words_and_forms(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return the words and their forms: the normalised vocabulary, then its stems per pattern (null if too short)."""
    data, bounds = flatten_bytes(texts)
    words = split_words(
        to_binary_array(data.tobytes().translate(_PUNCTUATION_TO_SPACE), bounds).view(
            pa.string()
        )
    )
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _OTHER_PUNCTUATION))
    lengths = pc.utf8_length(normalised)
    stems = [
        (size, pc.utf8_replace_slice(normalised, size, _MAX_SLICE_END, "*"))
        for size in STEM_LENGTHS
    ]
    for size in SUFFIX_LENGTHS:
        stems.append(
            (
                _MIN_INFLECTED_LENGTH + size,
                pc.utf8_replace_slice(normalised, -size, _MAX_SLICE_END, "?" * size),
            )
        )
    forms = (
        pc.if_else(pc.greater_equal(lengths, min_length), stem, None)
        for min_length, stem in stems
    )
    return words, pa.concat_arrays([normalised, *forms])


class Matches(NamedTuple):
    """The words of a batch of texts, with a term id for each form of each vocabulary word (-1 if unmatched)."""

    words: Words
    numbers: np.ndarray

    @classmethod
    def of(cls, words: Words, term_ids: pa.Array) -> "Matches":
        """Keep only the words that match a term."""
        term_ids = (
            term_ids.fill_null(-1)
            .to_numpy()
            .reshape(1 + len(STEM_LENGTHS) + len(SUFFIX_LENGTHS), -1)
            .T
        )
        is_match = (term_ids >= 0).any(axis=1)[words.codes]
        return cls(
            words._replace(codes=words.codes[is_match], rows=words.rows[is_match]),
            term_ids,
        )

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs in sorted order."""
        words = self.words.distinct()
        term_ids = self.numbers[words.codes]
        rows = np.repeat(words.rows, (term_ids >= 0).sum(axis=1))
        pairs = words._replace(
            codes=term_ids[term_ids >= 0].astype(np.int64), rows=rows
        ).distinct()
        return pairs.rows, pairs.codes


def match_terms(texts: pa.Array, terms: Sequence[str]) -> Matches:
    """Match texts against distinct terms. A term's id is its index in ``terms``."""
    words, forms = _words_and_forms(texts)
    return Matches.of(words, pc.index_in(forms, pa.array(terms, pa.string())))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            words, forms = _words_and_forms(batch["text"][chunk])
            encoded = forms.dictionary_encode()
            terms, (rows, codes) = (
                encoded.dictionary,
                Matches.of(words, encoded.indices).terms(),
            )
            label_sum = np.bincount(
                codes, batch["label"][chunk].to_numpy()[rows], len(terms)
            ).astype(np.float64)
            doc_freq = np.bincount(codes, minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "texts": doc_freq, "mass": label_sum}
            ).filter(doc_freq > 0)


def select_predictive_terms(
    sample: DataFrame, precision: float, most: int, min_z_score: float = 4.5
) -> dict[str, float]:
    """Return up to ``most`` terms that predict label 1 in ``(text, label)``, with their precision, by descending z-score.

    A term qualifies if the mean label of the texts containing it is at least ``precision`` and at least
    ``min_z_score`` standard errors above the base rate.
    """
    # Multiples of 1/1024 sum exactly in any order, which keeps the ranking deterministic.
    prepared = sample.select(
        sanitised_text().alias("text"),
        (F.round(F.col("label") * 1024) / 1024).alias("label"),
    )
    base_rate = prepared.agg(F.avg("label")).first()[0]
    if base_rate is None or base_rate in (0, 1):
        return {}
    doc_freq = F.sum("texts")
    label_sum = F.sum("mass")
    z_score = (label_sum - doc_freq * base_rate) / F.sqrt(
        doc_freq * base_rate * (1 - base_rate)
    )
    top_terms = (
        prepared.mapInArrow(_count_terms, "term string, texts long, mass double")
        .groupBy("term")
        .agg((label_sum / doc_freq).alias("precision"), z_score.alias("surprise"))
        .filter((F.col("precision") >= precision) & (F.col("surprise") >= min_z_score))
        .orderBy(
            F.desc("surprise"), F.desc(F.length(F.rtrim("term", F.lit("*?")))), "term"
        )
        .limit(most)
    )
    return {row.term: row.precision for row in top_terms.collect()}
