import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import addressable_codes, queries
from orderlake.llm.token_store import TokenStore
from orderlake.llm.tokens import DEFAULT_VOCABULARY, TextEncoder
from orderlake.session import overriding
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    build_edge_case_rows,
    read_rows,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\n\t\r\N{NO-BREAK SPACE}\N{EM SPACE}\x1c",
    *"a7.,#'×àЯé日“",
    "the",
    "'s",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder()


def build_expected_documents(tokenizer: Tokenizer, rows: list[tuple]) -> list[tuple]:
    start, results = 0, []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        results.append((doc_id, start, len(token_ids), token_ids))
        start += len(token_ids)
    return results


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14).map(
            "".join
        ),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    expected = [
        [*library.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_normalising_tokenizer_uses_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert TextEncoder(path, end_id=7).encode(pa.array(texts)).to_pylist() == [
        [*encoding.ids, 7] for encoding in encodings
    ]


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(1, 32), st.integers(1, 5), st.integers(0, 99))
def test_addressable_codes_round_trip_with_sequential_and_random_access(
    count, bits, max_levels, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(1 << bits, size=count) >> rng.integers(bits, size=count)
    levels = addressable_codes.encode(values, max_levels)
    indices = rng.permutation(count)
    assert len(levels) <= max_levels
    assert addressable_codes.decode(levels, count).tolist() == values.tolist()
    assert (
        addressable_codes.decode_at(levels, indices).tolist()
        == values[indices].tolist()
    )


def test_mostly_small_values_use_narrow_first_level():
    levels = addressable_codes.encode(np.array([7] * 9900 + [60_000] * 100))
    assert [level.width for level in levels] == [3, 13]
    assert (
        sum(len(level.chunks + level.continues + level.ranks) for level in levels)
        < 5500
    )


def test_edge_case_rows_round_trip_by_document_and_token_position(
    spark, folder, library
):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_df = add_conflicting_columns(documents(spark, build_edge_case_rows()))
        store = TokenStore(spark, (folder / "tokens").uri).write(
            docs_df, TextEncoder(), segment_tokens=100
        )
    expected = build_expected_documents(library, build_edge_case_rows())
    assert_rows_equal(store.documents(), expected)

    all_tokens = [token for *_, token_ids in expected for token in token_ids]
    positions_df = spark.range(-37, len(all_tokens) + 100, 37).toDF("position")
    assert_rows_equal(
        store.tokens_at(positions_df.union(positions_df)),
        list(enumerate(all_tokens))[::37],
    )


def test_token_files_query_matches_reference_tokenizer(spark, data_dir, library):
    expected = build_expected_documents(
        library, read_rows(data_dir, "documents", "doc_id", "text")
    )
    result = queries.token_files(spark, data_dir)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_rows_equal(
        result,
        [
            (*metadata, zlib.crc32(np.array(token_ids, "<u4").tobytes()))
            for *metadata, token_ids in expected
        ],
    )


def test_empty_input_writes_empty_store(spark, folder):
    assert (
        TokenStore(spark, (folder / "tokens").uri)
        .write(documents(spark, []), TextEncoder())
        .documents()
        .isEmpty()
    )
