import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.anchors import find_anchored_spans
from orderlake.llm.arrays import sizes_to_offsets, flatten_lists, concat_ranges
from orderlake.llm.repeats import _RepeatSearch, find_repeats, remove_repeats
from orderlake.llm.suffixes import longest_previous_factors
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)


def brute_force_repeats(rows: list[tuple], min_length: int = 50) -> list[tuple]:
    def sort_key(row):
        return row[0] is None, row[0] or 0

    seen_windows, results = set(), []
    for _, group_rows in itertools.groupby(sorted(rows, key=sort_key), key=sort_key):
        texts = [(row[0], (row[1] or "").encode()) for row in group_rows]
        for doc_id, data in texts:
            repeat_mask = bytearray(len(data))
            for offset in range(len(data) - min_length + 1):
                if data[offset : offset + min_length] in seen_windows:
                    repeat_mask[offset : offset + min_length] = b"\1" * min_length
            retained_bytes = b"".join(
                data[slice(*run.span())] for run in re.finditer(b"\0+", repeat_mask)
            )
            results.append(
                (
                    doc_id,
                    len(data),
                    [run.span() for run in re.finditer(b"\1+", repeat_mask)],
                    retained_bytes,
                )
            )
        seen_windows.update(
            data[offset : offset + min_length]
            for _, data in texts
            for offset in range(len(data) - min_length + 1)
        )
    return results


def collect_repeats(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 3),
)
def test_longest_previous_factors_match_brute_force(
    symbols, suffixes_per_position, min_length
):
    data = bytes(symbols)
    starts = np.arange(len(symbols))
    positions = starts // suffixes_per_position
    expected_lengths = [
        max(
            (
                len(os.path.commonprefix([data[i:], data[j:]]))
                for j in starts
                if positions[j] < positions[i]
            ),
            default=0,
        )
        for i in starts
    ]
    factors = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, len(data) - starts, positions, min_length
    )
    assert factors.tolist() == [
        length if length >= min_length else 0 for length in expected_lengths
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=90), max_size=6))
def test_each_window_has_one_content_defined_anchor(texts):
    data = "".join(texts).encode()
    bounds = sizes_to_offsets([len(text) for text in texts])
    spans = find_anchored_spans(np.frombuffer(data, np.uint8), bounds, 16)
    starts = concat_ranges(spans.starts, spans.windows).tolist()
    assert starts == [
        offset
        for start, end in itertools.pairwise(bounds)
        for offset in range(start, end - 15)
    ]
    pairs = set(
        zip(
            (data[offset : offset + 16] for offset in starts),
            np.repeat(spans.anchors, spans.windows),
        )
    )
    assert len(pairs) == len({window for window, _ in pairs})


@pytest.mark.parametrize(
    "shape", [{}, {"block_bytes": 20_000, "hot_anchor": 3}], ids=["default", "hot"]
)
def test_find_repeats_matches_brute_force_regardless_of_partitioning(spark, shape):
    rng = random.Random(1)
    passages = [generate_text(seed, 30) + " é日🙂" for seed in range(8)]
    overlapping_rows = [
        (
            rng.randint(1000, 6000),
            "".join(text[rng.randrange(120) :] for text in rng.choices(passages, k=3)),
        )
        for _ in range(150)
    ]
    rows = [
        *build_edge_case_rows(),
        *overlapping_rows,
        (200, "y" * 49),
        (201, "y" * 50),
        (202, "x " * 5000),
        (203, generate_text(100, 9000)),
    ]
    assert_rows_equal(
        collect_repeats(
            find_repeats(add_conflicting_columns(documents(spark, rows)), **shape)
        ),
        brute_force_repeats(rows),
    )


def test_long_single_byte_run_is_sent_to_shard_as_one_excerpt():
    search = _RepeatSearch(
        min_length=50, shards=1, hot_anchor=10, whole_characters=False
    )
    block = pa.table(
        {
            "block": pa.array([0, 0], pa.int32()),
            "doc_id": [1, 2],
            "bytes": [b"-" * 100_000] * 2,
        }
    )
    packets = search.send_excerpts(
        block, search.answer_reports(search.report_anchors(block))
    )
    assert flatten_lists(packets["sizes"]).tolist() == [50]


def test_repeated_passages_query_matches_brute_force_and_scans_input_once(
    spark, data_dir
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            read_rows(data_dir, "documents", "doc_id", "text")
        )
    ]
    result = queries.repeated_passages(spark, data_dir)
    assert_rows_equal([tuple(row) for row in result.collect()], expected)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(1, 20)
    rows = [
        (1, f"ä{passage}ä"),
        (2, f"start Ĥ{passage}ö end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    result = remove_repeats(docs_df)
    assert result.dtypes == docs_df.dtypes
    expected = [
        (1, f"ä{passage}ä", "extra"),
        (2, "start  end", "extra"),
        (4, None, "extra"),
        (5, "", "extra"),
    ]
    assert_rows_equal(result.select("doc_id", "text", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).count() == 0
