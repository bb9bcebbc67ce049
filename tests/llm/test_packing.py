import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.packing import (
    BatchConfig,
    fill_batches,
    optimal_boundaries,
    plan_batches,
)
from orderlake.llm.tokens import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    add_conflicting_columns,
)

SMALL_BATCHING = BatchConfig(max_length=50, buckets=4, token_budget=200)


def compute_padded_size(histogram: dict, boundaries) -> int:
    return sum(
        count * min(edge for edge in boundaries if edge >= length)
        for length, count in histogram.items()
    )


def assert_batches_are_full_and_within_budget(plan: list, config: BatchConfig) -> None:
    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in plan), config.buckets
    )
    batches = defaultdict(list)
    for row in plan:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(edge for edge in boundaries if edge >= row.n_tokens)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for rows in batches.values():
        (length,) = {row.padded_length for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert len(rows) * length <= config.token_budget
        partial_batch_counts[length] += (len(rows) + 1) * length <= config.token_budget
    assert max(partial_batch_counts.values()) <= 1


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, max_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        (*edges, max_length)
        for count in range(max_buckets)
        for edges in combinations(shorter_lengths, count)
    )
    boundaries = optimal_boundaries(histogram, max_buckets)
    assert len(boundaries) <= max_buckets
    assert compute_padded_size(histogram, boundaries) == min(
        compute_padded_size(histogram, candidate) for candidate in candidates
    )


def test_plan_batches_assigns_each_token_exactly_once(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(1, 120)) for i in range(300)] + [(7, 13)] * 1500
    rows += [(None, 60), (None, 60), (400, None), (401, 0), (402, -3), (403, 20_000)]
    plan = plan_batches(
        add_conflicting_columns(
            spark.createDataFrame(rows, "doc_id long, n_tokens long")
        ),
        SMALL_BATCHING,
    ).collect()
    expected = [
        (i, start, min(50, n_tokens - start))
        for i, n_tokens in rows
        for start in range(0, n_tokens or 0, 50)
    ]
    assert Counter(row[:3] for row in plan) == Counter(expected)
    assert_batches_are_full_and_within_budget(plan, SMALL_BATCHING)


def test_fill_batches_includes_each_row_once_with_duplicate_and_null_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "taken again")] * 120,
        (50, "other words"),
        (None, "no id"),
        (None, "nor I"),
    ]
    encoded_df = documents(spark, rows).select(
        "doc_id", TextEncoder().token_ids().alias("token_ids")
    )
    tokens_df = encoded_df.union(
        spark.createDataFrame(
            [(60, None), (61, [])], "doc_id long, token_ids array<int>"
        )
    )
    chunk_counts = Counter()
    for batch in fill_batches(
        add_conflicting_columns(tokens_df), SMALL_BATCHING, pad_id=-1
    ).collect():
        (padded_length,) = set(map(len, batch.input_ids))
        assert padded_length * len(batch.input_ids) <= SMALL_BATCHING.token_budget
        for doc_id, start, length, sequence in zip(
            batch.doc_ids, batch.starts, batch.lengths, batch.input_ids
        ):
            assert sequence[length:] == [-1] * (padded_length - length)
            chunk_counts[doc_id, start, *sequence[:length]] += 1
    assert chunk_counts == Counter(
        (doc_id, start, *token_ids[start : start + SMALL_BATCHING.max_length])
        for doc_id, token_ids in tokens_df.collect()
        for start in range(0, len(token_ids or []), SMALL_BATCHING.max_length)
    )


def test_length_batches_query_covers_all_documents_with_low_padding_overhead(
    spark, data_dir
):
    plan = queries.length_batches(spark, data_dir).collect()
    assert {(row.doc_id,) for row in plan} == set(
        read_rows(data_dir, "documents", "doc_id")
    )
    assert sum(row.padded_length for row in plan) < 1.15 * sum(
        row.n_tokens for row in plan
    )
    assert_batches_are_full_and_within_budget(plan, BatchConfig())


def test_empty_input_returns_no_rows(spark):
    assert plan_batches(
        spark.createDataFrame([], "doc_id long, n_tokens long")
    ).isEmpty()
    assert fill_batches(
        spark.createDataFrame([], "doc_id long, token_ids array<int>")
    ).isEmpty()
