from collections import Counter

import pytest

import corpus_pipeline
from orderlake.llm.frames import checkpoint_to_parquet
from orderlake.llm.queries import read_table
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    read_rows,
    add_conflicting_columns,
)


def collect_stage_results(spark, docs_df, data_dir) -> list[list]:
    results, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.dtypes == input_dtypes
        results.append(docs_df.collect())
    return results


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    filtered, deduplicated, trimmed, mixed, packed = collect_stage_results(
        spark, read_table(spark, small_dir, "documents"), small_dir
    )
    accepted_ids = {row.doc_id for row in filtered}
    labels = read_rows(small_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in accepted_ids) == bool(quality) for doc_id, quality in labels
    ) > 0.95 * len(labels)
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert sum(row.n_chars for row in trimmed) < sum(
        row.n_chars for row in deduplicated
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) <= set(trimmed) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert Counter(corpus_pipeline.run(spark, small_dir).collect()) == Counter(packed)


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, small_dir, name, stage
):
    docs_df = add_conflicting_columns(documents(spark, build_edge_case_rows()))
    result = stage(spark, docs_df, small_dir)
    assert name == "packing" or result.dtypes == docs_df.dtypes
    assert 101 in {row.doc_id for row in result.collect()}


def test_empty_input_returns_no_rows_at_every_stage(spark, small_dir):
    assert collect_stage_results(spark, documents(spark, []), small_dir) == [[]] * 5
