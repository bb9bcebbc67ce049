import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    read_rows,
    uses_python_udf,
    add_conflicting_columns,
)


def compute_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (3, 1, 2)[index % 3] for index, name in enumerate(names)
    }, {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            name: 2 * sizes[name]
            for name in weights
            if weights[name] * budget_per_weight > 2 * sizes[name]
        }
        targets |= capped_targets or {
            name: weight * budget_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(allocations: list) -> None:
    by_source = defaultdict(list)
    for row in allocations:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        rows, min_copies = by_source[source], target // max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            min_copies <= row.copies <= min(2, min_copies + 1)
            and row.taken == row.copies * row.size
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_query_meets_targets_without_python_udfs(spark, data_dir):
    result = queries.source_mix(spark, data_dir)
    assert not uses_python_udf(result)
    assert [dtype for _, dtype in result.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    allocations = result.collect()
    texts = read_rows(data_dir, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in allocations} == {
        i: len(re.findall(r"[^ \t-\r]+", text)) for i, text in texts
    }
    assert_meets_targets(allocations)


def test_sampling_prefers_long_documents_and_is_independent_of_partitioning(spark):
    rng = random.Random(8)
    sources = ["hot"] * 30 + [None, "", "Z", "a", "é", "\uffff", "🙂"]
    rows = [(i, rng.choice(sources), rng.choice([10, 1000])) for i in range(4000)] + [
        (-1, "mute", 0)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, words long")
    first, second = (
        allocate_copies(df, size=F.col("words")).collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    assert set(first) == set(second)
    assert_meets_targets(first)
    upsampled_by_size = Counter(
        row.size for row in first if row.source == "hot" and row.copies == 2
    )
    assert upsampled_by_size[1000] > 3 * upsampled_by_size[10] > 0


def test_edge_case_rows_are_unchanged_and_emitted_at_most_twice(spark):
    docs_df = add_conflicting_columns(documents(spark, build_edge_case_rows()))
    mixed_df = mix_sources(docs_df)
    before = Counter(docs_df.collect())
    after = Counter(mixed_df.collect())
    assert mixed_df.dtypes == docs_df.dtypes
    assert all(after[row] <= 2 * before[row] for row in after)
    assert all(
        after[row] == 2 * before[row] for row in before if row.source is not None
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).isEmpty()


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="above zero"):
        MixConfig(weights=(1, 0))
