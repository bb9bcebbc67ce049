import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import queries
from orderlake.llm.covariance import chi_square_quantile, estimate_robust_covariance
from orderlake.llm.outliers import apply_quality_rules
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[100.0, 60], [60, 64]])
    points = np.vstack(
        [
            rng.multivariate_normal([10, -5], covariance, 8000),
            rng.normal([60, -60], 3, (2000, 2)),
        ]
    )
    table = pa.table(
        {
            "group": np.ones(10_000, np.int64),
            "point": list(points),
            "salt": np.arange(10_000),
        }
    )
    (estimate,) = estimate_robust_covariance(spark.createDataFrame(table), 2).collect()
    estimated_covariance = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
    assert estimate.centre == pytest.approx([10, -5], abs=0.5)
    assert estimated_covariance / estimated_covariance[0, 0] == pytest.approx(
        covariance / 100, abs=0.04
    )


def test_edge_case_counts_are_exact_and_small_groups_skip_outlier_detection(spark):
    rows = build_edge_case_rows()
    result = apply_quality_rules(
        add_conflicting_columns(documents(spark, rows))
    ).select(*BASE_COLUMNS, "kept", "distance")
    assert_rows_equal(
        result,
        [
            (*counts, not counts[-1], None)
            for counts in (compute_expected_counts(*row[:2]) for row in rows)
        ],
    )


def test_outliers_are_detected_per_source(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [(i, generate_text(i, 60 + i), "en", None) for i in range(120)]
    rows += [(i, generate_table_text(i), "en", "tables") for i in range(200, 320)]
    rows += [
        (500, generate_table_text(500), "en", None),
        (501, generate_text(501, 100), "en", "tables"),
    ]
    assert_rows_equal(
        apply_quality_rules(documents(spark, rows)).filter("NOT kept").select("doc_id"),
        [(500,), (501,)],
    )


def test_quality_outliers_query_has_exact_counts_and_flags_low_quality_documents(
    spark, data_dir
):
    result = queries.quality_outliers(spark, data_dir).collect()
    expected = [
        compute_expected_counts(*row)
        for row in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal([tuple(row[: len(BASE_COLUMNS)]) for row in result], expected)
    quality_by_id = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    base_passed_rows = [row for row in result if not row.base_failed]
    low_quality_kept, high_quality_kept = (
        [row.kept for row in base_passed_rows if quality_by_id.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.1


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
