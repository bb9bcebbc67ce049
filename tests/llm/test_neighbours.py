import math

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.neighbours import IndexConfig, build_index
from orderlake.llm.quantizer import Quantizer
from tests.comparison import assert_rows_equal
from tests.llm.corpora import read_rows, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], query_ids) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id in query_ids:
        scores = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        top_k = [idx for idx in np.lexsort((ids, scores)) if ids[idx] != query_id][:10]
        results += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, start=1)
        ]
    return results


def test_cells_by_distance_yields_all_cells_sorted_by_summed_distance():
    points = np.random.default_rng(6).normal(size=(300, 7))
    quantizer = Quantizer.fit(points, centroids=9, seed=1)
    cells = list(quantizer.cells_by_distance(points[0]))
    assert (
        cells
        == np.argsort(
            np.add.outer(*quantizer.half_distances(points[0])).ravel()
        ).tolist()
    )
    assert cells[0] == quantizer.cells(points[:1])[0]


def test_nearest_neighbours_query_meets_recall_target_with_exact_scores(
    spark, data_root
):
    rows = read_rows(str(data_root / "sf0.1"), "embeddings", "vec_id", "embedding")
    result = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = result.collect()
    expected = brute_force_neighbours(rows, [i for i, _ in rows if i % 100 == 0])
    vectors = dict(rows)
    assert len(actual) == len(expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in actual
    )


def test_index_scans_few_entries_on_clustered_data_and_shards_skewed_cell(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(40, 8))[rng.integers(40, size=3000)] * 10 + rng.normal(
        size=(3000, 8)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = spark.createDataFrame(rows, SCHEMA)
    index = build_index(
        df, IndexConfig(shard_rows=200, query_block_rows=40, min_entries=20)
    )
    assert index.layout.entries_to_visit < 600
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 300
    )
    assert index.recall(df.filter("vec_id % 20 = 0")) >= 0.9
    assert_rows_equal(
        index.search(df.filter("vec_id = 6")), brute_force_neighbours(rows, [6])
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [0.0, -1.0, 0.0]),
        (2, [0.0, 1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf, 1.0, 0.0],
        [1.0, 0.0],
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(
            [
                *valid_rows,
                valid_rows[1],
                (None, valid_rows[0][1]),
                *enumerate(invalid_vectors, 10),
            ],
            SCHEMA,
        )
    )
    assert_rows_equal(
        build_index(df).search(df), brute_force_neighbours(valid_rows, range(4))
    )


def test_float_vectors_are_stored_as_float_and_scored_as_double(spark):
    points = (
        np.random.default_rng(8).normal(1000, 0.01, size=(30, 6)).astype(np.float32)
    )
    rows = list(enumerate(points.tolist()))
    df = spark.createDataFrame(
        [*rows, (3, [2000.0] * 6), (4, None)], "vec_id long, embedding array<float>"
    )
    index = build_index(df, IndexConfig(sample_rows=10))
    assert dict(index.entries.dtypes)[
        "vector"
    ] == "array<float>" and index.entries.count() == len(rows)
    actual = sorted(index.search(df).collect())
    expected = brute_force_neighbours(rows, range(len(rows)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_empty_index_returns_no_rows(spark):
    index = build_index(spark.createDataFrame([], SCHEMA))
    assert index.search(spark.createDataFrame([(1, [1.0, 2.0])], SCHEMA)).isEmpty()
