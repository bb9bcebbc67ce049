import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from orderlake.ml import forest, histograms, packed_forest
from orderlake.ml.forest import ModelStore, TrainingSet
from orderlake.ml.packed_forest import PackedForestRegressor
from orderlake.ml.selection import tune_forest
from orderlake.session import overriding
from tests.builders import date_at, make_df, line


def generate_noisy_lines(count: int = 3000) -> list[dict]:
    rng = random.Random(2)
    markups = {"North": 1.0, "South": 1.5, "East": 0.8, None: 1.2}
    samples = (
        (n, rng.uniform(5, 80), rng.randint(1, 4), rng.choice([*markups]))
        for n in range(count)
    )
    return [
        line(
            f"e{n}",
            order_date=date_at(n % 200),
            market=market,
            product_price=price,
            order_item_quantity=quantity,
            order_item_discount=price * quantity * rng.uniform(0.09, 0.11),
            sales=price * quantity * markups[market] + rng.random(),
        )
        for n, price, quantity, market in samples
    ]


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(make_df(spark, generate_noisy_lines()))


@pytest.fixture
def large_lines(spark, monkeypatch):
    """Return order lines that exceed the packing threshold, with MLlib's row-based trainer disabled."""
    monkeypatch.setattr(forest, "PACK_ABOVE_ROWS", 100)
    monkeypatch.setattr(RandomForestRegressor, "_fit_java", None)
    return make_df(spark, generate_noisy_lines())


def predictions(model, training: TrainingSet) -> list[float]:
    return [
        row.prediction
        for row in model.transform(training.rows).select("prediction").collect()
    ]


def test_single_tree_without_bootstrap_matches_mllib(training, monkeypatch):
    monkeypatch.setattr(packed_forest, "SHARD_ROWS", 1000)
    params = {"labelCol": "sales", "numTrees": 1, "maxDepth": 6, "bootstrap": False}
    packed, reference = (
        cls(**params).fit(training.rows)
        for cls in (PackedForestRegressor, RandomForestRegressor)
    )
    assert packed.totalNumNodes == reference.totalNumNodes
    assert predictions(packed, training) == pytest.approx(
        predictions(reference, training), rel=1e-12
    )
    assert packed.featureImportances.toArray() == pytest.approx(
        reference.featureImportances.toArray(), abs=1e-4
    )


def test_truncated_forest_matches_separately_trained_forest(spark, training):
    estimator = PackedForestRegressor(labelCol="sales", seed=3)
    param_maps = [
        {estimator.numTrees: 3, estimator.maxDepth: 2},
        {estimator.numTrees: 6, estimator.maxDepth: 3},
    ]
    truncated_model = dict(estimator.fitMultiple(training.rows, param_maps))[0]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        standalone_model = estimator.fit(training.rows, param_maps[0])
    assert (
        truncated_model.getNumTrees,
        max(tree.depth for tree in truncated_model.trees),
    ) == (3, 2)
    assert predictions(truncated_model, training) == predictions(
        standalone_model, training
    )


def test_each_tree_bootstraps_independently_from_all_rows(spark, training, folder):
    model = PackedForestRegressor(
        labelCol="sales", numTrees=50, maxDepth=1, seed=3
    ).fit(training.rows)
    model.save((folder / "model").uri)
    roots_df = (
        spark.read.parquet((folder / "model/data").uri)
        .select("nodeData.*")
        .filter("id = 0")
    )
    weights, row_counts = np.array(
        roots_df.selectExpr("impurityStats[0]", "rawCount").collect()
    ).T
    assert weights.mean() == pytest.approx(training.count, rel=0.01)
    assert weights.std() == pytest.approx(np.sqrt(training.count), rel=0.3)
    assert row_counts.mean() == pytest.approx(training.count * (1 - 1 / np.e), rel=0.01)


def test_tuning_large_dataset_trains_once_per_fold_plus_final_model(
    large_lines, folder, monkeypatch
):
    row_counts = []
    original_grow = packed_forest._grow
    monkeypatch.setattr(
        packed_forest,
        "_grow",
        lambda *args: row_counts.append(args[1]) or original_grow(*args),
    )
    rows = (
        tune_forest(large_lines, ModelStore(folder), tree_counts=(4, 8), depths=(1, 3))
        .orderBy("cv_rmse")
        .collect()
    )
    assert (len(row_counts), sum(row_counts[:3]), row_counts[3]) == (4, 6000, 3000)
    assert [(row.max_depth, row.is_best) for row in rows] == [
        (3, True),
        (3, False),
        (1, False),
        (1, False),
    ]
    assert (
        PipelineModel.load(ModelStore(folder).serve()).stages[-1].getNumTrees
        == rows[0].trees
    )


@pytest.mark.parametrize("depth", [0, 3, 7, 9])
def test_histograms_sum_all_sampled_rows_without_traversing_top_levels(
    depth, monkeypatch
):
    rng = np.random.default_rng(1)
    trainer = histograms.ForestTrainer([None] * 4, 8, 10, 2, True, 5)
    bins = rng.integers(0, [8, 3, 1, 6], (1001, 4), np.uint8)
    labels = rng.integers(1, 99, 1001).astype(float)
    slices = [slice(0, 333), slice(333, 1001)]
    blocks = [
        dict(part=n, block=0, bins=bins[s].tobytes(), labels=labels[s].tobytes())
        for n, s in enumerate(slices)
    ]
    nodes = np.zeros(2**depth - 1, trainer.node_type)
    nodes["feature"], nodes["goes_right"] = (
        rng.integers(0, 4, len(nodes)),
        rng.random((len(nodes), 8)) < 0.4,
    )
    expected = np.zeros((2, 2**depth, 8), complex)
    candidates = trainer._candidates(0, depth)
    for block, s in zip(blocks, slices):
        bits = (
            np.random.default_rng([5, 1, 0, block["part"], 0])
            .bit_generator.random_raw(200)
            .view(np.uint16)
        )
        for row, label, weight in zip(
            bins[s], labels[s], histograms._POISSON[bits].tolist()
        ):
            node = 0
            while node < len(nodes):
                node = (
                    2 * node
                    + 1
                    + int(nodes["goes_right"][node, row[nodes["feature"][node]]])
                )
            expected[
                [0, 1], node - len(nodes), row[candidates[:, node - len(nodes)]]
            ] += weight * complex(1, label)

    lookups, original_cells = [], histograms._cells
    monkeypatch.setattr(
        histograms, "_cells", lambda *args: lookups.append(1) or original_cells(*args)
    )
    assert np.array_equal(
        trainer._histograms(histograms.Shard(blocks), 0, nodes, depth).ravel(),
        expected.ravel(),
    )
    assert len(lookups) == len(blocks) * (trainer.features_per_node + max(0, depth - 7))
