import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor

from orderlake.ml import flat_forest
from orderlake.ml.forest import TrainingSet
from tests.builders import make_df
from tests.test_packed_forest import generate_noisy_lines


@pytest.mark.parametrize("depth", [0, 9])
def test_predictions_match_mllib_including_split_thresholds_and_non_finite_values(
    spark, folder, monkeypatch, depth
):
    train_df = TrainingSet(make_df(spark, generate_noisy_lines(300))).rows
    model = RandomForestRegressor(
        labelCol="sales", numTrees=3, maxDepth=depth, seed=1
    ).fit(train_df)
    model.save((folder / "model").uri)
    nodes = (
        spark.read.parquet((folder / "model/data").uri)
        .orderBy("nodeData.prediction")
        .toArrow()
    )
    with monkeypatch.context() as patch:
        patch.setattr(flat_forest, "MAX_CELLS", 1)
        flat_forest.attach_batch_predictor(model, nodes)
        assert not flat_forest.has_batch_predictor(model)
    flat_forest.attach_batch_predictor(model, nodes)

    prices = [
        *flat_forest._flatten_forest(nodes, model.numFeatures).thresholds[0].tolist(),
        np.nan,
        np.inf,
        -np.inf,
        -0.0,
    ]
    train_features = [
        row[0] for row in train_df.select(vector_to_array("features")).collect()
    ]
    test_features = [
        *train_features,
        *([price, *vector[1:]] for vector in train_features[:20] for price in prices),
    ]
    test_df = spark.createDataFrame(zip(test_features), "numbers array<double>")
    scored_df = model.transform(
        test_df.withColumn("features", array_to_vector("numbers"))
    )
    expected, actual = zip(
        *scored_df.select(
            "prediction", flat_forest.prediction(model, scored_df.numbers)
        ).collect()
    )
    assert actual == expected
