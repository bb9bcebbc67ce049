"""Tests for the sales model jobs on a dataset above the ``PACK_ABOVE_ROWS`` threshold."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from orderlake.ml import diagnostics, forest, selection
from orderlake.ml.forest import (
    ForestSettings,
    ModelStore,
    fit_with_holdout,
    evaluate_holdout,
    predict,
)
from orderlake.streaming.runner import await_all
from orderlake.streaming.scoring import LiveModel
from tests.builders import make_df, append_parquet_file
from tests.comparison import assert_rows_equal, collect_rows
from tests.test_packed_forest import generate_noisy_lines

SMALL_FOREST = ForestSettings(trees=20, max_depth=5)


@pytest.fixture(scope="module")
def lines(spark):
    """Yield order lines for packed training, with MLlib's row-based trainer patched to fail if called."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "PACK_ABOVE_ROWS", 100)
        patch.setattr(RandomForestRegressor, "_fit_java", None)
        yield make_df(spark, generate_noisy_lines())


def test_backtest_trains_on_all_earlier_order_lines(lines):
    (metrics,) = selection.backtest_by_month(lines, 1, SMALL_FOREST).collect()
    assert (
        metrics.train_rows
        == lines.filter("order_date < '2024-07-01'").count()
        == 3000 - metrics.test_rows
    )
    assert metrics.rmse < metrics.baseline_rmse / 2


def test_retrain_fits_two_models_and_serves_the_one_with_lower_rmse(lines, folder):
    rows = (
        selection.retrain_and_promote(lines, ModelStore(folder), settings=SMALL_FOREST)
        .orderBy("rmse")
        .collect()
    )
    assert [row.serving for row in rows] == [True, False]
    assert all(row.rmse < row.baseline_rmse / 2 for row in rows)


def test_holdout_predictions_do_not_depend_on_row_order(spark, lines):
    predictions_df = diagnostics.holdout_predictions(lines, SMALL_FOREST)
    assert_rows_equal(
        predictions_df.selectExpr(
            "count(*)", "every(isnull(prediction) = (split_name = 'train'))"
        ),
        [(3000, True)],
    )
    shuffled_df = make_df(spark, reversed(generate_noisy_lines())).repartition(5)
    assert_rows_equal(
        diagnostics.holdout_predictions(shuffled_df, SMALL_FOREST),
        collect_rows(predictions_df),
    )


@pytest.fixture(scope="module")
def model(lines):
    return fit_with_holdout(lines, SMALL_FOREST).model


def test_error_stream_rmse_matches_batch_evaluation(spark, lake, model):
    ModelStore(lake.model).save(model)
    append_parquet_file(lake.bronze, generate_noisy_lines(50) * 2)
    live_model = LiveModel(lake)
    await_all([live_model.start_error_watch()])
    expected = evaluate_holdout(model, make_df(spark, generate_noisy_lines(50)), 0.0)
    assert_rows_equal(
        live_model.errors.read().select("scored_rows", "rmse"), [(50, expected.rmse)]
    )


def test_scoring_stream_matches_batch_predictions_with_unseen_categories(
    spark, lake, model
):
    ModelStore(lake.model).save(model)
    events = [
        {**row, "market": "Moon"} if n % 2 else row
        for n, row in enumerate(generate_noisy_lines(50))
    ]
    append_parquet_file(lake.bronze, events)
    live_model = LiveModel(lake)
    await_all([live_model.start_scoring()])
    expected_df = (
        predict(model, make_df(spark, events))
        .filter("prediction > 0")
        .select("event_id", "prediction")
    )
    assert_rows_equal(
        live_model.predictions.read().select("event_id", "prediction"),
        collect_rows(expected_df),
    )


def test_saved_model_loads_as_standard_mllib_pipeline(lines, folder, model):
    ModelStore(folder).save(model)
    loaded_model = PipelineModel.load((folder / "current").uri)
    assert all(
        type(stage).__module__.startswith("pyspark.ml.")
        for stage in loaded_model.stages
    )
    actual_df, expected_df = (
        pipeline.transform(lines).select("event_id", "prediction")
        for pipeline in (loaded_model, model)
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_batch_predictor_matches_mllib_exactly(lines, model, monkeypatch):
    expected = dict(model.transform(lines).select("event_id", "prediction").collect())
    monkeypatch.setattr(RandomForestRegressionModel, "_transform", None)
    assert (
        dict(predict(model, lines).select("event_id", "prediction").collect())
        == expected
    )
    filtered_df = predict(model, lines, only=lines.event_id == "e7").filter(
        "prediction IS NOT NULL"
    )
    assert dict(filtered_df.select("event_id", "prediction").collect()) == {
        "e7": expected["e7"]
    }


def test_error_stream_uses_batch_predictor_with_loaded_model(
    spark, lake, model, monkeypatch
):
    errors_df = model.transform(make_df(spark, generate_noisy_lines(50))).selectExpr(
        "prediction - sales AS error"
    )
    expected = collect_rows(
        errors_df.selectExpr("count(*)", "avg(error)", "sqrt(avg(error * error))")
    )
    ModelStore(lake.model).save(model)
    append_parquet_file(lake.bronze, generate_noisy_lines(50))
    monkeypatch.setattr(RandomForestRegressionModel, "_transform", None)
    live_model = LiveModel(lake)
    await_all([live_model.start_error_watch()])
    assert_rows_equal(
        live_model.errors.read().select("scored_rows", "bias", "rmse"), expected
    )


def test_scoring_stream_and_batch_check_bypass_vector_assembler(
    spark, lake, model, monkeypatch
):
    events = [
        {**row, "market": "Moon"} if n % 2 else row
        for n, row in enumerate(generate_noisy_lines(50))
    ]
    expected = dict(
        model.transform(make_df(spark, events))
        .select("event_id", "prediction")
        .collect()
    )
    ModelStore(lake.model).save(model)
    append_parquet_file(lake.bronze, events)
    monkeypatch.setattr(VectorAssembler, "_transform", None)
    live_model = LiveModel(lake)
    await_all([live_model.start_scoring()])
    live_model.check_against_batch()
    assert (
        dict(live_model.predictions.read().select("event_id", "prediction").collect())
        == expected
    )
