import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from orderlake.ml import features
from orderlake.ml.diagnostics import feature_correlations
from orderlake.ml.forest import (
    ForestSettings,
    ModelStore,
    NoTrainingRowsError,
    CategoryCardinalityError,
    TrainingSet,
    fit_with_holdout,
    evaluate_holdout,
    predict,
    train_and_save,
)
from orderlake.ml.scoring import (
    PredictionMismatchError,
    require_equal_predictions,
    score_table,
)
from orderlake.ml.selection import (
    NoEvaluationRowsError,
    backtest_by_month,
    retrain_and_promote,
)
from orderlake.sources.file_streams import AVAILABLE_NOW
from orderlake.streaming.runner import start_file_sink, await_all
from orderlake.streaming.scoring import LiveModel
from tests.builders import (
    INFINITY,
    NAN,
    BASE_DATE,
    timestamp_at,
    date_at,
    remove_last_commit,
    make_df,
    append_parquet_file,
    line,
)
from tests.comparison import assert_rows_equal, collect_rows

SMALL_FOREST = ForestSettings(trees=5, max_depth=5)


def generate_priced_lines(count: int = 600, days: int = 200) -> list[dict]:
    rng = random.Random(1)
    samples = (
        (n, rng.choice([5.0, 20.0, 80.0]), rng.randint(1, 4)) for n in range(count)
    )
    return [
        line(
            f"e{n}",
            order_date=date_at(n * days // count),
            market=rng.choice(["North", "South", "", None]),
            product_price=price,
            order_item_quantity=quantity,
            sales=price * quantity,
        )
        for n, price, quantity in samples
    ]


def build_sql_model(sql: str) -> PipelineModel:
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({sql}) AS prediction FROM __THIS__"
            )
        ]
    )


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_with_holdout(make_df(spark, generate_priced_lines()), SMALL_FOREST)


def test_feature_vector_has_nine_values_in_order(spark):
    training_rows = [
        *(line("e", market=market) for market in "bbaaccc"),
        *(line("e", sales=1.0 + n) for n in range(9)),
    ]
    pipeline_model = TrainingSet(make_df(spark, training_rows)).complete(
        build_sql_model("0")
    )
    discount_fields = {"order_item_discount": 1.5, "order_item_discount_rate": 0.25}
    input_df = make_df(
        spark,
        [
            line("n", market=market, **discount_fields)
            for market in ("c", "a", "b", "never seen", None)
        ],
    )
    vectors = [
        row.features.toArray().tolist()
        for row in pipeline_model.transform(input_df).collect()
    ]
    assert vectors == [
        [10, 2, 1.5, 0.25, 0, index, 0, 1, 1] for index in (0, 1, 2, 3, 3)
    ]


def test_trainable_lines_require_finite_values_and_order_date(spark):
    invalid_overrides = [
        {"order_date": None},
        {"sales": INFINITY},
        {"order_item_discount": NAN},
        {"order_item_quantity": None},
    ]
    lines_df = make_df(
        spark,
        [
            line("usable", order_item_discount=-1.0),
            *(line("not", **override) for override in invalid_overrides),
        ],
    )
    assert_rows_equal(
        features.select_trainable_lines(lines_df).select("event_id"), [("usable",)]
    )


def test_evaluate_holdout_computes_rmse(spark):
    lines_df = make_df(
        spark,
        [
            line("e1", sales=10.0, product_price=13.0),
            line("e2", sales=20.0, product_price=16.0),
        ],
    )
    assert evaluate_holdout(
        build_sql_model("product_price"), lines_df, 15.0
    ) == pytest.approx((2, math.sqrt(12.5), 5.0))


def test_rmse_matches_mllib_evaluator(fitted):
    expected = RegressionEvaluator(labelCol="sales").evaluate(
        fitted.model.transform(fitted.held_out)
    )
    assert evaluate_holdout(fitted.model, fitted.held_out, 0.0).rmse == pytest.approx(
        expected
    )


def test_model_is_independent_of_row_order_and_holdout_labels(spark, fitted):
    holdout_ids = {row.event_id for row in fitted.held_out.collect()}
    modified_lines = [
        {**row, "sales": 1e6} if row["event_id"] in holdout_ids else row
        for row in reversed(generate_priced_lines())
    ]
    refitted = fit_with_holdout(
        make_df(spark, modified_lines).repartition(5), SMALL_FOREST
    )
    assert_rows_equal(
        predict(refitted.model, fitted.held_out),
        collect_rows(predict(fitted.model, fitted.held_out)),
    )


def test_training_set_keeps_rows_with_identical_values(spark):
    training_set = TrainingSet(make_df(spark, [line(f"e{n}") for n in range(200)]))
    assert (training_set.rows.count(), training_set.count, training_set.mean_sales) == (
        200,
        200,
        20.0,
    )


@pytest.mark.parametrize(("count", "markets"), [(12, 6), (5100, 5000)])
def test_each_category_value_gets_unique_index(spark, count, markets):
    training_set = TrainingSet(
        make_df(
            spark, [line(f"e{n}", market=f"market {n % markets}") for n in range(count)]
        )
    )
    assert_rows_equal(
        training_set.rows.select("market_index").distinct(),
        [(float(index),) for index in range(markets)],
    )


def test_cardinality_above_mllib_limit_raises(spark):
    with pytest.raises(CategoryCardinalityError, match="market has 4 values"):
        TrainingSet(
            make_df(spark, [line(f"e{n}", market=f"market {n}") for n in range(4)])
        )


def test_forest_predicts_exact_label_for_identical_rows(spark):
    lines_df = make_df(spark, [line(f"e{n}") for n in range(200)])
    model = fit_with_holdout(lines_df).model
    assert_rows_equal(
        predict(model, lines_df).select("prediction").distinct(), [(20.0,)]
    )


def test_category_cardinality_can_exceed_default_max_bins(spark):
    lines = [
        {**row, "market": f"market {n % 70}"}
        for n, row in enumerate(generate_priced_lines())
    ]
    model = fit_with_holdout(make_df(spark, lines), SMALL_FOREST).model
    assert len(model.stages[2].labels) == 70


def test_training_without_usable_lines_raises(spark, folder):
    with pytest.raises(NoTrainingRowsError):
        train_and_save(
            make_df(spark, [line("e1", order_date=None)]), ModelStore(folder)
        )
    with pytest.raises(NoTrainingRowsError, match="current model"):
        retrain_and_promote(
            make_df(spark, generate_priced_lines(days=60)),
            ModelStore(folder),
            settings=SMALL_FOREST,
        )


def test_interrupted_save_preserves_previous_model(folder, fitted, monkeypatch):
    store = ModelStore(folder)
    store.save(build_sql_model("1"))
    store.save(fitted.model)
    interrupted_model = build_sql_model("2")

    def save_first_stage_and_interrupt(path):
        interrupted_model.stages[0].save(f"{path}/stages/0")
        raise KeyboardInterrupt

    monkeypatch.setattr(interrupted_model, "save", save_first_stage_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        store.save(interrupted_model)
    for loaded_model in (
        PipelineModel.load((folder / "current").uri),
        ModelStore(folder).load(),
    ):
        assert_rows_equal(
            predict(loaded_model, fitted.held_out),
            collect_rows(predict(fitted.model, fitted.held_out)),
        )


def test_batch_scoring_keeps_every_row(spark, lake, fitted):
    scorable = [
        line("no sales", sales=None, customer_id=None),
        *[line("unseen", market="Moon")] * 2,
    ]
    unscorable = [
        line("free", product_price=0.0),
        line("blank", order_item_discount=NAN),
        {"ingestion_time": timestamp_at()},
    ]
    table = lake.gold("scores")
    score_table(fitted.model, make_df(spark, scorable + unscorable), table)
    assert_rows_equal(
        table.read().selectExpr("event_id", "scored", "prediction BETWEEN 5 AND 320"),
        [(row["event_id"], True, True) for row in scorable]
        + [(row.get("event_id"), False, None) for row in unscorable],
    )


@pytest.mark.parametrize("expected", [1.001, None])
def test_prediction_mismatch_raises(spark, expected):
    predictions_df = make_df(
        spark, [(2.0, 2.0), (1.0, expected)], "prediction double, expected double"
    )
    with pytest.raises(PredictionMismatchError, match="for 1 order lines"):
        require_equal_predictions(predictions_df, "They")


def test_backtest_does_not_leak_future_data(spark):
    lines = generate_priced_lines(days=80)
    modified_lines = [
        {**row, "sales": 1.0, "market": "New"} if row["order_date"].month == 3 else row
        for row in lines
    ]
    original_results, modified_results = (
        sorted(collect_rows(backtest_by_month(make_df(spark, rows), 3, SMALL_FOREST)))
        for rows in (lines, modified_lines)
    )
    assert [row[0] for row in original_results] == [date(2024, 2, 1), date(2024, 3, 1)]
    assert_rows_equal(original_results[:1], modified_results[:1])
    assert original_results[1] != modified_results[1]


@pytest.mark.parametrize(
    ("serving", "promoted"),
    [("product_price * order_item_quantity", False), ("0", True)],
)
def test_candidate_is_promoted_only_if_better_than_serving_model(
    spark, folder, serving, promoted
):
    store = ModelStore(folder)
    initial_version = store.save(build_sql_model(serving))
    comparison_df = retrain_and_promote(
        make_df(spark, generate_priced_lines()), store, settings=SMALL_FOREST
    )
    assert_rows_equal(
        comparison_df.select("model_role", "serving"),
        [("current", not promoted), ("candidate", promoted)],
    )
    assert (store.serving() != initial_version) == promoted


def test_saved_model_is_evaluated_only_on_dates_after_training_cutoff(spark, folder):
    store = ModelStore(folder)
    lines_df = make_df(spark, generate_priced_lines())
    train_and_save(
        lines_df.filter(F.col("order_date") <= date_at(189)), store, SMALL_FOREST
    )
    unseen_count = lines_df.filter(F.col("order_date") > store.trained_until()).count()
    assert 30 <= unseen_count < 40
    assert_rows_equal(
        retrain_and_promote(lines_df, store, settings=SMALL_FOREST).select("test_rows"),
        [(unseen_count,)] * 2,
    )
    store.save(build_sql_model("0"), trained_until=date_at(199))
    with pytest.raises(NoEvaluationRowsError):
        retrain_and_promote(lines_df, store, settings=SMALL_FOREST)


def test_constant_feature_has_null_correlation(spark):
    lines_df = make_df(
        spark, [line("e1"), line("e2", sales=30.0, order_item_quantity=3)]
    )
    correlations_df = feature_correlations(lines_df)
    assert correlations_df.count() == 21
    assert_rows_equal(
        correlations_df.filter("correlation IS NOT NULL"),
        [("order_item_quantity", "sales", 2, 1.0)],
    )


def test_streaming_predictions_match_batch_predictions(lake, fitted):
    append_parquet_file(lake.bronze, generate_priced_lines(20))
    scored_df = predict(fitted.model, lake.stream_bronze()).select(
        "event_id", "prediction"
    )
    await_all(
        [
            start_file_sink(
                scored_df,
                lake.root / "scored",
                lake.checkpoint("scored"),
                AVAILABLE_NOW,
            )
        ]
    )
    expected_df = predict(fitted.model, lake.read_bronze()).select(
        "event_id", "prediction"
    )
    assert_rows_equal(
        lake.spark.read.parquet((lake.root / "scored").uri), collect_rows(expected_df)
    )


def test_scoring_streams_score_each_event_once_across_restarts(lake):
    ModelStore(lake.model).save(build_sql_model("product_price * order_item_quantity"))
    batches = [
        [
            line("e1", sales=17.0),
            line("e1", ingestion_time=timestamp_at(1)),
            line("e2", order_date=None),
            line(None),
        ],
        [
            line("e1", ingestion_time=timestamp_at(2)),
            line("e2", sales=24.0, ingestion_time=timestamp_at(2)),
            line("e3", ingestion_time=timestamp_at(24)),
        ],
    ]
    for batch in batches:
        append_parquet_file(lake.bronze, batch)
        live_model = LiveModel(lake)
        await_all([live_model.start_scoring(), live_model.start_error_watch()])
        remove_last_commit(lake.checkpoint("predictions"))
        remove_last_commit(lake.checkpoint(f"model_error/{live_model.version}"))

    live_model.check_against_batch()
    assert_rows_equal(
        live_model.predictions.read().select("event_id", "sales", "prediction"),
        [("e1", 17.0, 20.0), ("e2", 24.0, 20.0), ("e3", 20.0, 20.0)],
    )
    assert_rows_equal(
        live_model.errors.read().select(
            "ingestion_date", "scored_rows", "avg_sales", "bias", "rmse"
        ),
        [(BASE_DATE, 2, 20.5, -0.5, math.sqrt(12.5)), (date_at(1), 1, 20.0, 0.0, 0.0)],
    )


def test_split_is_proportional_and_independent_of_row_order(spark):
    lines_df = spark.range(20_000).selectExpr(
        "concat('event-', id) AS event_id", "id % 7 AS market"
    )
    split_df = features.with_split(lines_df)
    counts_df = split_df.rollup("market").agg(
        F.count("*"), F.count_if(F.col("split_name") == "test")
    )
    for _, total_count, holdout_count in counts_df.collect():
        assert abs(holdout_count - total_count / 5) <= 2 * np.sqrt(total_count)
    assert features.with_split(lines_df.repartition(3)).exceptAll(split_df).isEmpty()
    assert not features.with_split(lines_df, seed=7).exceptAll(split_df).isEmpty()
    assert_rows_equal(
        features.split(lines_df)[1],
        collect_rows(split_df.filter("split_name = 'test'").drop("split_name")),
    )
