"""Feature engineering, training, evaluation and scoring jobs for the sales model."""

import sys

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.ml import diagnostics, features, selection
from orderlake.ml.forest import ModelStore, fit_with_holdout, train_and_save
from orderlake.ml.scoring import BATCH_PREDICTIONS, save_and_reload, score_table
from orderlake.plans.rebuild import build_order_table
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import (
    bronze_orders,
    create_empty_lake,
    create_lake_with_layer,
    silver_orders,
)
from orderlake.streaming.runner import await_all
from orderlake.streaming.scoring import LiveModel


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index segment, market and shipping mode values by descending frequency."""
    return features.build_category_index(silver_orders(spark, data_dir)).filter(
        "category_value IS NOT NULL"
    )


CATEGORY_INDEXES_SQL = f"""
    SELECT column_name, category_value, count(*) AS frequency,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value) - 1)::INT
               AS category_index
    FROM ({sql.unpivot_categories("silver_orders")}) WHERE category_value IS NOT NULL GROUP BY 1, 2"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each trainable row, and return the nine features and the label as columns."""
    features_df = features.build_feature_table(silver_orders(spark, data_dir))
    feature_exprs = (
        f"CAST(vector[{index}] AS {'double' if name in features.MEASURES else 'int'}) AS {name}"
        for index, name in enumerate(features.FEATURES)
    )
    return features_df.withColumn("vector", vector_to_array("features")).selectExpr(
        "event_id", *feature_exprs, "double(sales)"
    )


def _index_sql(column: str) -> str:
    return f"""coalesce(
        (SELECT category_index FROM numbering WHERE column_name = '{column}' AND category_value = {column}),
        (SELECT count(*) FROM numbering WHERE column_name = '{column}'))::INT"""


TRAINING_FEATURES_SQL = f"""
    WITH numbering AS MATERIALIZED ({CATEGORY_INDEXES_SQL})
    SELECT event_id, product_price::DOUBLE AS product_price, order_item_quantity::DOUBLE AS order_item_quantity,
           order_item_discount::DOUBLE AS order_item_discount,
           order_item_discount_rate::DOUBLE AS order_item_discount_rate,
           {_index_sql("customer_segment")} AS segment_index, {_index_sql("market")} AS market_index,
           {_index_sql("shipping_mode")} AS shipping_index, month(order_date)::INT AS order_month,
           (dayofweek(order_date) + 1)::INT AS order_dayofweek, sales::DOUBLE AS sales
    FROM (FROM silver_orders WHERE {sql.IS_USABLE})"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split order lines into training and holdout sets, roughly 80/20."""
    return features.with_split(
        silver_orders(spark, data_dir).select("event_id", "sales")
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three simple sales predictors as baselines for the trained model's RMSE."""
    return diagnostics.baseline_errors(silver_orders(spark, data_dir))


BASELINE_ERRORS_SQL = """
    WITH guesses AS (
        SELECT sales::DOUBLE AS actual, avg(sales::DOUBLE) OVER () AS overall_mean,
               avg(sales::DOUBLE) OVER (PARTITION BY product_card_id) AS product_mean,
               product_price::DOUBLE * order_item_quantity AS price_times_quantity
        FROM silver_orders)
    SELECT predictor, count(*) AS row_count, sqrt(avg((guess - actual) ** 2)) AS rmse, avg(abs(guess - actual)) AS mae
    FROM guesses UNPIVOT (guess FOR predictor IN (overall_mean, product_mean, price_times_quantity))
    GROUP BY predictor"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and sales to detect target leakage."""
    return diagnostics.feature_correlations(silver_orders(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""
    WITH observed AS MATERIALIZED (
        SELECT event_id, name, x FROM ({TRAINING_FEATURES_SQL}) UNPIVOT (x FOR name IN (
            sales, product_price, order_item_quantity, order_item_discount, order_item_discount_rate,
            order_month, order_dayofweek)))
    SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS row_count,
           nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
    FROM observed a JOIN observed b ON a.event_id = b.event_id AND a.name < b.name GROUP BY 1, 2"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions of new and historical events, and flag values unseen in training."""
    return diagnostics.category_drift(
        silver_orders(spark, data_dir), bronze_orders(spark, data_dir)
    )


CATEGORY_DRIFT_SQL = f"""
    WITH {sql.NEW_BRONZE},
    sides AS (
        SELECT *, false AS live FROM ({sql.unpivot_categories("silver_orders")})
        UNION ALL SELECT *, true FROM ({sql.unpivot_categories("fresh")}))
    SELECT column_name, category_value, count(*) FILTER (NOT live) AS history_rows, count(*) FILTER (live) AS live_rows,
           history_rows / (SELECT greatest(count(*), 1) FROM silver_orders) AS history_share,
           live_rows / (SELECT greatest(count(*), 1) FROM fresh) AS live_share, history_rows = 0 AS unseen
    FROM sides GROUP BY 1, 2"""


def train_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on the order history, save it, and report its holdout error."""
    report = train_and_save(
        silver_orders(spark, data_dir), ModelStore(create_empty_lake(spark).model)
    )
    count_fields = (
        "input_rows bigint, usable_rows bigint, train_rows bigint, test_rows bigint"
    )
    return spark.createDataFrame(
        [report], f"{count_fields}, trees int, rmse double, baseline_rmse double"
    )


def gold_to_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a rebuilt order table, then score it using only the served paths, as a downstream job would."""
    lake = create_empty_lake(spark)
    history_df = silver_orders(spark, data_dir)
    build_order_table(lake, history_df)
    orders_path = build_order_table(lake, history_df).serve()
    store = ModelStore(lake.model)
    report = train_and_save(spark.read.parquet(orders_path), store)
    print(
        orders_path,
        store.serve(),
        f"Held-out RMSE: {report.rmse}",
        sep="\n",
        file=sys.stderr,
    )

    model = PipelineModel.load(store.serve())
    trainable_df = spark.read.parquet(orders_path).filter(features.is_trainable())
    # Sort for CPU cache locality: similar rows follow the same paths through the trees.
    scored_df = model.transform(trainable_df.sortWithinPartitions(*features.MEASURES))
    return scored_df.select(
        "event_id",
        "sales",
        F.lit(model.stages[-1].getNumTrees).alias("trees"),
        "prediction",
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual sales for each holdout row."""
    predictions_df = diagnostics.holdout_predictions(silver_orders(spark, data_dir))
    return predictions_df.select("event_id", "sales", "split_name", "prediction")


def model_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout error by segment, market and shipping mode."""
    return diagnostics.error_by_group(
        diagnostics.holdout_predictions(silver_orders(spark, data_dir))
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the importance of each of the nine features in the trained random forest."""
    return diagnostics.feature_importances(
        spark, fit_with_holdout(silver_orders(spark, data_dir)).model
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count and depth with three-fold cross-validation, and save the best model."""
    return selection.tune_forest(
        silver_orders(spark, data_dir), ModelStore(create_empty_lake(spark).model)
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest on the latest three months, since a random split leaks future data."""
    return selection.backtest_by_month(silver_orders(spark, data_dir))


def model_retrain_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on newer orders, and promote the new model only if it beats the saved one on the latest weeks."""
    return selection.retrain_and_promote(
        silver_orders(spark, data_dir), ModelStore(create_empty_lake(spark).model)
    )


def regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with boosted trees, a linear model and a mean baseline on the same holdout set."""
    return selection.compare_regressors(silver_orders(spark, data_dir))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then batch-score all of bronze with the reloaded copy."""
    lake = create_empty_lake(spark)
    fit_result = fit_with_holdout(silver_orders(spark, data_dir))
    model = save_and_reload(
        fit_result.model, ModelStore(lake.model), fit_result.held_out
    )
    table = lake.gold(BATCH_PREDICTIONS)
    score_table(model, bronze_orders(spark, data_dir), table)
    return table.read()


def _create_live_model(spark: SparkSession, data_dir: str) -> LiveModel:
    lake = create_lake_with_layer(spark, data_dir, "bronze")
    ModelStore(lake.model).save(fit_with_holdout(silver_orders(spark, data_dir)).model)
    return LiveModel(lake)


def score_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for each event in the bronze stream, using a saved model trained on the order history."""
    live_model = _create_live_model(spark, data_dir)
    await_all([live_model.start_scoring()])
    live_model.check_against_batch()
    return live_model.predictions.read().drop("model_version")


def model_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the saved model's error per ingestion date to detect when it needs retraining."""
    live_model = _create_live_model(spark, data_dir)
    await_all([live_model.start_error_watch()])
    return live_model.errors.read().select(
        "ingestion_date", "scored_rows", "avg_sales", "bias", "rmse"
    )
