"""Tests for row counts and holdout accuracy of the full-size random forest on the sample tables."""

import re
from types import SimpleNamespace

import numpy as np
import pytest

from orderlake.ml.features import FEATURES
from orderlake.queries import common_sql, model, whole_lake
from orderlake.queries.dataset import bronze_orders
from tests.comparison import assert_matches_sql, assert_rows_equal

USABLE_ORDERS_SQL = f"(FROM silver_orders WHERE {common_sql.IS_USABLE})"
SCORED_EVENTS_SQL = f"""(
    FROM bronze_orders WHERE event_id IS NOT NULL AND {common_sql.IS_VALID} AND {common_sql.IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)"""


@pytest.fixture(scope="module")
def usable(database):
    stats = database.sql(
        f"SELECT count(*), stddev_pop(sales), min(sales), max(sales) FROM {USABLE_ORDERS_SQL}"
    ).fetchall()[0]
    return SimpleNamespace(**dict(zip(("count", "spread", "least", "greatest"), stats)))


def approx_one_fifth(count: int):
    return pytest.approx(count / 5, abs=2 * np.sqrt(count))


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def test_training(spark, data_dir, database, usable):
    report = model.train_sales_model(spark, data_dir).first()
    assert (report.input_rows,) == database.sql(
        "SELECT count(*) FROM silver_orders"
    ).fetchall()[0]
    assert report.train_rows + report.test_rows == report.usable_rows == usable.count
    assert (report.test_rows, report.trees) == (approx_one_fifth(usable.count), 100)
    assert report.rmse < report.baseline_rmse / 2


def test_training_from_topic(spark, data_dir, database):
    report = whole_lake.topic_to_model(spark, data_dir).first()
    expected_sql = f"""WITH {common_sql.DEDUPED_MESSAGES}
        SELECT (SELECT count(*) FROM order_messages), count(*), count(*) FILTER ({common_sql.IS_USABLE}) FROM kept"""
    assert report[:3] == database.sql(expected_sql).fetchall()[0]
    assert report.rmse < report.baseline_rmse / 2


def test_train_test_split(spark, data_dir, database):
    split_df = model.train_test_split(spark, data_dir)
    assert_matches_sql(
        split_df.drop("split_name"),
        database,
        "SELECT event_id, sales FROM silver_orders",
    )
    assert split_df.where("split_name = 'test'").count() == approx_one_fifth(
        split_df.count()
    )


def test_holdout_predictions(spark, data_dir, usable):
    pdf = model.holdout_predictions(spark, data_dir).toArrow().to_pandas()
    train = pdf[pdf.split_name == "train"]
    test = pdf[pdf.split_name == "test"]
    assert (len(train) + len(test), len(test)) == (
        usable.count,
        approx_one_fifth(usable.count),
    )
    assert train.prediction.isna().all()
    assert test.prediction.between(train.sales.min(), train.sales.max()).all()
    assert rms(test.prediction - test.sales) < rms(train.sales.mean() - test.sales) / 2


def test_pooled_rmse_is_consistent_across_groupings(spark, data_dir, database, usable):
    result = model.model_error_by_group(spark, data_dir)
    expected_sql = f"SELECT *, count(*) AS usable_rows FROM ({common_sql.unpivot_categories(USABLE_ORDERS_SQL)}) GROUP BY ALL"
    assert_matches_sql(
        result.select("column_name", "category_value", "usable_rows"),
        database,
        expected_sql,
    )
    groups = result.toArrow().to_pandas()
    assert (groups.rmse.isna() == (groups.test_rows == 0)).all()
    pooled_rmse = [
        np.sqrt((g.rmse**2 * g.test_rows).sum() / g.test_rows.sum())
        for _, g in groups.groupby("column_name")
    ]
    assert pooled_rmse == pytest.approx([pooled_rmse[0]] * 3)
    assert pooled_rmse[0] < usable.spread / 2


def test_price_has_highest_feature_importance(spark, data_dir):
    names, positions, importances = zip(
        *model.feature_importances(spark, data_dir)
        .orderBy("feature_position")
        .collect()
    )
    assert (names, positions) == (FEATURES, tuple(range(9)))
    assert sum(importances) == pytest.approx(1) and min(importances) >= 0
    assert max(importances) == importances[0] and sum(importances[:3]) > 0.7


def test_tuning(spark, data_dir, usable):
    rows = model.forest_tuning(spark, data_dir).orderBy("cv_rmse").collect()
    assert sorted(row[:3] for row in rows) == [
        (trees, depth, usable.count) for trees in (20, 100) for depth in (5, 10)
    ]
    assert [row.is_best for row in rows] == [True, False, False, False]
    assert rows[0].cv_rmse < usable.spread / 2 and rows[-1].cv_rmse < usable.spread


def test_backtest(spark, data_dir, database):
    result = model.monthly_backtest(spark, data_dir)
    expected_sql = f"""
        WITH lines AS (
            SELECT date_trunc('month', order_date)::DATE AS month_start, sales::DOUBLE AS sales FROM {USABLE_ORDERS_SQL}),
        history AS (
            SELECT *, count(*) OVER earlier AS train_rows, avg(sales) OVER earlier AS mean FROM lines
            WINDOW earlier AS (ORDER BY month_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
        SELECT month_start, train_rows, count(*) AS test_rows, sqrt(avg((sales - mean) ** 2)) AS baseline_rmse
        FROM history GROUP BY ALL ORDER BY month_start DESC LIMIT 3"""
    assert_matches_sql(
        result.where("rmse < baseline_rmse / 2").drop("rmse"), database, expected_sql
    )


def test_retraining(spark, data_dir, database):
    result = model.model_retrain_promote(spark, data_dir)
    expected_sql = f"""
        WITH lines AS (SELECT max(order_date) OVER () - order_date AS age, sales::DOUBLE AS sales FROM {USABLE_ORDERS_SQL}),
        models AS (
            SELECT 'current' AS model_role, count(*) AS train_rows, avg(sales) AS mean FROM lines WHERE age >= 120
            UNION ALL SELECT 'candidate', count(*), avg(sales) FROM lines WHERE age >= 28)
        SELECT model_role, train_rows, (SELECT count(*) FROM lines WHERE age < 28) AS test_rows,
               (SELECT sqrt(avg((sales - mean) ** 2)) FROM lines WHERE age < 28) AS baseline_rmse
        FROM models"""
    assert_matches_sql(
        result.where("rmse < baseline_rmse / 2").drop("rmse", "serving"),
        database,
        expected_sql,
    )
    assert [row.serving for row in result.orderBy("rmse").collect()] == [True, False]


def test_regressor_comparison(spark, data_dir, usable):
    result = model.regressor_comparison(spark, data_dir)
    counts_df = result.select("usable_rows", "test_rows").distinct()
    assert counts_df.collect() == [(usable.count, approx_one_fifth(usable.count))]
    rmse = {row.model_name: row.rmse for row in result.collect()}
    assert max(rmse["forest"], rmse["boosted"]) < rmse["mean"] / 2
    assert rmse["linear"] < 0.75 * rmse["mean"]


def test_batch_scoring(spark, data_dir, database, usable):
    result = model.saved_model_scoring(spark, data_dir)
    expected_sql = f"""
        SELECT event_id, {common_sql.to_utc("ingestion_time")} AS ingestion_time, order_item_id,
               {common_sql.IS_USABLE} AND product_price > 0 AND order_item_quantity > 0 AS scored
        FROM (SELECT * REPLACE (1.0::FLOAT AS sales) FROM bronze_orders)"""
    assert_matches_sql(result.drop("prediction"), database, expected_sql)
    joined_df = result.where("scored").join(
        bronze_orders(spark, data_dir).distinct(), ["event_id", "ingestion_time"]
    )
    pdf = (
        joined_df.selectExpr(
            "prediction", "product_price * order_item_quantity AS amount"
        )
        .toArrow()
        .to_pandas()
    )
    assert pdf.prediction.between(usable.least, usable.greatest).all()
    assert pdf.prediction.corr(pdf.amount) > 0.85


def test_stream_scoring(spark, data_dir, database):
    result = model.score_order_stream(spark, data_dir)
    assert_matches_sql(
        result.drop("prediction"),
        database,
        f"SELECT event_id, order_date, sales FROM {SCORED_EVENTS_SQL}",
    )
    pdf = result.toArrow().to_pandas()
    assert rms(pdf.prediction - pdf.sales) < pdf.sales.std() / 2


def test_model_error_stream(spark, data_dir, database):
    result = model.model_error_stream(spark, data_dir)
    expected_sql = f"""
        SELECT {common_sql.to_utc("ingestion_time")}::DATE AS ingestion_date, count(*) AS scored_rows,
               avg(sales::DOUBLE) AS avg_sales
        FROM {SCORED_EVENTS_SQL} GROUP BY ALL"""
    assert_matches_sql(result.drop("bias", "rmse"), database, expected_sql)
    assert_rows_equal(
        result.selectExpr("every(abs(bias) <= rmse)", "avg(rmse) < avg(avg_sales) / 2"),
        [(True, True)],
    )


def test_serving_model_scores_each_usable_gold_row_once(
    spark, data_dir, database, usable, capsys
):
    scored_df = model.gold_to_served_model(spark, data_dir)
    assert re.search(
        r"gold/orders\n.*models/sales/current\nHeld-out RMSE: \d",
        capsys.readouterr().err,
    )
    assert scored_df.dtypes == [
        ("event_id", "string"),
        ("sales", "float"),
        ("trees", "int"),
        ("prediction", "double"),
    ]
    assert_matches_sql(
        scored_df.drop("prediction"),
        database,
        f"SELECT event_id, sales, 100 AS trees FROM {USABLE_ORDERS_SQL}",
    )
    pdf = scored_df.toPandas()
    assert pdf.prediction.between(usable.least, usable.greatest).all()
    assert rms(pdf.prediction - pdf.sales) < usable.spread / 2
