"""Tests for physical plan properties that affect performance on a large cluster."""

import contextlib
import io
import re

import pytest

from orderlake.operators.events import bronze_rows
from orderlake.operators.exports import inspect_files, order_lines
from orderlake.operators.refine import (
    is_valid,
    get_new_events,
    validate_and_deduplicate,
)
from orderlake.operators.summaries import SALES_SUMMARY
from orderlake.operators.topic_health import dead_letters, field_errors
from orderlake.queries import audits, messages, model, outlook, reports
from orderlake.queries.dataset import bronze_orders, order_topic, silver_orders
from orderlake.schema import MESSAGE_SCHEMA
from orderlake.sources.ranged import RangedTable
from orderlake.sources.topics import FolderTopic
from tests.builders import make_df, make_message_rows

READ_ONLY_QUERIES = [
    audits.validation_funnel,
    audits.duplicate_events,
    audits.replayed_order_lines,
    audits.heavy_customers_approx,
    messages.message_schema_drift,
    messages.topic_partition_load,
    model.baseline_rmse,
    model.category_drift,
    model.training_features,
    outlook.product_demand_smoothing,
    reports.sales_calendar_rollup,
    reports.order_totals,
    reports.sales_seasonality,
    reports.daily_sales_trend,
    reports.top_customers,
    reports.top_products_by_market,
    reports.late_shipments_by_month,
]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_rebuild_prunes_columns_and_pushes_down_validation_filters(spark, data_dir):
    plan = get_query_plan(
        SALES_SUMMARY.compute(
            validate_and_deduplicate(
                bronze_orders(spark, data_dir), SALES_SUMMARY.inputs
            )
        )
    )
    read_columns = set(
        re.findall(r"(\w+):\w+", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert read_columns == {
        "event_id",
        "ingestion_time",
        "customer_id",
        "order_item_quantity",
        *SALES_SUMMARY.inputs,
    }
    filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert all(
        f"GreaterThan({column},0" in filters
        for column in ("sales", "product_price", "order_item_quantity")
    )
    assert "IsNotNull(customer_id)" in filters


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, data_dir):
    plan = get_query_plan(validate_and_deduplicate(bronze_orders(spark, data_dir)))
    assert "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize("operator", [bronze_rows, dead_letters, field_errors])
def test_messages_are_parsed_once(spark, data_dir, operator):
    assert (
        get_query_plan(operator(order_topic(spark, data_dir).read())).count(
            "from_json("
        )
        == 1
    )


def test_export_records_are_split_once_and_not_shuffled_by_file(spark, data_dir):
    records_df = spark.read.parquet(f"{data_dir}/order_export.parquet")
    plan = get_query_plan(
        order_lines(records_df, inspect_files(records_df)).where(is_valid())
    )
    assert plan.count("regexp_extract_all(") == 1
    assert "hashpartitioning" not in plan


def test_parsing_repartitions_only_when_input_underutilizes_cores(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    messages_df = make_df(
        spark, make_message_rows([b"{}"] * cores), MESSAGE_SCHEMA
    ).coalesce(1)
    messages_df.write.parquet((folder / "one").uri)
    messages_df.write.option("maxRecordsPerFile", 1).parquet((folder / "many").uri)
    assert (
        "Exchange" in get_query_plan(bronze_rows(FolderTopic(folder / "one").read()))
    ) == (cores > 2)
    assert "Exchange" not in get_query_plan(
        bronze_rows(FolderTopic(folder / "many").read())
    )


def test_get_new_events_shuffles_each_side_once(spark, data_dir):
    plan = get_query_plan(
        get_new_events(bronze_orders(spark, data_dir), silver_orders(spark, data_dir))
    )
    assert plan.count("hashpartitioning(") == 2


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_query_plan(query(spark, data_dir))
    )


def test_upserted_table_supports_column_pruning(spark, folder):
    table = RangedTable(folder, "id bigint, amount int, description string", "id")
    for amount in range(3):
        table.upsert(
            spark.range(3 - amount).selectExpr(
                "id", f"{amount} AS amount", "'long' AS description"
            )
        )
    amounts_df = table.read().select("id", "amount")
    assert "description" not in get_query_plan(amounts_df)
    assert sorted(amounts_df.collect()) == [(0, 2), (1, 1), (2, 0)]
