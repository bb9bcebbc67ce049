"""Jobs that read CSV exports or publish to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.events import decode_events
from orderlake.operators.exports import inspect_files
from orderlake.operators.keyed import null_safe_join
from orderlake.plans.backfill import load_exports
from orderlake.plans.end_to_end import get_lake_topic
from orderlake.plans.publishing import (
    broken_lines_table,
    publish_exports,
    quarantine_faulty_records,
    republish,
)
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import create_empty_lake, order_export, silver_orders
from orderlake.schema import ORDER_FIELDS
from orderlake.sources.exports import Exports
from orderlake.sources.lake import Lake
from orderlake.sources.location import Location
from orderlake.streaming.export_watch import publishing_log, start_export_watch
from orderlake.streaming.replay import replay_batches
from orderlake.streaming.runner import await_all


def _publish_and_decode(exports: Exports, lake: Lake) -> DataFrame:
    topic = get_lake_topic(lake)
    publish_exports(exports, topic, lake)
    messages = topic.read().withColumn(
        "message_key", F.col("message_key").cast("string")
    )
    return decode_events(messages, keep=["message_key"]).drop("event_id", "event_time")


def publish_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a folder of CSV files and return each message's key and fields, read back from the topic.

    A file truncated inside a quoted field adds one row containing only its path, in ``cut_file``.
    """
    lake = create_empty_lake(spark)
    messages = _publish_and_decode(Exports(Location(spark, folder)), lake)
    truncated_lines = broken_lines_table(lake).read().filter("fault = 'unclosed_quote'")
    return messages.unionByName(
        truncated_lines.selectExpr("file_name AS cut_file").distinct(),
        allowMissingColumns=True,
    )


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every exported order line and return each message's key and fields, read back from the topic."""
    return _publish_and_decode(order_export(spark, data_dir), create_empty_lake(spark))


PUBLISHED_ORDERS_SQL = f"""
    WITH {sql.EXPORT_LINES} SELECT customer_id::VARCHAR AS message_key, {sql.ORDER_LIST} FROM export_lines"""


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and extra headers of each export file before publishing."""
    return inspect_files(order_export(spark, data_dir).records()).drop("headers")


EXPORT_HEADERS_SQL = f"""
    WITH {sql.EXPORT_RECORDS},
    files AS (
        SELECT file_name, count(*) FILTER (record_no <> 0 AND octet_length(record_bytes) > 0) AS data_records
        FROM order_export GROUP BY file_name),
    compared AS (
        SELECT file_name, data_records, coalesce(cells, []) AS found,
               [name FOR name IN {sql.HEADER_LIST} IF NOT list_contains(found, name)] AS missing,
               [name FOR name IN found IF NOT list_contains({sql.HEADER_LIST}, name)] AS extra
        FROM files LEFT JOIN (FROM export_records WHERE record_no = 0) USING (file_name))
    SELECT file_name, coalesce(array_to_string(list_sort(missing), '|'), '') AS missing_headers,
           coalesce(array_to_string(list_sort(extra), '|'), '') AS extra_headers,
           data_records, len(missing) = 0 AS accepted
    FROM compared"""


def export_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that lose data when cast to the schema and list their errors for the producer."""
    records = order_export(spark, data_dir).records()
    table = quarantine_faulty_records(
        records, inspect_files(records), create_empty_lake(spark)
    )
    return table.read().select("file_name", "record_no", F.inline("faults"))


_UNPARSEABLE_CELLS = " UNION ALL ".join(
    f"SELECT file_name, record_no, '{field.column}', c.{field.column} "
    f"FROM export_cells c JOIN export_lines l USING (file_name, record_no) "
    f"WHERE c.{field.column} IS NOT NULL AND l.{field.column} IS NULL"
    for field in ORDER_FIELDS
    if field.type != "string"
)
EXPORT_CELL_ERRORS_SQL = f"""
    WITH {sql.EXPORT_LINES}
    SELECT file_name, record_no, if(surplus < 0, '_short', '_long') AS field_name, NULL::VARCHAR AS cell_text
    FROM export_cells WHERE surplus <> 0
    UNION ALL {_UNPARSEABLE_CELLS}"""


def export_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the exports and compare daily counts of valid input records and loaded lines."""
    lake = create_empty_lake(spark)
    input_counts = load_exports(order_export(spark, data_dir), lake)
    silver_by_date = lake.silver.read().groupBy("order_date")
    loaded_totals = silver_by_date.agg(
        F.count("*").alias("loaded_lines"), F.sum("sales").alias("total_sales")
    )
    return null_safe_join(input_counts, loaded_totals, ["order_date"], "inner")


LOADED_EXPORTS_SQL = f"""
    WITH {sql.EXPORT_LINES},
    loaded AS (SELECT {sql.ORDER_LIST}, count(*) AS copies FROM export_lines WHERE {sql.IS_VALID} GROUP BY ALL)
    SELECT order_date, sum(copies)::BIGINT AS valid_records, count(*) AS loaded_lines, sum(sales::DOUBLE) AS total_sales
    FROM loaded GROUP BY order_date"""


def export_watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports in two batches, restarting the stream in between, and return the publishing log."""
    lake = create_empty_lake(spark)
    inbox = lake.root / "inbox/exports.parquet"
    for _ in replay_batches(
        order_export(spark, data_dir).records(), inbox, F.hash("file_name"), 2
    ):
        await_all([start_export_watch(Exports(inbox), get_lake_topic(lake), lake)])
    return (
        publishing_log(lake)
        .read()
        .filter("published_messages > 0")
        .drop("accepted", "missing_headers")
    )


PUBLISHING_LOG_SQL = f"""
    WITH {sql.EXPORT_LINES}
    SELECT file_name, count(*) AS published_messages, count(*) - count(customer_id) AS keyless_messages,
           sum(sales::DOUBLE) AS total_sales
    FROM export_lines GROUP BY file_name"""


def republish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish silver events to a topic and return each message with the field count of its JSON value."""
    topic = get_lake_topic(create_empty_lake(spark))
    republish(silver_orders(spark, data_dir), topic)
    return (
        topic.read()
        .selectExpr(
            "string(message_key) AS message_key",
            "string(message_value) AS message_value",
        )
        .selectExpr(
            "get_json_object(message_value, '$.Event_id') AS event_id",
            "*",
            "size(json_object_keys(message_value)) AS member_count",
        )
    )
