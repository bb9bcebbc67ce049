"""Jobs that ingest and audit messages from the order topic."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.topic_health import (
    field_errors,
    key_audit,
    partition_load,
    schema_drift,
)
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import create_empty_lake, order_topic
from orderlake.schema import EVENT_FIELDS
from orderlake.streaming.bronze import DEAD_LETTERS, start_bronze, start_dead_letters
from orderlake.streaming.runner import await_all


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze, and return the stored rows without ``ingestion_time``."""
    lake = create_empty_lake(spark)
    await_all([start_bronze(order_topic(spark, data_dir), lake)])
    return lake.read_bronze().drop("ingestion_time")


BRONZE_ROWS_SQL = f"""
    WITH {sql.MESSAGE_EVENTS}
    SELECT * EXCLUDE (body), year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day
    FROM message_events"""


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with no parseable event ID, and report their partition, offset and failure reason."""
    lake = create_empty_lake(spark)
    await_all([start_dead_letters(order_topic(spark, data_dir), lake)])
    schema = "topic_partition int, topic_offset bigint, message_time timestamp, reason string, value_bytes int"
    return spark.read.schema(schema).parquet(lake.quarantine(DEAD_LETTERS).uri)


DEAD_LETTERS_SQL = f"""
    WITH {sql.MESSAGE_OBJECTS}
    SELECT topic_partition, topic_offset, {sql.to_utc("message_time")} AS message_time,
           CASE WHEN message_value IS NULL OR message_value = '' THEN 'empty'
                WHEN body IS NULL THEN 'unreadable' ELSE 'no_event_id' END AS reason,
           octet_length(message_value)::INT AS value_bytes
    FROM message_objects WHERE coalesce(json_extract(body, '$.Event_id')::VARCHAR, 'null') IN ('null', 'NaN')"""


def message_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and unparseable values for each event field."""
    return field_errors(order_topic(spark, data_dir).read())


_RAW_JSON_FIELDS = " UNION ALL ".join(
    f"SELECT '{field.json_name}' AS field_name, json_exists(body, '$.{field.json_name}') AS present, "
    f"coalesce(json_extract(body, '$.{field.json_name}')::VARCHAR, 'null') IN ('null', 'NaN') AS blank, "
    f'"{field.column}" IS NOT NULL AS readable FROM message_events WHERE body IS NOT NULL'
    for field in EVENT_FIELDS
)
FIELD_ERRORS_SQL = f"""
    WITH {sql.MESSAGE_EVENTS}
    SELECT field_name, count(*) FILTER (NOT present) AS absent_count,
           count(*) FILTER (present AND blank) AS blank_count,
           count(*) FILTER (NOT blank AND NOT readable) AS unreadable_count, count(*) FILTER (readable) AS typed_count
    FROM ({_RAW_JSON_FIELDS}) GROUP BY field_name"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON fields dropped because they are not in the schema, with first- and last-seen timestamps."""
    return schema_drift(order_topic(spark, data_dir).read())


SCHEMA_DRIFT_SQL = f"""
    WITH {sql.MESSAGE_OBJECTS},
    known AS (SELECT unnest({[field.json_name for field in EVENT_FIELDS]}) AS json_name),
    members AS (SELECT {sql.to_utc("message_time")} AS seen, unnest(json_keys(body)) AS member_name FROM message_objects)
    SELECT member_name, count(*) AS messages, min(seen) AS first_seen, max(seen) AS last_seen, json_name AS resembles
    FROM members LEFT JOIN known ON lower(member_name) = lower(json_name)
    WHERE member_name IS DISTINCT FROM json_name GROUP BY member_name, json_name"""


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by whether their key matches the customer ID; mismatched ones may arrive out of order."""
    return key_audit(order_topic(spark, data_dir).read())


KEY_AUDIT_SQL = f"""
    WITH {sql.MESSAGE_EVENTS},
    keyed AS (
        SELECT customer_id, try(decode(message_key)) AS written
        FROM message_events JOIN order_messages USING (topic_partition, topic_offset) WHERE body IS NOT NULL)
    SELECT CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN written = customer_id::VARCHAR THEN 'matching'
                WHEN number = customer_id THEN 'respelled' WHEN number <> customer_id THEN 'other_customer'
                ELSE 'no_key' END AS verdict,
           count(*) AS messages, count(DISTINCT customer_id) AS customers
    FROM (SELECT *, {sql.cast_text("written", "bigint")} AS number FROM keyed) GROUP BY verdict"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, customer key skew and missing offset counts for each topic partition."""
    return partition_load(order_topic(spark, data_dir).read())


PARTITION_LOAD_SQL = """
    WITH busiest AS (
        SELECT topic_partition, decode(message_key) AS top_key, count(*) AS top_count
        FROM order_messages WHERE message_key IS NOT NULL GROUP BY topic_partition, message_key
        QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY count(*) DESC, message_key) = 1)
    SELECT topic_partition, count(*) AS messages, count(*) / (SELECT count(*) FROM order_messages) AS message_share,
           coalesce(sum(octet_length(message_value)), 0)::BIGINT AS value_bytes,
           min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
           last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS missing_offsets,
           count(*) - count(message_key) AS null_keys, top_key, coalesce(top_count, 0) AS top_key_messages
    FROM order_messages LEFT JOIN busiest USING (topic_partition) GROUP BY topic_partition, top_key, top_count"""
